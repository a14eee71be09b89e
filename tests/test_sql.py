"""The jobs against their reference SQL, run by DuckDB over the raw tables."""

import duckdb
import pytest

from pitwall import jobs
from pitwall.plans import laps, quality, seasons
from pitwall.sources.feeds import FEED_ORDER
from tests.helpers import bag, spark_bag

CASES = {
    "lap_time_stats": laps.LAP_TIME_STATS_SQL,
    "fastest_lap_per_race": laps.FASTEST_LAP_PER_RACE_SQL,
    "laps_led": laps.LAPS_LED_SQL,
    "pit_stop_summary": laps.PIT_STOP_SUMMARY_SQL,
    "grid_to_finish_gain": seasons.GRID_TO_FINISH_GAIN_SQL,
    "season_calendar": seasons.SEASON_CALENDAR_SQL,
    "orphan_facts": quality.ORPHAN_FACTS_SQL,
    "race_calendar_changes": quality.RACE_CALENDAR_CHANGES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in FEED_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    cur = duck.execute(CASES[name])
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert sorted(cols) == sorted(got.columns)
    assert spark_bag(got, cols) == bag(want, cols)
