"""Whole-drop processing, rebuilds, partition replacement and the catalog."""

import pandas as pd
import pytest

from pitwall import jobs
from pitwall.sources.feeds import FEED_ORDER
from tests.helpers import frame_bag, latest, raw, silver_drivers, silver_results, spark_bag
from tests.simulate import replay


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def medium(data_root):
    return f"{data_root}/sf0.01"


def test_process_drop_and_backlog_agree_with_single_jobs(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.process_drop(spark, small).collect()}
    assert len(counts) == 12
    for name in FEED_ORDER:
        assert counts[name] == getattr(jobs, f"ingest_{name}")(spark, small).count(), name
    for name in ("race_results", "driver_standings", "constructor_standings",
                 "calculated_race_results"):
        assert counts[name] == getattr(jobs, name)(spark, small).count(), name
    backlog = {r.table_name: r.row_count for r in jobs.process_all_drops(spark, small, 1).collect()}
    assert backlog == counts
    absent = jobs.process_drop(spark, small, "1999-01-03")
    assert absent.count() == 0


def test_full_gold_rebuild(spark, medium):
    res = silver_results(medium)
    races = latest(raw(medium, "races"), ["raceId"]).rename(columns={"raceId": "race_id"})
    circ = latest(raw(medium, "circuits"), ["circuitId"])
    drv = silver_drivers(medium)
    cons = latest(raw(medium, "constructors"), ["constructorId"]).rename(
        columns={"constructorId": "constructor_id", "name": "team"})
    j = (res.merge(races[["race_id", "year", "name", "circuitId"]], on="race_id")
         .merge(circ[["circuitId", "location"]], on="circuitId")
         .merge(drv[["driver_id", "full_name", "number", "nationality"]], on="driver_id",
                suffixes=("", "_d"))
         .merge(cons[["constructor_id", "team"]], on="constructor_id"))
    exp = pd.DataFrame({"race_id": j.race_id, "race_year": j.year, "race_name": j["name"],
                        "circuit_location": j.location, "driver_name": j.full_name,
                        "driver_number": j.number_d, "team": j.team, "points": j.points,
                        "position": j.position, "file_date": j.file_date})
    cols = list(exp.columns)
    assert spark_bag(jobs.full_gold_rebuild(spark, medium), cols) == frame_bag(exp, cols)


def test_replace_race_partitions(spark, medium):
    laps = raw(medium, "lap_times").drop_duplicates()
    last = laps.groupby("raceId").file_date.transform("max")
    exp = laps[laps.file_date == last].rename(columns={"raceId": "race_id", "driverId": "driver_id"})
    cols = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]
    assert spark_bag(jobs.replace_race_partitions(spark, medium), cols) == frame_bag(exp, cols)


def test_catalog_queries(spark, small):
    drop = max(raw(small, "results").file_date)
    counts = {r.feed: r.row_count for r in jobs.raw_drop_tables(spark, small).collect()}
    assert counts == {n: int((raw(small, n).file_date == drop).sum()) for n in FEED_ORDER}
    assert spark.table("raw.results").columns[0] == "resultId"
    races = raw(small, "races")
    d = max(races.file_date)
    text = jobs.races_as_text(spark, small).toPandas()
    want = races[races.file_date == d]
    assert sorted(text.raceId) == sorted(str(v) for v in want.raceId)
    assert set(text.date) == {v.isoformat() for v in want.date}
    desc = {(r.table_name, r.col_name): r.data_type for r in jobs.describe_tables(spark, small).collect()}
    assert desc[("circuits", "circuit_id")] == "bigint"
    assert desc[("results", "points")] == "float"
    assert desc[("race_results", "race_date")] == "timestamp"
    assert desc[("driver_standings", "win")] == "bigint"
    assert desc[("calculated_race_results", "points")] == "int"
    assert len({t for t, _ in desc}) == 12


def test_nationality_points_and_champions(spark, medium):
    want = replay(medium)
    rr = want["race_results"].copy()
    rr["nationality"] = rr.driver_nationality.map(lambda s: s.strip().lower() if isinstance(s, str) else None)
    g = rr.groupby(["race_year", "nationality"], dropna=False)
    exp = pd.DataFrame({"drivers": g.driver_name.nunique(),
                        "wins": g.position.apply(lambda s: int((s == 1).sum())),
                        "total_points": g.points.apply(lambda s: float(s.astype(float).sum()))}).reset_index()
    cols = ["race_year", "nationality", "drivers", "wins", "total_points"]
    assert spark_bag(jobs.nationality_points(spark, medium), cols) == frame_bag(exp, cols)
    ds, cs = want["driver_standings"], want["constructor_standings"]
    champs = pd.concat([
        ds[ds["rank"] == 1].assign(kind="driver", name=lambda x: x.driver_name),
        cs[cs["rank"] == 1].assign(kind="team", name=lambda x: x.team)])
    cols = ["kind", "race_year", "name", "total_points", "win"]
    assert spark_bag(jobs.season_champions(spark, medium), cols) == frame_bag(champs, cols)
