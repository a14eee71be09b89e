"""Reports and catalog queries through their registered functions, against a
drop-by-drop replay in pandas."""

import glob

import pandas as pd
import pytest

from pitwall import jobs
from tests.helpers import frame_bag, raw, spark_bag
from tests.simulate import replay


@pytest.fixture(scope="module")
def case(data_root):
    folder = f"{data_root}/sf0.01"
    return folder, replay(folder)


@pytest.mark.parametrize("name, key, years, least", [
    ("dominant_drivers", "driver_name", None, 50), ("dominant_drivers_2011_2020", "driver_name", (2011, 2020), 50),
    ("dominant_drivers_2001_2010", "driver_name", (2001, 2010), 50), ("dominant_teams", "team_name", None, 20),
    ("dominant_teams_2011_2020", "team_name", (2011, 2020), 20), ("dominant_teams_2001_2010", "team_name", (2001, 2010), 20)])
def test_dominance(spark, case, name, key, years, least):
    folder, tables = case
    scored = tables["calculated_race_results"]
    if years:
        scored = scored[scored.race_year.between(*years)]
    wanted = scored.groupby(key, dropna=False).calculated_points.agg(["count", "sum", "mean"]).reset_index()
    wanted.columns = [key, "total_races", "total_points", "avg_points"]
    wanted = wanted[wanted.total_races >= least]
    got = getattr(jobs, name)(spark, folder, min_races=least)
    assert len(wanted) and spark_bag(got, list(wanted)) == frame_bag(wanted, list(wanted))
    means = [r.avg_points for r in got.collect()]
    assert means == sorted(means, reverse=True)


def test_race_classification(spark, case):
    folder, tables = case
    rows = tables["race_results"]
    columns = ["race_id", "race_year", "race_name", "circuit_location", "driver_name", "driver_number", "team", "grid",
               "points", "position", "file_date"]
    races = rows[rows.file_date > "2021-03-21"].groupby("race_id").file_date.nunique()
    corrected = rows[rows.race_id == races.idxmax()].iloc[0]
    first = raw(folder, "races").query("year == 2020").sort_values(["round", "raceId"]).iloc[0]
    for year, name, asked in ((2020, first["name"], {}), (int(corrected.race_year), corrected.race_name,
                              {"year": int(corrected.race_year), "race_name": corrected.race_name})):
        got = jobs.race_classification(spark, folder, **asked)
        wanted = rows[(rows.race_year == year) & (rows.race_name == name)]
        assert len(wanted) and spark_bag(got, columns) == frame_bag(wanted, columns)
        points = [r.points for r in got.collect()]
        assert points == sorted(points, reverse=True)
    assert jobs.race_classification(spark, folder, 1900).count() == 0


def test_scored_drop(spark, case):
    folder, tables = case
    scored, results = tables["calculated_race_results"], raw(folder, "results")
    drop = results.file_date.max()
    last = results[results.file_date == drop].rename(columns={"driverId": "driver_id", "raceId": "race_id"})
    wanted = scored.merge(last[["driver_id", "race_id"]].drop_duplicates(), on=["driver_id", "race_id"])
    columns = ["race_id", "driver_id", "driver_name", "position", "points", "calculated_points"]
    assert len(wanted) and spark_bag(jobs.scored_drop(spark, folder), columns) == frame_bag(wanted, columns)
    assert spark.table("scored_drop").count() == len(wanted)


def test_table_locations(spark, data_root):
    rows = jobs.table_locations(spark, f"{data_root}/sf0.001").collect()
    assert len({r.table_name for r in rows}) == len(rows) == 12 and {r.provider for r in rows} == {"parquet"}
    for r in rows:
        assert glob.glob(f"{r.location.removeprefix('file:')}/**/*.parquet", recursive=True)
        stored = spark.read.parquet(r.location)
        assert spark.table(f"warehouse.{r.table_name}").count() == stored.count() > 0
        assert pd.Index(spark.table(f"warehouse.{r.table_name}").columns).is_unique


@pytest.mark.parametrize("name", ["circuits", "constructors", "qualifying"])
def test_ingestion(spark, data_root, name):
    folder, keys = f"{data_root}/sf0.01", {"circuits": ["circuitId"], "constructors": ["constructorId"],
                                           "qualifying": ["raceId", "qualifyId"]}[name]
    wanted = raw(folder, name).drop_duplicates().sort_values("file_date").drop_duplicates(keys, keep="last")
    got = getattr(jobs, f"ingest_{name}")(spark, folder).toPandas()
    assert len(got) == len(wanted) > 0
    ids = ["_".join(["".join("_" + c.lower() if c.isupper() else c for c in k)]) for k in keys]
    assert set(map(tuple, got[ids].values.tolist())) == set(map(tuple, wanted[keys].values.tolist()))
    assert sorted(got.file_date) == sorted(wanted.file_date)
