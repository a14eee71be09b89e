"""Upsert, merge, sequence and window operators on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import race_timestamp
from pitwall.operators.sequence import ordered_sequence, trailing_window
from pitwall.operators.upsert import upsert
from pitwall.plans.gold import dominance
from pitwall.plans.lakehouse import Lakehouse
from pitwall.plans.windows import with_batch_window
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import with_file_date

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-04"


def feed_df(spark, name, rows):
    return spark.createDataFrame(rows, with_file_date(FEEDS[name].raw_schema))


def result(rid, race, drv, team, pos, pts, drop):
    return (rid, race, drv, team, None, 1, pos, str(pos) if pos else "R", pos or 20, float(pts),
            50, None, None, None, None, None, None, "1", drop)


@pytest.fixture
def golden(spark):
    """Four named drivers, driver 99 unknown; two teams; one 2020 race and
    two 2021 races; a duplicate, an orphan, a fractional score and a late
    correction, over two drops."""
    # All rows below are made up for the test.
    circuits = feed_df(spark, "circuits", [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, None, "u", D1)])
    races = feed_df(spark, "races", [
        (1, 2020, 1, 1, "Opening Grand Prix", dt.date(2020, 7, 5), "13:10:00", "u", D1),
        (2, 2021, 1, 1, "Spring Grand Prix", dt.date(2021, 3, 14), "\\N", "u", D1),
        (3, 2021, 2, 1, "Summer Grand Prix", dt.date(2021, 3, 28), "14.10.00", "u", D2)])
    constructors = feed_df(spark, "constructors", [(1, "red", "Red", "X", "u", D1),
                                                   (2, "blue", "Blue", None, "u", D1)])
    drivers = feed_df(spark, "drivers", [
        (i, f"d{i}", None, None, {"forename": f, "surname": s}, None, "N", "u", D1)
        for i, f, s in ((1, "Ann", "Alpha"), (2, "Bo", "Beta"), (3, "Cy", "Gamma"), (4, "Di", "Delta"))])
    results = feed_df(spark, "results", [
        result(1, 1, 1, 1, 1, 25, D1), result(2, 1, 3, 2, 2, 18, D1), result(3, 1, 3, 2, 5, 10, D1),
        result(4, 2, 1, 1, 1, 25, D1), result(5, 2, 2, 1, 10, 1.5, D1), result(6, 2, 3, 2, 11, 0, D1),
        result(7, 2, 4, 2, None, 0, D1), result(8, 2, 99, 2, 3, 15, D1),
        result(4, 2, 1, 1, 1, 25, D2), result(5, 2, 2, 1, 12, 0, D2),
        result(9, 3, 3, 2, 1, 25, D2), result(10, 3, 4, 2, 2, 25, D2)])
    empty = {n: feed_df(spark, n, []) for n in ("pit_stops", "lap_times", "qualifying")}
    return {"circuits": circuits, "races": races, "constructors": constructors,
            "drivers": drivers, "results": results, **empty}


def standings(lake, table, year, name_col):
    return sorted((r[name_col], r["total_points"], r["win"], r["rank"]) for r in
                  lake.table(table).where(F.col("race_year") == year).collect())


def folder_files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            p = os.path.join(root, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_golden_case(spark, golden, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    assert lake.process_batch(golden, [D1])
    counts = {r.table_name: r.row_count for r in lake.row_counts().collect()}
    assert (counts["results"], counts["race_results"], counts["calculated_race_results"]) == (7, 6, 4)
    assert standings(lake, "driver_standings", 2020, "driver_name") == [
        ("Ann Alpha", 25.0, 1, 1), ("Cy Gamma", 18.0, 0, 2)]
    assert standings(lake, "driver_standings", 2021, "driver_name") == [
        ("Ann Alpha", 25.0, 1, 1), ("Bo Beta", 1.5, 0, 2), ("Cy Gamma", 0.0, 0, 3),
        ("Di Delta", 0.0, 0, 3)]
    assert standings(lake, "constructor_standings", 2021, "team") == [
        ("Blue", 0.0, 0, 2), ("Red", 26.5, 1, 1)]
    scored = lake.table("calculated_race_results")
    assert scored.where(F.col("updated_date").isNotNull()).count() == 0
    r2d2 = scored.where((F.col("race_id") == 2) & (F.col("driver_id") == 2)).first()
    assert (r2d2.position, r2d2.points, r2d2.calculated_points) == (10, 1, 1)
    dom = [tuple(r) for r in dominance(scored, "driver_name", 2).collect()]
    assert dom == [("Ann Alpha", 2, 20, 10.0)]
    season_2020 = folder_files(f"{lake.path('driver_standings')}/race_year=2020")
    assert season_2020

    assert lake.process_batch(golden, [D2])
    counts = {r.table_name: r.row_count for r in lake.row_counts().collect()}
    assert (counts["results"], counts["race_results"], counts["calculated_race_results"]) == (9, 8, 6)
    assert standings(lake, "driver_standings", 2020, "driver_name") == [
        ("Ann Alpha", 25.0, 1, 1), ("Cy Gamma", 18.0, 0, 2)]
    assert folder_files(f"{lake.path('driver_standings')}/race_year=2020") == season_2020
    assert standings(lake, "driver_standings", 2021, "driver_name") == [
        ("Ann Alpha", 25.0, 1, 1), ("Bo Beta", 0.0, 0, 4), ("Cy Gamma", 25.0, 1, 1),
        ("Di Delta", 25.0, 0, 3)]
    assert standings(lake, "constructor_standings", 2021, "team") == [
        ("Blue", 50.0, 1, 1), ("Red", 25.0, 1, 2)]
    scored = lake.table("calculated_race_results")
    r2d2 = scored.where((F.col("race_id") == 2) & (F.col("driver_id") == 2)).first()
    assert (r2d2.position, r2d2.points, r2d2.calculated_points) == (10, 1, 1)
    updated = [(r.race_id, r.driver_id) for r in
               scored.where(F.col("updated_date").isNotNull()).collect()]
    assert updated == [(2, 1)]
    dom = sorted(tuple(r) for r in dominance(scored, "driver_name", 2).collect())
    assert dom == [("Ann Alpha", 2, 20, 10.0), ("Cy Gamma", 2, 19, 9.5)]
    races = {r.race_id: r.race_timestamp for r in lake.table("races").collect()}
    assert races[1] == dt.datetime(2020, 7, 5, 13, 10) and races[2] is None and races[3] is None


def test_replay_changes_only_audit_times(spark, golden, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    lake.process_batch(golden, [D1])
    lake.process_batch(golden, [D2])
    cols = [c for c in lake.columns("race_results") if c != "created_date"]
    before = sorted(tuple(r) for r in lake.table("race_results").select(*cols).collect())
    standings_before = sorted(tuple(r) for r in lake.table("driver_standings").collect())
    lake.process_batch(golden, [D2])
    after = sorted(tuple(r) for r in lake.table("race_results").select(*cols).collect())
    assert after == before
    assert sorted(tuple(r) for r in lake.table("driver_standings").collect()) == standings_before


def test_moved_result_leaves_the_old_team_however_drops_are_batched(spark, golden, scratch_dir):
    # Made up: the only Blue result of 2020 moves to Red in the second drop.
    moved = feed_df(spark, "results", [result(2, 1, 3, 1, 2, 18, D2)])
    raw = {**golden, "results": golden["results"].unionByName(moved)}
    at_once, one_by_one = Lakehouse(spark, f"{scratch_dir}/a"), Lakehouse(spark, f"{scratch_dir}/b")
    at_once.process_batch(raw, [D1, D2])
    one_by_one.process_batch(raw, [D1])
    one_by_one.process_batch(raw, [D2])
    for lake in (at_once, one_by_one):
        assert standings(lake, "constructor_standings", 2020, "team") == [
            ("Blue", 18.0, 0, 2), ("Red", 43.0, 1, 1)]


def test_drops_in_reverse_give_the_same_tables(spark, golden, scratch_dir):
    # Made up: the third drop swaps the first two of race 3.
    swapped = feed_df(spark, "results", [result(9, 3, 3, 2, 2, 18, D3), result(10, 3, 4, 2, 1, 25, D3)])
    raw = {**golden, "results": golden["results"].unionByName(swapped)}
    tables = []
    for drops in ([D1, D2, D3], [D3, D2, D1]):
        lake = Lakehouse(spark, f"{scratch_dir}/{drops[0]}")
        for drop in drops:
            lake.process_batch(raw, [drop])
        times = {"ingestion_date", "created_date", "updated_date"}
        tables.append({t: sorted((tuple(r) for r in lake.table(t).select(
            *[c for c in lake.columns(t) if c not in times]).collect()), key=str)
            for t in ("races", "results", "race_results", "driver_standings", "constructor_standings",
                      "calculated_race_results")})
        updated = lake.table("calculated_race_results").where("updated_date is not null")
        tables[-1]["updated"] = sorted((r.race_id, r.driver_id) for r in updated.collect())
    assert tables[0] == tables[1]


def test_a_large_folder_is_written_by_several_tasks(spark, scratch_dir):
    from pitwall.operators.upsert import overwrite_table
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id < 190000, 1, id % 5) as part", "uuid() as text")
        overwrite_table(rows, f"{scratch_dir}/t", "part")
    finally:
        spark.conf.set(advisory, before)
    assert len([f for f in os.listdir(f"{scratch_dir}/t/part=1") if f.endswith(".parquet")]) > 1


def test_conflicting_keys_fail_before_any_write(spark, scratch_dir):
    # Made-up pit stops: two different rows share a key in one drop.
    schema = "race_id bigint, driver_id bigint, stop string, lap int, file_date string, race_bucket bigint"
    good = spark.createDataFrame([(1, 1, "1", 10, D1, 0)], schema)
    path = f"{scratch_dir}/stops"
    upsert(spark, good, path, ["race_id", "driver_id", "stop"], "race_bucket")
    before = folder_files(path)
    clash = spark.createDataFrame([(1, 1, "1", 11, D2, 0), (1, 1, "1", 12, D2, 0)], schema)
    with pytest.raises(Exception, match="conflicting"):
        upsert(spark, clash, path, ["race_id", "driver_id", "stop"], "race_bucket")
    assert folder_files(path) == before


def test_null_keys_never_match_and_copies_count_once(spark, scratch_dir):
    # Made-up pit stops with a missing driver, delivered in two drops.
    schema = "race_id bigint, driver_id bigint, stop string, lap int, file_date string, race_bucket bigint"
    path = f"{scratch_dir}/stops"
    first = spark.createDataFrame([(1, None, "1", 10, D1, 0), (1, None, "1", 10, D1, 0),
                                   (1, 2, "1", 9, D1, 0)], schema)
    upsert(spark, first, path, ["race_id", "driver_id", "stop"], "race_bucket")
    again = spark.createDataFrame([(1, None, "1", 10, D2, 0), (1, 2, "1", 8, D2, 0)], schema)
    upsert(spark, again, path, ["race_id", "driver_id", "stop"], "race_bucket")
    rows = sorted(((r.driver_id, r.lap, r.file_date) for r in spark.read.parquet(path).collect()),
                  key=str)
    assert rows == sorted([(None, 10, D1), (None, 10, D2), (2, 8, D2)], key=str)


def test_sequence_splits_a_hot_group(spark):
    rows = [(1, i) for i in range(3000)] + [(g, i) for g in range(2, 40) for i in range(7)]
    df = spark.createDataFrame(rows, "g bigint, t bigint")
    out = ordered_sequence(df, ["g"], ["t"], slices=16, group_bound=40)
    got = {(r.g, r.t): r.seq for r in out.collect()}
    assert all(got[(g, t)] == t + 1 for g, t in rows)
    rolled = trailing_window(out, ["g"], "seq", 5, {"s": F.sum("t"), "n": F.count(F.lit(1))}, chunk=64)
    for r in rolled.where(F.col("g") == 1).collect():
        lo = max(0, r.t - 4)
        assert r.s == sum(range(lo, r.t + 1)) and r.n == r.t - lo + 1


def test_dominance_threshold_and_range(spark):
    rows = ([("fifty", 2001, 5)] * 50 + [("forty-nine", 2010, 10)] * 49
            + [("old", 2000, 10)] * 60 + [("new", 2021, 10)] * 60)
    df = spark.createDataFrame(rows, "driver_name string, race_year int, calculated_points int")
    assert [r.driver_name for r in dominance(df, "driver_name", 50, (2001, 2010)).collect()] == ["fifty"]
    assert [r.driver_name for r in dominance(df, "driver_name", 50).collect()][-1] == "fifty"


def test_weekly_window_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 21, 21, 59, 59),), (dt.datetime(2021, 3, 21, 22, 0, 0),)],
                               "ts timestamp")
    labels = [r.batch_label for r in with_batch_window(df, "ts").orderBy("ts").collect()]
    assert labels == ["2021-03-21", "2021-03-28"]


def test_race_timestamp_parsing(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 28), t) for t in
                                ("15:00:00", None, "\\N", "14.10.00", "25:00:00")],
                               "d date, t string")
    got = [r.ts for r in df.select(race_timestamp("d", "t").alias("ts")).collect()]
    assert got == [dt.datetime(2021, 3, 28, 15, 0), None, None, None, None]


def test_catalog_view_binds_the_drop(spark):
    from pitwall.sources.catalog import view
    spark.createDataFrame([(1, D1), (2, D2)], "id int, file_date string").createOrReplaceTempView("drops_t")
    df = view(spark, "one_drop", "SELECT id FROM drops_t WHERE file_date = :file_date", D2)
    assert [r.id for r in spark.table("one_drop").collect()] == [2] and df.count() == 1
    with pytest.raises(ValueError):
        view(spark, "bad", "SELECT 1", "2021-3-1' OR '1'='1")


def test_components_of_a_long_chain(spark):
    from pitwall.operators.graph import connected_components
    nodes = spark.range(1010)
    chain = spark.range(999).selectExpr("(id * 617) % 1000 as src", "((id + 1) * 617) % 1000 as dst")
    edges = chain.union(spark.createDataFrame([(1001, 1001), (1005, 1003), (1003, 1004), (1004, 1005)], "src long, dst long"))
    got = {r.id: r.label for r in connected_components(nodes, edges).collect()}
    want = {i: 0 if i < 1000 else 1003 if i in (1003, 1004, 1005) else i for i in range(1010)}
    assert got == want
