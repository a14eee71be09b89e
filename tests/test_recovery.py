"""Jobs that stop midway leave readable tables, and running them again gives what an
undisturbed run gives; upserts read only the folders that they change."""

import glob

import pytest
from pyspark.sql import functions as F

from pitwall.operators.asof import Dimension, as_of_join, version_ranges
from pitwall.operators.upsert import upsert
from pitwall.plans import lakehouse
from pitwall.plans.lakehouse import ALL_TABLES, Lakehouse
from tests.test_operators import D1, D2, D3, feed_df, golden, result

TIMES = {"ingestion_date", "created_date"}


@pytest.fixture
def unnamed(spark, golden):
    """The golden feeds with made-up rows whose key has a NULL part: a driver without
    a surname in races of both drops, and a pit stop without a driver."""
    drivers = feed_df(spark, "drivers", [(7, "x", None, None, ("Ed", None), None, "Xish", "u", D1)])
    results = feed_df(spark, "results", [result(20, 1, 7, 1, 3, 15, D1), result(21, 3, 7, 1, 4, 12, D2)])
    stops = feed_df(spark, "pit_stops", [(1, None, "1", 5, "14:00:00", "20.1", 20100, D1), (3, None, "1", 6, "14:00:00", "20.2", 20200, D2)])
    return {**golden, "drivers": golden["drivers"].unionByName(drivers), "results": golden["results"].unionByName(results),
            "pit_stops": golden["pit_stops"].unionByName(stops)}


def contents(lake):
    out = {}
    for name in ALL_TABLES:
        table = lake.table(name)
        if table is None:
            continue
        if "updated_date" in table.columns:
            table = table.withColumn("updated_date", F.col("updated_date").isNotNull())
        out[name] = sorted(str(tuple(r)) for r in table.drop(*TIMES).collect())
    return out


def test_repeated_after_a_failure(spark, unnamed, scratch_dir, monkeypatch):
    calm, shaken = Lakehouse(spark, f"{scratch_dir}/calm"), Lakehouse(spark, f"{scratch_dir}/shaken")
    for drop in (D1, D2):
        calm.process_batch(unnamed, [drop])
    wanted = contents(calm)
    assert sum("None" in r for r in wanted["race_results"]) >= 2 and len(wanted["pit_stops"]) >= 2

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    shaken.process_batch(unnamed, [D1])
    # Stopped once with everything written but the note that it is done, once before race results.
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(Lakehouse, "_mark_done", stop)
        shaken.process_batch(unnamed, [D2])
    assert contents(shaken) == wanted
    real = lakehouse.upsert
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(lakehouse, "upsert", lambda s, rows, path, *a, **k: stop() if path.endswith("race_results")
                  else real(s, rows, path, *a, **k))
        shaken.process_batch(unnamed, [D2])
    shaken.process_batch(unnamed, [D2])
    assert contents(shaken) == wanted
    # A deliberate second run of a completed drop does add rows without a full key.
    shaken.process_batch(unnamed, [D2])
    assert len(contents(shaken)["race_results"]) == len(wanted["race_results"]) + 1
    assert len(contents(shaken)["pit_stops"]) == len(wanted["pit_stops"]) + 1


def test_a_failed_replacement_leaves_the_old_table(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    columns = {f: F.lit(None).cast("string") for f in lake.columns("circuits")}
    rows = spark.range(3).select(*[F.col("id").alias(c) if c == "circuit_id" else v.alias(c) for c, v in columns.items()])
    lake.replace("circuits", rows)
    broken = lake.table("circuits").withColumn("circuit_id", F.when(F.col("circuit_id") < 2, F.col("circuit_id"))
                                               .otherwise(F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        lake.replace("circuits", broken)
    for reader in (lake, Lakehouse(spark, scratch_dir)):
        assert sorted(r.circuit_id for r in reader.table("circuits").collect()) == [0, 1, 2]
    assert lake.superseded().count() == 0
    lake.replace("circuits", lake.table("circuits").where("circuit_id = 1"))
    assert [r.circuit_id for r in Lakehouse(spark, scratch_dir).table("circuits").collect()] == [1]
    assert lake.superseded().count() == 1


def test_upsert_reads_touched_folders_only(spark, scratch_dir):
    path, schema = f"{scratch_dir}/t", "id long, value int, file_date string, bucket long"
    upsert(spark, spark.createDataFrame([(i, 0, D1, i // 10) for i in range(40)] + [(None, 0, D1, None)], schema), path, ["id"], "bucket")
    # Deliberately damaged for the test: reading this folder would fail.
    for name in glob.glob(f"{path}/bucket=3/*.parquet"):
        with open(name, "r+b") as file:
            file.write(b"damaged")
            file.truncate(64)
    new = spark.createDataFrame([(5, 1, D2, 0), (15, 1, D2, 1), (None, 1, D2, None)], schema)
    upsert(spark, new, path, ["id"], "bucket")
    got = {(r.id, r.value) for r in spark.read.schema(schema).parquet(path).where("bucket < 3 or bucket is null").collect()}
    assert got == {(i, int(i in (5, 15))) for i in range(30)} | {(None, 0), (None, 1)}


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    facts = spark.createDataFrame([(1 if i % 3 else i, i, (D1, D2, D3)[i % 3]) for i in range(3000)], "driver long, n int, file_date string")
    versions = spark.createDataFrame([(d, f"{d} {t}", t) for d in range(3000) for t in ((D1, D3) if d % 2 else (D1,))],
                                     "id long, name string, file_date string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = as_of_join(facts, Dimension(version_ranges(versions, "id"), few=False), "driver", "id", ["name"], per_task=100)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 3000 and joined.columns == ["driver", "n", "file_date", "name"]
    assert all(r.name == f"{r.driver} {D3 if r.driver % 2 and r.file_date == D3 else D1}" for r in rows)
    assert len({r.task for r in rows if r.driver == 1}) > 4
