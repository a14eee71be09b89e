"""The upsert for large fact tables against the general one, on made-up laps."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators import upsert as upserts
from pitwall.operators.dedupe import latest_per_key
from pitwall.operators.upsert import upsert, upsert_gathered

SCHEMA = "race_id bigint, driver_id bigint, lap int, ms int, file_date string, race_bucket bigint"
KEYS = ["race_id", "driver_id", "lap"]


def drop(rng, day):
    """Laps of a few races, some without a race or driver, some delivered twice."""
    rows = []
    for race in [*rng.sample(range(40), 12), None]:
        for driver in (1, 2, None):
            rows += [(race, driver, lap, rng.randrange(99), day, None if race is None else race // 16) for lap in (1, 2)]
    return rows + rows[:5]


def test_equals_the_general_upsert(spark, scratch_dir):
    rng = random.Random(4)
    days = [["2021-03-21"], ["2021-04-04", "2021-04-11"], ["2021-03-28"]]  # the last one comes late
    for i, batch in enumerate(days):
        rows = spark.createDataFrame([r for day in batch for r in drop(rng, day)], SCHEMA)
        upsert(spark, rows, f"{scratch_dir}/a", KEYS, "race_bucket", batch=str(i))
        for _ in range(1 + (i == 1)):  # a batch that runs again changes nothing
            upsert_gathered(spark, rows, f"{scratch_dir}/b", KEYS, "race_bucket", F.floor(F.col("race_id") / 4), batch=str(i))
    a, b = (sorted(map(str, spark.read.parquet(f"{scratch_dir}/{t}").collect())) for t in "ab")
    assert a == b and len(a) > 100


def test_gathered_rows_are_not_shuffled_again(spark, capsys):
    rows = spark.createDataFrame([(1, 1, 1, 5, "2021-03-21", 0)], SCHEMA).repartition("race_bucket")
    latest_per_key(rows, KEYS, reject_conflicting=True, gathered_by=["race_bucket"]).explain()
    keyed = capsys.readouterr().out.split("Union")[1].split("HashAggregate")[0]
    assert keyed.count("Exchange") == 1


def test_only_keys_and_drops_are_sorted(spark, capsys):
    """Whole rows among the sorted columns would take several times the memory of the rows."""
    rows = spark.createDataFrame([(1, 1, 1, 5, "2021-03-21", 0)], SCHEMA)
    latest_per_key(rows, KEYS, reject_conflicting=True).explain()
    plan = capsys.readouterr().out
    assert "lag(" in plan and "struct" not in plan


def test_rows_of_one_drop_that_differ_are_rejected(spark):
    """Made-up laps: copies count once, also beside missing values; any other row of the drop is an error."""
    lap, other = (1, 1, 1, None, "2021-03-28", 0), (1, 1, 1, 6, "2021-03-28", 0)
    older = [(1, 1, 1, 7, "2021-03-21", 0)]

    def latest(rows):
        return latest_per_key(spark.createDataFrame(rows, SCHEMA), KEYS, reject_conflicting=True).collect()
    assert [tuple(r) for r in latest([lap, *older, lap, lap])] == [lap]
    for rows in ([lap, other, lap], [lap, lap, other], [*older, (1, 1, 1, 8, "2021-03-21", 0), lap]):
        with pytest.raises(Exception, match=r"conflicting rows for key \(1, 1, 1\)"):
            latest(rows)


def test_a_task_gathers_one_part_however_much_data_there_is(spark, scratch_dir):
    rows = spark.range(64).selectExpr("id as race_id", "1L as driver_id", "1 as lap", "5 as ms",
                                      "'2021-03-21' as file_date", "0L as race_bucket")
    upsert_gathered(spark, rows, f"{scratch_dir}/t", KEYS, "race_bucket", F.col("race_id"))
    files = spark.read.parquet(f"{scratch_dir}/t").select(F.input_file_name()).distinct().count()
    assert files > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_parts_do_not_meet_in_a_task(spark, scratch_dir):
    """Made-up races, each a part of its own: every task writes those of one part."""
    rows = spark.range(64).selectExpr("id as race_id", "1L as driver_id", "1 as lap", "5 as ms",
                                      "'2021-03-21' as file_date", "0L as race_bucket")
    upsert_gathered(spark, rows, f"{scratch_dir}/t", KEYS, "race_bucket", F.col("race_id"))
    races = spark.read.parquet(f"{scratch_dir}/t").groupBy(F.input_file_name()).agg(F.count_distinct("race_id").alias("n"))
    assert races.agg(F.max("n")).first()[0] == 1


def test_more_parts_than_one_shuffle_takes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(upserts, "UNSORTED_TASKS", 3)
    test_equals_the_general_upsert(spark, scratch_dir)
