"""Ranks at moments of the past against counting every entry."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_at


@pytest.mark.parametrize("seed", range(2))
def test_ranks_equal_a_count_of_all_entries(spark, seed):
    rng = random.Random(seed)
    spans = []
    for _ in range(3000):
        since = rng.randint(0, 8)
        spans.append((rng.choice([1, 1, 1, 2, None]), rng.choice([0, 0, rng.randint(0, 900)]), rng.randint(0, 2), since,
                      rng.choice([None, since + rng.randint(1, 4)])))
    asked = [(g, p, w, rng.randint(s, (u or 12) - 1)) for g, p, w, s, u in rng.sample(spans, 700)]
    frame = spark.createDataFrame(spans, "season int, points long, wins long, since long, until long")
    rows = spark.createDataFrame(asked, "season int, points long, wins long, at long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sliced = frame.repartitionByRange("season", F.desc("points")).where("season = 1")
        assert sliced.select(F.spark_partition_id()).distinct().count() > 2
        got = rank_at(rows, frame, "season", ["points", "wins"], "at", "since", "until").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(str, [r[:4] for r in got])) == sorted(map(str, asked))
    for r in got:
        above = [s for s in spans if s[0] == r.season and s[3] <= r["at"] and (s[4] is None or r["at"] < s[4])
                 and s[1:3] > (r.points, r.wins)]
        assert r["rank"] == 1 + len(above)
