import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import mix, mixed, targets


def fill(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Targets by handing out the excess again and again."""
    names = sorted((k for k in sizes if k is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    w = {k: weights[i % len(weights)] for i, k in enumerate(names)}
    pool, out, free = total * sum(sizes.values()), {}, set(names)
    while free:
        share = {k: pool * w[k] / sum(w[j] for j in free) for k in free}
        over = {k for k in free if share[k] > most * sizes[k]}
        if not over:
            return out | share
        for k in over:
            out[k] = most * sizes[k]
            pool -= out[k]
        free -= over
    return out


@pytest.mark.parametrize("sizes", [{"b": 100, "a": 10, None: 50, "é": 7, "z": 0}, {"x": 5}, {"x": 0, "y": 0},
                                   {f"s{i}": i * i for i in range(30)}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in targets(df).collect()}
    want = fill(sizes)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * (1 + want[k]) for k in want)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 17) + "#" * (i % 3), "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(3000)]
    rows += [(None, "a b", "a"), (5, "a", "a"), (5, "a", "a"), (3001, None, "q")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("_mix", F.lit(1))
    out = mix(df)
    assert out.columns == [*df.columns, "_mix_"]
    got = out.select("doc_id", "source", "_mix_.*").toPandas()
    assert len(got) == len(rows) and ((got.taken == 0) | (got.taken % got["size"].clip(1) == 0)).all()
    assert (got.taken <= 2 * got["size"]).all()
    for _, part in got.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= part["size"].max()
    again = mix(df.repartition(5)).select("doc_id", "source", "_mix_.*").toPandas()
    order = ["doc_id", "source", "size"]
    assert got.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert mixed(df).columns == df.columns
    assert mixed(df).count() == (got.taken / got["size"].clip(1)).sum()
    assert mix(df.limit(0)).count() == 0
