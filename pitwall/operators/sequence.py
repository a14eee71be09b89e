"""Positions within ordered groups that may be huge (one driver may hold a
large share of all results).

A window ``partitionBy(driver)`` would send a whole group to one task.
Instead rows are range-partitioned on (group, order), so a hot group is
split across many tasks in order; each task numbers its rows locally; a
tiny table of per-(group, task) counts gives each slice its offset; and
the offsets are attached back by a join that is broadcast when the table's
bound allows it. Every step is bounded by partition size, not group size.
The numbered slices are written to the shared checkpoint folder once, so
every consumer, and any retry, sees the same numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.bounded import broadcast_bounded


def ordered_sequence(df: DataFrame, group: Sequence[str], order: Sequence[str],
                     out: str = "seq", slices: int | None = None,
                     group_bound: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in
    ``order``. ``order`` must be total within a group (end it with a unique
    column), which also makes the numbering repeatable after a retry.
    ``group_bound`` bounds the number of distinct groups (for the broadcast
    of the offsets)."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*group, *order]
    # Numbered once and stored: both uses below must see the same slices,
    # and a recomputation could sample different range bounds.
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select(*group, "_pid", "_first", "_before")
    if group_bound is not None:
        offsets = broadcast_bounded(offsets, group_bound + n)
    return (ranged.join(offsets, [*group, "_pid"])
            .withColumn(out, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_before"))


def trailing_window(df: DataFrame, group: Sequence[str], seq: str, width: int,
                    aggs: dict, chunk: int = 4096) -> DataFrame:
    """Aggregates over each row and the ``width - 1`` rows before it in its
    group (by ``seq`` from :func:`ordered_sequence`).

    Groups are cut into chunks of ``chunk`` positions; the last ``width - 1``
    rows of each chunk are copied into the next one as a halo, so a window
    over (group, chunk) sees every row it needs and stays bounded.
    """
    c = F.floor((F.col(seq) - 1) / chunk)
    base = df.withColumn("_chunk", c).withColumn("_halo", F.lit(False))
    halo = (df.where(((F.col(seq) - 1) % chunk) >= chunk - (width - 1))
            .withColumn("_chunk", c + 1).withColumn("_halo", F.lit(True)))
    both = base.unionByName(halo)
    w = (Window.partitionBy(*group, "_chunk").orderBy(seq)
         .rowsBetween(-(width - 1), 0))
    out = both
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.where(~F.col("_halo")).drop("_chunk", "_halo")
