"""As-of joins of facts to versioned dimension rows.

A fact delivered in drop D must see each dimension row (race, driver, team,
circuit) as it stood after drop D: the latest delivery with ``file_date <=
D``. Versions are turned into validity ranges ``[valid_from, valid_to)`` and
the join is an equi-join on the id with a range filter, so every fact row
matches at most one version and no aggregation over matches is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_DATE = "file_date"
#: Facts of one key that a task of a shuffled join takes.
HOT_ROWS = 1_000_000


class Dimension(NamedTuple):
    """Version ranges of a dimension, and whether they are ``few`` enough for every task
    to have them all; None leaves the choice to Spark."""

    ranges: DataFrame
    few: bool | None = None


def version_ranges(versions: DataFrame, key: str, order_col: str = FILE_DATE) -> DataFrame:
    """One row per (key, drop) with ``valid_from`` and ``valid_to`` (the next
    drop that re-delivered the key, NULL for the current version).

    Copies of a key within one drop are collapsed; a key has few versions,
    so the window per key stays small.
    """
    w1 = Window.partitionBy(key, order_col).orderBy(F.lit(1))
    one = (versions.withColumn("_rn", F.row_number().over(w1))
           .where(F.col("_rn") == 1).drop("_rn"))
    w = Window.partitionBy(key).orderBy(order_col)
    return (one.withColumn("valid_to", F.lead(order_col).over(w))
            .withColumnRenamed(order_col, "valid_from"))


def current_versions(versions: DataFrame) -> Dimension:
    """Treat a snapshot table as a single always-valid version."""
    return Dimension(versions.withColumn("valid_from", F.lit("0000-00-00"))
                     .withColumn("valid_to", F.lit(None).cast("string")))


def with_copies(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                per_task: int = HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_copy`` to join on besides the key.

    The facts of a key with more than ``per_task`` rows are dealt over as many copies of
    its versions as it takes; other keys have one. Such keys are few, at most one for
    every ``per_task`` facts, so the list of them is broadcast."""
    hot = F.broadcast(facts.groupBy(F.col(fact_key).alias("_hot")).count().where(F.col("count") > per_task)
                      .select("_hot", F.ceil(F.col("count") / per_task).cast("int").alias("_copies")))
    dealt = F.pmod(F.xxhash64(*facts.columns), F.coalesce("_copies", F.lit(1))).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1))
    return (facts.join(hot, F.col(fact_key) == F.col("_hot"), "left").withColumn("_copy", dealt).drop("_hot", "_copies"),
            versions.join(hot, F.col(version_key) == F.col("_hot"), "left")
            .withColumn("_version_copy", copies).drop("_hot", "_copies"))


def as_of_join(facts: DataFrame, dimension: Dimension, fact_key: str, version_key: str,
               columns: Sequence[str], *, at: str = FILE_DATE, how: str = "inner",
               prefix: str = "", per_task: int = HOT_ROWS) -> DataFrame:
    """Attach ``columns`` of the version of ``version_key`` valid at ``at``.

    Few versions are sent to every task. Otherwise both sides are shuffled by key, the
    facts of a frequent key over several tasks.
    """
    r = dimension.ranges.select(F.col(version_key).alias("_vk"), "valid_from", "valid_to",
                                *[F.col(c).alias(prefix + c) for c in columns])
    cond = ((F.col(fact_key) == F.col("_vk"))
            & (F.col("valid_from") <= F.col(at))
            & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    if dimension.few:
        r = F.broadcast(r)
    elif dimension.few is not None:
        facts, r = with_copies(facts, r, fact_key, "_vk", per_task)
        cond = cond & (F.col("_copy") == F.col("_version_copy"))
    return facts.join(r, cond, how).drop("_vk", "valid_from", "valid_to", "_copy", "_version_copy")
