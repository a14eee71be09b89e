"""Reductions of repeated deliveries.

Every reduction here is a window over the key, so it plans as one shuffle on
the key (Catalyst reuses an existing partitioning on a subset of the key) and
keeps whole rows without collecting a group anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_DATE = "file_date"


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def lowest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one that sorts first on ``order_by`` (repeatable
    when ``order_by`` makes rows distinct, or ties are exact copies)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = FILE_DATE,
                   all_rows_of_latest: bool = False,
                   value_cols: Sequence[str] | None = None,
                   reject_conflicting: bool = False, gathered_by: Sequence[str] = ()) -> DataFrame:
    """Fold a batch of drops as if they were applied one after another.

    Per non-NULL key, the rows of the latest drop survive. A row with a NULL
    key part never matches, so each drop's copy of it survives (exact repeats
    within one drop once, compared on ``value_cols``, default all columns).

    With ``all_rows_of_latest`` every row of the latest drop is kept (a key
    may carry several rows); otherwise one row, the key being unique within
    a drop up to exact copies. ``reject_conflicting`` then fails the job
    when two different rows of one drop share a non-NULL key; the check
    rides on the same sorted window, so it costs no extra pass. ``gathered_by`` names
    functions of the key by which ``df`` is partitioned already; it isn't shuffled again then.
    """
    nonnull = all_not_null(keys)
    value_cols = list(value_cols or df.columns)
    if all_rows_of_latest:
        w = Window.partitionBy(*keys)
        return (df.withColumn("_latest", F.max(order_col).over(w))
                .where(~nonnull | (F.col(order_col) == F.col("_latest")))
                .drop("_latest"))
    compared = [c for c in dict.fromkeys(value_cols + [order_col]) if c in df.columns]
    # Rows with a NULL key part: each drop's distinct copy, in a branch of
    # their own, so the keyed branch reads only the columns asked for (and
    # Parquet null counts skip the row groups without such rows).
    nulls = df.where(~nonnull).dropDuplicates(compared)
    keyed = df.where(nonnull)
    if not reject_conflicting:
        wo = Window.partitionBy(*gathered_by, *keys).orderBy(F.col(order_col).desc())
        return (keyed.withColumn("_rn", F.row_number().over(wo))
                .where(F.col("_rn") == 1).drop("_rn").unionByName(nulls))
    # Rows of one drop are neighbours, so if any two of them differ, two neighbours do. They
    # are compared column by column: a struct of the row would be sorted along with the row.
    wo = Window.partitionBy(*gathered_by, *keys).orderBy(F.col(order_col).desc())
    before = {c: f"_before_{i}" for i, c in enumerate(compared) if c not in keys}
    out = keyed.withColumns({"_rn": F.row_number().over(wo),
                             **{b: F.lag(c).over(wo) for c, b in before.items()}})
    same = [F.col(c).eqNullSafe(F.col(b)) for c, b in before.items() if c != order_col]
    clash = ((F.col("_rn") > 1) & (F.col(before[order_col]) == F.col(order_col))
             & ~reduce(and_, same, F.lit(True)))
    msg = F.concat(F.lit("conflicting rows for key ("),
                   F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]),
                   F.lit(") in drop "), F.col(order_col).cast("string"))
    return (out.where(F.when(clash, F.raise_error(msg)).otherwise(F.col("_rn") == 1))
            .drop("_rn", *before.values()).unionByName(nulls))
