"""Mixing sources to target sizes by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight, which
orders a source's documents as Efraimidis and Spirakis' sampling does: better
ones tend to come first. A source whose target exceeds its size is taken whole as
often as it fits; the rest is filled from the start of the order. Where the order
is cut is found by summing sizes in ranges of keys, then in ranges of the range
that holds the cut, and by sorting only the few documents left in the last one, so
no source has to be sorted or held in one task. The same rows always give the
same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.columns import SPACE, fresh
from pitwall.session import stored

#: Ranges that a range of keys is cut into, each of two times.
RANGES = 4096


def size_of(text: Column) -> Column:
    """Number of words; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def quality_of(text: Column, size: Column) -> Column:
    """Between 0.1 and 1: lower the more symbols a text has for its words."""
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1)))


def draw(id_: Column, weight: Column, seed: int) -> Column:
    """A number between 0 and 1 that orders rows as exponential keys divided
    by their weights do. It depends on the id and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 11) + 0.5) / float(1 << 53)
    return 1 - F.pow(uniform, 1 / weight)


def cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each group's order is cut so that what comes before has about the
    size of the group's budget.

    ``rows``: ``part``, ``draw``, ``doc_id``, ``size``; ``budgets``: ``part``,
    ``budget``. Returns ``part``, ``last_draw``, ``last_id`` of the last row
    taken; groups that take none are left out. The row at the cut is taken if
    that brings the sum closer to the budget.
    """
    level = F.lit(1.0)
    for _ in range(2):
        level = level * RANGES
        at = F.floor(F.col("draw") * level)
        inside = rows.join(budgets, "part")
        if "range" in budgets.columns:
            inside = inside.where(F.floor(F.col("draw") * (level / RANGES)) == F.col("range"))
        before = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sums = (inside.groupBy("part", "budget", at.alias("range")).agg(F.sum("size").alias("size"))
                .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))))
        budgets = stored(sums.where("before <= budget").groupBy("part")
                         .agg(F.max_by(F.struct("range", (F.col("budget") - F.col("before")).alias("budget")), "range")
                              .alias("x")).select("part", "x.*"), "cuts")
    held = (rows.join(budgets, "part").where(F.floor(F.col("draw") * level) <= F.col("range"))
            .withColumn("in", F.floor(F.col("draw") * level) == F.col("range")))
    order = Window.partitionBy("part").orderBy("draw", "doc_id")
    last = (held.where("in").withColumn("sum", F.sum("size").over(order))
            .where(F.col("sum") - F.col("size") / 2 <= F.col("budget"))
            .groupBy("part").agg(F.max(F.struct("draw", "doc_id")).alias("x"))
            .select("part", F.col("x.draw").alias("last_draw"), F.col("x.doc_id").alias("last_id")))
    # Without a row of its own the last range still ends what comes before it.
    return (budgets.join(last, "part", "left")
            .select("part", F.coalesce("last_draw", F.col("range") / level).alias("last_draw"),
                    F.coalesce("last_id", F.lit(-(1 << 63))).alias("last_id")))


def targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2) -> DataFrame:
    """``target`` for each source of ``sizes`` (``source``, ``source_size``;
    one row per source).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total`` times all sizes; none gets over ``most`` times its own size, and
    what it can't take goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filled = Window.orderBy("fills", "source")
    limit = F.col("source_size") * F.lit(float(most))
    s = (sizes.withColumn("weight", weight).withColumn("limit", limit)
         .withColumn("fills", F.col("limit") / F.col("weight"))
         .withColumn("pool", F.sum("source_size").over(everything) * F.lit(float(total)))
         .withColumn("others", F.sum("weight").over(everything) - F.sum("weight").over(filled))
         .withColumn("full", F.sum("limit").over(filled) + F.col("fills") * F.col("others") <= F.col("pool"))
         .withColumn("rest", F.col("pool") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)))
         .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)))
    return s.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.least("limit", F.col("weight") * F.col("rest") / F.col("open"))).alias("target"))


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, any others) with a struct column
    of ``size``, ``source_size``, ``target`` and ``taken``, its last column.

    ``taken`` is 0 or the document's size times how often the mix has it. A null
    text has size 0. Rows without an id and rows that repeat one draw the same
    number and are taken or left together. ``shares``: see :func:`targets`.
    """
    own, mark = fresh(docs, "_own"), fresh(docs, "_mix")
    size = size_of(F.col("text"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63) + 1))
    source = F.col("source").cast("string")
    featured = docs.withColumn(own, F.struct(
        key.alias("doc_id"), size.alias("size"), source.alias("source"),
        draw(key, quality_of(F.col("text"), size), seed).alias("draw")))
    rows = stored(featured.select(f"{own}.*"), "sizes")
    plan = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
                  .withColumn("times", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                  .withColumn("budget", F.col("target") - F.col("times") * F.col("source_size"))
                  .withColumn("part", F.xxhash64("source", F.col("source").isNull())), "targets")
    cut = cuts(rows.withColumn("part", F.xxhash64("source", F.col("source").isNull())),
               plan.select("part", "budget"))
    plan = stored(plan.join(cut, "part", "left").select(F.struct("*").alias(mark)), "plan")
    row, of = (lambda c: F.col(f"{own}.{c}")), (lambda c: F.col(f"{mark}.{c}"))
    first = ((row("draw") < of("last_draw")) | ((row("draw") == of("last_draw")) & (row("doc_id") <= of("last_id"))))
    taken = row("size") * (of("times") + F.coalesce(first, F.lit(False)).cast("long"))
    return (featured.join(plan, row("source").eqNullSafe(of("source")))
            .select(*[docs[c] for c in docs.columns],
                    F.struct(row("size").alias("size"), of("source_size").alias("source_size"),
                             of("target").alias("target"), taken.alias("taken")).alias(mark)))


def mixed(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    out = mix(docs, seed, **shares)
    mark = out.columns[-1]
    times = (F.col(f"{mark}.taken") / F.greatest(F.col(f"{mark}.size"), F.lit(1))).cast("int")
    again = F.explode(F.array_repeat(F.lit(1), times)).alias(mark)
    return out.select(*docs.columns, again).drop(mark)
