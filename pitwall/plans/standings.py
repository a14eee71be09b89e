"""Season standings, kept up drop by drop.

After each drop, every season it touches is recomputed and upserted on
(season, name). Nothing is deleted, so a name keeps its rows of the last recompute
in which it appears, even if later ones lack it. A group with a NULL name never
matches, so each recompute adds it again. A batch of drops gives what its drops
would give one after another.

No row is repeated for the drops it outlives: a result counts from the drop that
brought it until the one that replaces it, a group's totals are running sums over
those changes, and ranks are counted for the moments at which a row is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_day
from pitwall.operators.dedupe import all_not_null
from pitwall.operators.ranking import rank_at, turns

FILE_DATE = "file_date"
#: Points are added up in whole steps, so that what is added and taken away again leaves nothing.
STEPS_PER_POINT = 1 << 30
#: Stands for a total without any points; it ranks last.
NO_POINTS = -(1 << 62)


def result_spans(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Race-result rows of the seasons that a batch touches, each with the moments
    ``_from`` which and ``_until`` which it counts.

    ``stored`` holds race results from before the batch, ``batch`` the new ones. A
    stored row counts from the start, a new one from its own drop, until the next
    delivery of its key (race, driver name); a new row older than the stored one of its
    key never does. A NULL name is never replaced.
    """
    key = ["race_id", "driver_name"]
    cols = [*key, "race_year", "driver_nationality", "team", "points", "position", FILE_DATE]
    rows = (batch.select(*cols).withColumn("_o", drop_day(FILE_DATE) * 2 + 1)
            .withColumn("_from", F.col("_o")))
    if stored is not None:
        seasons = batch.select("race_year").distinct()
        old = (stored.join(F.broadcast(seasons), "race_year", "left_semi").select(*cols)
               .withColumn("_o", drop_day(FILE_DATE) * 2).withColumn("_from", F.lit(0)))
        rows = old.unionByName(rows)
    same = Window.partitionBy(*key)
    after = same.orderBy("_o").rangeBetween(1, Window.unboundedFollowing)
    named, kept = all_not_null(key), F.col("_from") == 0
    return (rows.withColumn("_until", F.when(named, F.min("_o").over(after)))
            .withColumn("_stored", F.when(named, F.max(F.when(kept, F.col("_o"))).over(same)))
            .where(kept | F.col("_stored").isNull() | (F.col("_o") > F.col("_stored")))
            .drop("_stored", "_o"))


def recomputes(batch: DataFrame) -> DataFrame:
    """For each season that a batch touches, the moments of its recomputes: as many
    rows as seasons, and no more moments than drops."""
    return (batch.select("race_year", (drop_day(FILE_DATE) * 2 + 1).alias("_t")).distinct()
            .groupBy("race_year").agg(F.collect_list("_t").alias("_moments")))


#: What the standings of each kind are about: columns for name and nationality.
KINDS = {"driver": ("driver_name", "driver_nationality"), "team": ("team", None)}
GROUP = ["race_year", "kind", "name", "nationality"]


def _totals(rows: DataFrame) -> DataFrame:
    """Totals of each driver and each team of a season (``GROUP``) for every span of
    moments in which they stay the same."""
    points = (F.col("points").cast("double") * STEPS_PER_POINT).cast("long")
    sums = {"_rows": F.lit(1), "_points": F.coalesce(points, F.lit(0)), "_scored": points.isNotNull().cast("int"),
            "win": F.coalesce((F.col("position") == 1).cast("int"), F.lit(0))}
    kinds = F.inline(F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.col(name).alias("name"),
        (F.col(land) if land else F.lit(None).cast("string")).alias("nationality")) for kind, (name, land) in KINDS.items()]))
    changed = (rows.select("race_year", "_from", "_until", *[v.cast("long").alias(k) for k, v in sums.items()], kinds)
               .select(*GROUP, *sums, turns("_from", "_until", "_sign")).where(F.col("_at").isNotNull())
               .groupBy(*GROUP, "_at").agg(*[F.sum(F.col(k) * F.col("_sign")).alias(k) for k in sums]))
    order = Window.partitionBy(*GROUP).orderBy("_at")
    running = changed.select(*GROUP, F.col("_at").alias("_from"), F.lead("_at").over(order).alias("_until"),
                             *[F.sum(k).over(order).alias(k) for k in sums])
    return (running.where("_rows > 0")
            .withColumn("_total", F.when(F.col("_scored") > 0, F.col("_points")).otherwise(NO_POINTS))
            .withColumn("_table", F.concat_ws(" ", "kind", "race_year"))
            .drop("_rows", "_points", "_scored"))


def _ranked(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``GROUP``, ``total_points``, ``win`` and ``rank`` of ``rows`` at their moment ``_t``."""
    ranked = rank_at(rows, spans, "_table", ["_total", "win"], "_t", "_from", "_until")
    total = F.when(F.col("_total") != NO_POINTS, F.col("_total") / STEPS_PER_POINT)
    return ranked.select(*GROUP, total.alias("total_points"), "win", "rank")


def standings_after(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Standings rows of drivers and teams that a batch's drops leave: ``rows`` from
    :func:`result_spans`, ``moments`` from :func:`recomputes`."""
    seen = F.filter("_moments", lambda t: (t >= F.col("_from")) & (F.col("_until").isNull() | (t < F.col("_until"))))
    spans = (_totals(rows).join(F.broadcast(moments), "race_year")
             .withColumn("_moments", seen).where(F.size("_moments") > 0))
    latest = F.max(F.array_max("_moments")).over(Window.partitionBy("race_year", "kind", "name"))
    written = F.when(F.col("name").isNull(), F.col("_moments")).otherwise(
        F.filter("_moments", lambda t: t == F.col("_latest")))
    left = spans.withColumn("_latest", latest).select(*GROUP, "_table", "_total", "win", F.explode(written).alias("_t"))
    return _ranked(left, spans)


def standings_full(race_results: DataFrame) -> DataFrame:
    """Standings of drivers and teams over every season of a race-results table."""
    totals = _totals(race_results.withColumns({"_from": F.lit(0), "_until": F.lit(None).cast("long")}))
    return _ranked(totals.withColumn("_t", F.lit(0)), totals)


def of_kind(standings: DataFrame, kind: str) -> DataFrame:
    """The rows of one of ``KINDS``, under the names of its columns."""
    name, land = KINDS[kind]
    return standings.where(F.col("kind") == kind).select(
        "race_year", F.col("name").alias(name), *([F.col("nationality").alias(land)] if land else []),
        "total_points", "win", "rank")
