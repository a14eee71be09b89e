"""Driver ratings and networks derived from who raced whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.graph import beat_rank, connected_components


def driver_beat_rank(results: DataFrame, **kw) -> DataFrame:
    """Rank drivers over the "finished behind" graph of every race, so
    beating strong drivers counts more (PageRank, damping 0.85)."""
    entries = results.select("race_id", F.col("driver_id").alias("node"),
                             F.col("position_order").alias("order"))
    return (beat_rank(entries, **kw)
            .select(F.col("node").alias("driver_id"), "score"))


def teammate_components(results: DataFrame) -> DataFrame:
    """Networks of drivers linked by having been teammates (same race and
    team), directly or through others; each labelled by its smallest id.

    A race-and-team group links every member to its smallest member, which
    connects the group without listing all pairs."""
    g = Window.partitionBy("race_id", "constructor_id")
    cars = results.select("race_id", "constructor_id", "driver_id").where(
        F.col("driver_id").isNotNull())
    edges = (cars.withColumn("_m", F.min("driver_id").over(g))
             .where(F.col("driver_id") != F.col("_m"))
             .select(F.col("driver_id").alias("src"), F.col("_m").alias("dst")).distinct())
    nodes = cars.select(F.col("driver_id").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("driver_id"), F.col("label").alias("component_id"),
                    "component_size"))
