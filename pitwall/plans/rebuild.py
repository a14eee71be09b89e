"""Whole-table rebuilds, as opposed to drop-by-drop maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.asof import current_versions
from pitwall.operators.dedupe import lowest_per_key
from pitwall.operators.upsert import BATCH, FIRST_DROP, LAST_DROP, upsert
from pitwall.plans import gold
from pitwall.plans.silver import race_bucket
from pitwall.plans.standings import of_kind, standings_full
from pitwall.session import discarding, stored
from pitwall.sources.feeds import LAP_BUCKET_WIDTH, RACE_BUCKET


def rebuild_presentation(lake) -> None:
    """Replace the four presentation tables from the final cleaned tables:
    current dimension details for every stored result, standings over all
    seasons, and every top-ten result scored once (never updated)."""
    v = {n: current_versions(lake.table(n)) for n in ("races", "circuits", "drivers", "constructors")}
    results = lake.table("results")
    rr = gold.race_result_rows(results, v["races"], v["circuits"], v["drivers"],
                               v["constructors"])
    mark = F.lit(None).cast("string").alias(BATCH)
    lake.replace("race_results", rr.select("*", race_bucket("race_id").alias(RACE_BUCKET), mark), RACE_BUCKET)
    with discarding(lake.spark):
        standings = stored(standings_full(lake.table("race_results")), "standings")
        for name, kind in (("driver_standings", "driver"), ("constructor_standings", "team")):
            lake.replace(name, of_kind(standings, kind).select("*", mark), "race_year")
    scored = gold.scored_rows(results, v["races"], v["drivers"], v["constructors"])
    # A race and driver carried by two stored results is scored from the
    # latest delivery (then the lowest id) only.
    scored = lowest_per_key(scored.withColumn("_neg", -F.unix_date(F.to_date("file_date"))),
                            ["driver_id", "race_id"], ["_neg"])
    lake.replace("calculated_race_results", scored.select(
        *[F.current_timestamp().alias(c) if c == "created_date"
          else F.lit(None).cast("timestamp").alias(c) if c == "updated_date" else F.col(c)
          for c in gold.SCORED_COLUMNS], RACE_BUCKET,
        F.col("file_date").alias(FIRST_DROP), F.col("file_date").alias(LAST_DROP), mark), RACE_BUCKET)


def replace_races(spark: SparkSession, raw_laps: DataFrame, path: str) -> None:
    """Apply lap-time drops in order, each replacing the races it contains
    as a whole; exact repeats within a drop once."""
    laps = raw_laps.repartition("raceId")
    laps = lowest_per_key(laps, ["raceId", "driverId", "lap", "file_date"], ["position"])
    rows = laps.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "lap", "position", "time", "milliseconds", "file_date",
                       race_bucket("raceId", LAP_BUCKET_WIDTH).alias(RACE_BUCKET))
    upsert(spark, rows, path, ["race_id"], RACE_BUCKET, rows_per_key="all")
