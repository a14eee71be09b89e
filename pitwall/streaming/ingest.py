"""Incremental ingestion of landed drops as checkpointed file streams.

A feed's landing folder is read as a file stream; each micro-batch (one or
more drops) is folded into the stored tables with the batch jobs' own
upsert, which applies its drops in date order. The checkpoint records which
files were consumed, so a restart neither loses nor repeats a drop, and a
micro-batch applied twice changes nothing but load times: stored rows carry
the micro-batch's name. No watermark is set: late drops are applied whenever they land,
and leave rows of later drops in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.bounded import broadcast_bounded
from pitwall.operators.upsert import upsert
from pitwall.plans.lakehouse import Lakehouse
from pitwall.plans.silver import DEFAULT_SOURCE, ingest_fact
from pitwall.session import discarding, stored
from pitwall.sources.readers import stream_drops

FILE_DATE = "file_date"


def _run(query_builder, available_now: bool) -> StreamingQuery:
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    return writer.start()


def ingest_stream(spark: SparkSession, root: str, name: str, table_path: str,
                  checkpoint: str, source: str = DEFAULT_SOURCE,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Fold a fact feed's drops into its cleaned table as they land.

    With ``available_now`` the stream consumes everything landed so far and
    stops, which suits a scheduled catch-up; otherwise it keeps running."""
    stream = stream_drops(spark, root, name, max_files_per_trigger)

    def fold(batch: DataFrame, epoch: int) -> None:
        # Stored first: the texts are parsed once, however often the upsert reads its source.
        with discarding(spark):
            ingest_fact(batch.sparkSession, stored(batch, f"arrived-{name}"), name, table_path, source,
                        batch=f"{checkpoint} {epoch}")

    q = (stream.writeStream.foreachBatch(fold)
         .option("checkpointLocation", checkpoint)
         .queryName(f"ingest_{name}_{abs(hash(table_path)) % 10**8}"))
    return _run(q, available_now)


def standings_stream(spark: SparkSession, root: str, lake: Lakehouse,
                     dimensions: Mapping[str, DataFrame], checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Keep results, race results and standings current from a stream of
    result drops: each micro-batch is ingested, then its drops go
    through the presentation jobs, re-ranking only the seasons they touch.
    ``dimensions`` holds the raw dimension feeds (races, circuits, drivers,
    constructors); each drop sees them as they stood at that drop."""
    stream = stream_drops(spark, root, "results", max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        drops = sorted(r[0] for r in batch.select(FILE_DATE).distinct().collect())
        if drops:
            run = f"{checkpoint} {epoch}"
            ingest_fact(batch.sparkSession, batch, "results", lake.path("results"), lake.source, batch=run)
            lake.transform({**dimensions, "results": batch}, drops, run)
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint)
         .queryName(f"standings_{abs(hash(lake.root)) % 10**8}"))
    return _run(q, available_now)


def late_monitor_stream(spark: SparkSession, root: str, race_weeks: DataFrame,
                        table_path: str, checkpoint: str, first_drop: str = "2021-03-21",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Count result rows that land after their race's weekly window.

    A stateful streaming aggregation keeps, per (drop, race), the running
    count of late rows and the delay; every micro-batch upserts the updated
    groups into a table, so replays and restarts stay exact."""
    weeks = broadcast_bounded(race_weeks.select(F.col("race_id").alias("raceId"),
                                                F.col("batch_label").alias("race_week")),
                              race_weeks.count())
    stream = stream_drops(spark, root, "results", max_files_per_trigger)
    late = (stream.select("raceId", FILE_DATE).join(weeks, "raceId")
            .where((F.col("race_week") > F.lit(first_drop))
                   & (F.col(FILE_DATE) > F.col("race_week")))
            .withColumn("delay_weeks", (F.datediff(F.to_date(FILE_DATE),
                                                   F.to_date("race_week")) / 7).cast("int")))
    counts = (late.groupBy(FILE_DATE, F.col("raceId").alias("race_id"))
              .agg(F.count(F.lit(1)).alias("late_rows"),
                   F.max("delay_weeks").alias("max_delay_weeks")))

    def store(batch: DataFrame, epoch: int) -> None:
        # Stored first: the upsert reads its source more than once, state only once.
        upsert(batch.sparkSession, stored(batch, "late"), table_path, [FILE_DATE, "race_id"], FILE_DATE,
               order_col=None, rows_per_key="all")

    q = (counts.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", checkpoint)
         .queryName(f"late_{abs(hash(table_path)) % 10**8}"))
    return _run(q, available_now)


def late_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Per drop with late rows: late rows, late races, largest delay."""
    t = spark.read.schema("race_id bigint, late_rows bigint, max_delay_weeks int, "
                          "file_date string").parquet(table_path)
    return (t.groupBy(FILE_DATE)
            .agg(F.sum("late_rows").cast("bigint").alias("late_rows"),
                 F.count(F.lit(1)).alias("late_races"),
                 F.max("max_delay_weeks").cast("int").alias("max_delay_weeks")))
