"""A stored version history of drivers (slowly changing dimension, type 2).

Each batch of driver deliveries is merged into the history: for the drivers
it touches, their stored versions and the new deliveries are re-sequenced
(so a redelivery equal to the current version changes nothing, and a new
version closes the previous one), and those drivers' rows are replaced.
Other drivers' rows and folders are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.upsert import read_table, upsert
from pitwall.plans.quality import driver_versions

HISTORY_COLUMNS = ["driver_id", "driver_ref", "number", "code", "forename", "surname", "dob",
                   "nationality", "valid_from", "valid_to", "is_current"]
BUCKET = "driver_bucket"
BUCKET_WIDTH = 256


def _as_deliveries(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("driver_id").alias("driverId"), F.col("driver_ref").alias("driverRef"), "number",
        "code", F.struct("forename", "surname").alias("name"), "dob", "nationality",
        F.col("valid_from").alias("file_date"))


def merge_driver_history(spark: SparkSession, raw_batch: DataFrame, path: str) -> None:
    fields = ["driverId", "driverRef", "number", "code", "name", "dob", "nationality",
              "file_date"]
    batch = raw_batch.select(*fields)
    stored = read_table(spark, path)
    if stored is not None:
        touched = batch.select("driverId").distinct()
        old = (_as_deliveries(stored.select(*HISTORY_COLUMNS))
               .join(touched, "driverId", "left_semi"))
        batch = old.unionByName(batch)
    versions = driver_versions(batch).withColumn(
        BUCKET, F.floor(F.col("driver_id") / BUCKET_WIDTH).cast("bigint"))
    upsert(spark, versions, path, ["driver_id"], BUCKET, order_col=None, rows_per_key="all")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
