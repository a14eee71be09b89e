"""Weekly processing windows and the drops available in them.

Drops are processed weekly; a window is 168 hours long and ends every
Sunday at 22:00 UTC. Window arithmetic runs on instants, and labels are
taken from epoch days, so nothing depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.feeds import FEED_ORDER

FILE_DATE = "file_date"
WEEK = "168 hours"
# 1970-01-01 (a Thursday) 00:00 UTC plus 94 hours is Sunday 22:00 UTC.
WINDOW_OFFSET = "94 hours"


def utc_day_label(ts: str | Column) -> Column:
    """The UTC calendar day of an instant as ``yyyy-MM-dd``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")).cast("string")


def utc_midnight(date: str | Column) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(c).cast("bigint") * 86400)


def with_batch_window(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the weekly window of ``ts_col`` and its label, the end date."""
    w = F.window(F.col(ts_col), WEEK, WEEK, WINDOW_OFFSET)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .withColumn("batch_label", utc_day_label("window_end"))
            .drop("_w"))


def weekly_race_windows(races: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each race's weekly window; the event time is the start timestamp,
    or 00:00 UTC on the race date when the start is unknown."""
    r = races.select("race_id", "race_timestamp").join(
        calendar.select("race_id", "race_date"), "race_id", "left")
    r = r.withColumn("event_time", F.coalesce("race_timestamp", utc_midnight("race_date")))
    return with_batch_window(r, "event_time").select(
        "race_id", "event_time", "window_start", "window_end", "batch_label")


def available_drops(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every Sunday from the first to the last drop: whether a drop landed
    and which feeds it holds."""
    seen = None
    for name in FEED_ORDER:
        d = raw[name].select(FILE_DATE).distinct().withColumn("feed", F.lit(name))
        seen = d if seen is None else seen.unionByName(d)
    per_drop = seen.groupBy(FILE_DATE).agg(F.array_sort(F.collect_set("feed")).alias("feeds"))
    span = seen.agg(F.min(FILE_DATE).alias("lo"), F.max(FILE_DATE).alias("hi"))
    sundays = span.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"),
                                               F.expr("INTERVAL 7 DAYS"))).alias("d"))
    return (sundays.select(F.col("d").cast("string").alias("window_end"))
            .join(per_drop.withColumnRenamed(FILE_DATE, "window_end"), "window_end", "left")
            .select("window_end", F.col("feeds").isNotNull().alias("has_drop"),
                    F.coalesce("feeds", F.array().cast("array<string>")).alias("feeds")))
