"""Cleaned (silver) tables: raw feed rows to standard names and lineage.

Two ways to the same rows:

* ``dimension_table``, ``ingest_fact``: the stored tables. Dimensions (circuits, races,
  constructors, drivers) are replaced as a whole by their snapshot as of the
  last drop; facts (results, pit stops, lap times, qualifying) are folded in
  by upsert, one drop or a batch of drops at a time.
* ``silver_view``: the same final rows as a lazy DataFrame for analytics,
  without writing anything.

A batch of several drops is folded in one pass that equals applying the
drops one after another: per key, the version from the latest drop wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, race_timestamp
from pitwall.operators.dedupe import latest_per_key, lowest_per_key
from pitwall.operators.upsert import UNSORTED_TASKS, upsert_gathered
from pitwall.sources.feeds import RACE_BUCKET, RACE_BUCKET_WIDTH, Feed, feed

FILE_DATE = "file_date"
# Name of the upstream feed provider stamped into data_source by default.
DEFAULT_SOURCE = "race feeds"
#: Tasks that write one layout folder of a fact table.
PARTS = 2
#: Rows that a task gathers by race, which it sorts in memory several times.
ROWS_PER_TASK = 500_000
#: Rows that it may gather before there are more than ``UNSORTED_TASKS`` tasks.
MOST_ROWS_PER_TASK = 8_000_000


def race_bucket(race_id: str | Column = "race_id", width: int = RACE_BUCKET_WIDTH) -> Column:
    """Layout folder of a race-keyed row: ``width`` consecutive race ids."""
    c = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.floor(c / F.lit(width)).cast("bigint")


def up_to(raw: DataFrame, last_drop: str | None) -> DataFrame:
    """Drops up to and including ``last_drop`` (all when None)."""
    return raw if last_drop is None else raw.where(F.col(FILE_DATE) <= F.lit(last_drop))


def latest_drop(raw: DataFrame) -> str | None:
    return raw.agg(F.max(FILE_DATE)).first()[0]


def with_lineage(df: DataFrame, source: str, load_time: Column | None = None) -> DataFrame:
    """Stamp ``data_source`` and ``ingestion_date``; ``file_date`` is kept
    from the drop that delivered the row."""
    return df.withColumns({
        "data_source": F.lit(source),
        "ingestion_date": load_time if load_time is not None else F.current_timestamp(),
    })


def clean(fd: Feed, raw: DataFrame, source: str = DEFAULT_SOURCE,
          width: int | None = None, load_time: Column | None = None) -> DataFrame:
    """Raw rows of one feed to cleaned columns, in declared order, with
    lineage. Values are kept as delivered."""
    cols: list[Column] = []
    for c in fd.raw_columns:
        if c in fd.dropped:
            continue
        if fd.name == "drivers" and c == "name":
            cols.append(full_name(F.col("name.forename"), F.col("name.surname")).alias("name"))
        else:
            cols.append(F.col(c).alias(fd.cleaned_name(c)))
    if fd.name == "races":
        cols.append(race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"))
    out = raw.select(*cols, F.col(FILE_DATE))
    out = with_lineage(out, source, load_time)
    order = silver_columns(fd)
    if fd.partition == RACE_BUCKET:
        out = out.withColumn(RACE_BUCKET, race_bucket("race_id", width or fd.bucket_width))
        order = order + [RACE_BUCKET]
    return out.select(*order)


def silver_columns(fd: Feed) -> list[str]:
    cols = list(fd.cleaned_columns)
    if fd.name == "races":
        cols.append("race_timestamp")
    return cols + ["data_source", FILE_DATE, "ingestion_date"]


def reduce_drop(fd: Feed, raw: DataFrame) -> DataFrame:
    """Per-drop reduction before the upsert: results keep, per drop, race
    and driver, the row with the lowest ``resultId`` (exact copies once)."""
    if fd.name == "results":
        return lowest_per_key(raw, [FILE_DATE, "raceId", "driverId"], ["resultId"])
    return raw


def dimension_snapshot(fd: Feed, raw: DataFrame, last_drop: str | None = None) -> DataFrame:
    """Raw rows of the latest delivering drop per id, up to ``last_drop``."""
    key = fd.natural_key[0]
    return latest_per_key(up_to(raw, last_drop).repartition(key), [key])


def silver_view(fd_name: str, raw: DataFrame, last_drop: str | None = None,
                source: str = DEFAULT_SOURCE, width: int | None = None,
                load_time: Column | None = None) -> DataFrame:
    """The cleaned table as of ``last_drop`` as a lazy DataFrame.

    Race-keyed facts are clustered by race once, so the reductions and any
    later per-race or per-car step share that one shuffle. The number of
    tasks follows the number of rows, but stays at ``UNSORTED_TASKS`` as long as their
    rows fit: for more, each task that reads a file would sort its rows in memory.
    """
    fd = feed(fd_name)
    raw = up_to(raw, last_drop)
    if fd.kind == "dimension":
        return clean(fd, dimension_snapshot(fd, raw), source, width, load_time)
    rows = raw.count()
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, rows // MOST_ROWS_PER_TASK + 1,
                min(rows // ROWS_PER_TASK + 1, UNSORTED_TASKS))
    raw = raw.repartition(tasks, "raceId")
    cleaned = clean(fd, reduce_drop(fd, raw), source, width, load_time)
    return latest_per_key(cleaned, list(fd.keys),
                          value_cols=[c for c in fd.cleaned_columns])


def dimension_table(raw: DataFrame, fd_name: str, last_drop: str | None = None,
                    source: str = DEFAULT_SOURCE) -> DataFrame:
    """A cleaned dimension as of ``last_drop``, built from the raw drops, never from
    the table that it replaces."""
    fd = feed(fd_name)
    return clean(fd, dimension_snapshot(fd, raw, last_drop), source)


def ingest_fact(spark: SparkSession, raw_batch: DataFrame, fd_name: str, path: str,
                source: str = DEFAULT_SOURCE, width: int | None = None, batch: str | None = None) -> None:
    """Fold a batch of drops of a fact feed into its table by upsert. The
    first load creates the table laid out by race bucket."""
    fd = feed(fd_name)
    rows = clean(fd, reduce_drop(fd, raw_batch), source, width)
    part = race_bucket("race_id", max((width or fd.bucket_width) // PARTS, 1))
    upsert_gathered(spark, rows, path, list(fd.keys), RACE_BUCKET, part,
                    compare_cols=list(fd.cleaned_columns) + [FILE_DATE], batch=batch,
                    unreduced=clean(fd, raw_batch, source, width))


def race_calendar(raw_races: DataFrame, last_drop: str | None = None) -> DataFrame:
    """Per race, its latest delivery: id, season, round, circuit and the
    ``date`` field (kept here as ``race_date`` for calendar analytics)."""
    snap = dimension_snapshot(feed("races"), raw_races, last_drop)
    return snap.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                       "round", F.col("circuitId").alias("circuit_id"),
                       F.col("date").alias("race_date"), "name")
