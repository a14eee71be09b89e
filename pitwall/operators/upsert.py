"""Upserts and overwrites on partitioned Parquet tables.

Standard SQL ``MERGE`` semantics without a table format, each in one plan:

* the source (one drop, or a batch of drops folded in date order) is reduced to
  one version per key;
* the stored table is joined with the folders that the source touches, so Spark
  reads only these (it prunes partitions at run time);
* stored rows whose key the source carries are removed with a left anti
  join, the source rows are added, and the touched partitions are written
  back with dynamic partition overwrite, so every other partition keeps its
  files. A conflict in the source fails that same job before it commits.

Drops may arrive in any order: a stored row yields only to the same or a
later drop, and a late, older drop leaves newer rows in place.

Keys are compared with ``=``: a row with a NULL key part never matches and
is inserted again by every batch that delivers it. Each stored row carries the
name of its batch, so a batch that failed half-way and runs again replaces
such rows of its own. The layout column must be a function of the key, which
holds for every table here (race bucket, season). One writer per table is
assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.operators.bounded import broadcast_bounded
from pitwall.operators.dedupe import all_not_null, latest_per_key

FILE_DATE = "file_date"
#: First and last drop that delivered a merged row, stored beside it.
FIRST_DROP, LAST_DROP = "first_drop", "last_drop"
#: Batch that stored a row.
BATCH = "batch"
#: Up to so many tasks, Spark writes shuffled rows straight to a file for each task. For more,
#: a task that reads sorts all its rows in memory first, and spills them
#: (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_TASKS = 200


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored table by location, with its layout column; None if absent."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def in_touched_folders(stored: DataFrame, source: DataFrame, partition_by: str) -> DataFrame:
    """Rows of ``stored`` in the layout folders that ``source`` has rows for.

    The list of folders is broadcast: a folder holds millions of rows, so there are
    few. Spark reads no other folder, which it plans only for a list with a filter."""
    def name(col):
        return F.coalesce(F.col(col).cast("string"), F.lit(""))
    folders = source.select(name(partition_by).alias("_folder")).where(F.col("_folder").rlike("")).distinct()
    return stored.join(F.broadcast(folders), name(partition_by) == F.col("_folder"), "left_semi")


def without_replaced(rows: DataFrame, by: DataFrame, keys: Sequence[str], order_col: str | None,
                     same_drop: bool) -> DataFrame:
    """``rows`` without those whose key ``by`` carries in a later drop or,
    with ``same_drop``, in the same one. Without ``order_col`` every row
    whose key ``by`` carries goes."""
    other = by.where(all_not_null(keys)).select(
        *[F.col(k).alias(f"_by_{k}") for k in keys],
        *([F.col(order_col).alias("_by_drop")] if order_col else []))
    match = [F.col(k) == F.col(f"_by_{k}") for k in keys]
    if order_col:
        later = F.col("_by_drop") > F.col(order_col)
        match.append(later | (F.col("_by_drop") == F.col(order_col)) if same_drop else later)
    return rows.join(other, match, "left_anti")


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a whole table, laid out by a column if given.

    ``df`` must not read ``path`` itself: a static overwrite removes the old
    files before the job runs.
    """
    writer = df
    if partition_by:
        # Adaptive execution splits a folder that holds much of the table
        # over several tasks and joins small ones.
        writer = df.hint("rebalance", partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str,
                         sort_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; create the table on
    first use; leave every other partition's files untouched. Rows are
    sorted by ``sort_by`` within each folder, so Parquet statistics let
    readers filtering on those columns skip row groups. ``gathered``: each task has
    rows of few folders already, so they are written from where they are."""
    if gathered:
        out = df.sortWithinPartitions(partition_by, *sort_by)
    elif sort_by:
        # Range partitioning on (folder, key): the number of writing tasks
        # follows the data volume (adaptive execution sizes them), a large
        # folder is written by several tasks in parallel, and every file
        # holds a contiguous key range, so Parquet statistics skip well.
        out = (df.repartitionByRange(partition_by, *sort_by)
               .sortWithinPartitions(partition_by, *sort_by))
    else:
        out = df.hint("rebalance", partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def _stored_rows(spark: SparkSession, path: str, source: DataFrame, partition_by: str) -> DataFrame | None:
    """Rows of the table at ``path`` in the folders that ``source`` touches, with the
    declared types of ``source`` and the batch that stored them; None without a table."""
    if read_table(spark, path) is None:
        return None
    schema = StructType([*source.schema.fields, *([] if BATCH in source.columns else [StructField(BATCH, StringType())])])
    return in_touched_folders(read_table(spark, path, schema), source, partition_by).select(*schema.names)


def upsert(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
           partition_by: str, *, order_col: str | None = FILE_DATE,
           rows_per_key: str = "one", check_conflicts: bool = True,
           compare_cols: Sequence[str] | None = None, batch: str | None = None) -> None:
    """Fold ``source`` into the table at ``path`` by key.

    ``source`` may hold several drops (``order_col``); they are applied in
    ascending order: per key the latest drop wins, also over a stored row of
    an earlier drop and never over one of a later drop. ``rows_per_key="one"``
    expects the key to be unique within a drop (exact copies count once;
    different rows sharing a non-NULL key fail the job before any commit
    when ``check_conflicts``). ``rows_per_key="all"`` lets a drop carry
    several rows per key; stored rows with that key are replaced by all of
    them. With ``order_col=None`` the source is taken as already reduced.
    ``batch`` names the run, the same in every attempt at it. The plan reads
    ``source`` more than once; store it first if it is costly.
    """
    compare = [c for c in (compare_cols or source.columns) if c != "ingestion_date"]
    if order_col is None:
        arrived = source
    elif rows_per_key == "one":
        arrived = latest_per_key(source, keys, order_col, value_cols=compare,
                                 reject_conflicting=check_conflicts)
    else:
        arrived = latest_per_key(source, keys, order_col, all_rows_of_latest=True)
    arrived = arrived.withColumn(BATCH, F.lit(batch).cast("string"))
    stored = _stored_rows(spark, path, source, partition_by)
    if stored is not None:
        if order_col:
            # None, unless the source holds drops older than stored ones.
            oldest = F.broadcast(source.agg(F.min(order_col).alias("_oldest")))
            later = stored.join(oldest, F.col(order_col) > F.col("_oldest"), "left_semi")
            arrived = without_replaced(arrived, later, keys, order_col, same_drop=False)
        if batch is not None:
            stored = stored.where(all_not_null(keys) | ~F.col(BATCH).eqNullSafe(F.lit(batch)))
        arrived = without_replaced(stored, source, keys, order_col, same_drop=True).unionByName(arrived)
    overwrite_partitions(arrived, path, partition_by, keys)


def upsert_gathered(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str], partition_by: str,
                    part: Column, *, order_col: str = FILE_DATE, compare_cols: Sequence[str] | None = None,
                    batch: str | None = None, unreduced: DataFrame | None = None) -> None:
    """:func:`upsert` with one row per key for large tables: each row is shuffled at most once.

    ``part`` is a function of the first key and numbers the parts of layout folders. New rows
    are gathered by part, reduced and written there. There are as many tasks as parts, and
    neighbouring parts go to different tasks (by hash, several would meet in one, more of them
    the larger the table), so that the memory of a task depends on the size of a part only.
    The job reads ``source`` once for every :data:`UNSORTED_TASKS` tasks; store it first if it
    is costly. Stored rows whose first key ``source`` lacks are copied without a shuffle; only
    the others are compared by key.
    ``unreduced``: rows with the same first keys and drops that cost less to read.
    """
    compare = [c for c in (compare_cols or source.columns) if c != "ingestion_date"]
    oldest, n, parts = (unreduced or source).agg(F.min(order_col), F.approx_count_distinct(keys[0]),
                                                 F.approx_count_distinct(part)).first()
    tasks = parts + parts // 10 + 1  # the number of parts is approximate
    task = F.coalesce(F.pmod(part, F.lit(tasks)), F.lit(0)).cast("int")

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_part", task).repartitionById(tasks, "_part")

    def reduced(first: int) -> DataFrame:
        """The new rows of up to ``UNSORTED_TASKS`` tasks, one per key."""
        own = source.withColumn("_part", task - F.lit(first))
        if tasks > UNSORTED_TASKS:
            own = own.where(F.col("_part").between(0, UNSORTED_TASKS - 1))
        return latest_per_key(own.repartitionById(min(tasks - first, UNSORTED_TASKS), "_part"), keys, order_col,
                              value_cols=compare, reject_conflicting=True, gathered_by=["_part"]).drop("_part")
    arrived = reduce(DataFrame.unionByName, map(reduced, range(0, tasks, UNSORTED_TASKS)))
    arrived = arrived.withColumn(BATCH, F.lit(batch).cast("string"))
    stored = _stored_rows(spark, path, source, partition_by)
    if stored is not None:
        first = source.select(keys[0]).where(F.col(keys[0]).isNotNull()).distinct()
        first = broadcast_bounded(first, n)
        later = stored.where(F.col(order_col) > F.lit(oldest))
        if not later.isEmpty():
            arrived = without_replaced(arrived, later, keys, order_col, same_drop=False)
            arrived = gathered(arrived).drop("_part")
        if batch is not None:
            stored = stored.where(all_not_null(keys) | ~F.col(BATCH).eqNullSafe(F.lit(batch)))
        met = without_replaced(stored.join(first, keys[0], "left_semi"), source, keys, order_col, same_drop=True)
        arrived = (stored.join(first, keys[0], "left_anti").select(*arrived.columns)
                   .unionByName(gathered(met).drop("_part")).unionByName(arrived))
    overwrite_partitions(arrived, path, partition_by, keys, gathered=True)


def merge_selected(spark: SparkSession, source: DataFrame, path: str,
                   keys: Sequence[str], partition_by: str, columns: Sequence[str],
                   update_cols: Sequence[str], *, created_col: str, updated_col: str,
                   order_col: str = FILE_DATE, now: Column | None = None, batch: str | None = None) -> None:
    """Merge with per-column actions.

    On a key match only ``update_cols`` change and ``updated_col`` is set to
    ``now``; a new key is inserted with ``created_col`` = ``now`` and
    ``updated_col`` NULL; stored rows without a match stay as they are.
    ``source`` may hold several drops, applied in ``order_col`` order: the
    key's first drop inserts and each later one updates. The source must
    carry one row per key and drop. The table also stores the first and last
    drop of each row, so that a drop that arrives after later ones changes
    only what it would have left in place had it come in time; and the ``batch``
    that inserted it, whose next attempt inserts it again.
    """
    now = now if now is not None else F.current_timestamp()
    columns = [*columns, FIRST_DROP, LAST_DROP]
    src = fold_selected(source, keys, columns, update_cols, created_col=created_col,
                        updated_col=updated_col, order_col=order_col, now=now)
    src = src.withColumn(BATCH, F.lit(batch).cast("string"))
    stored = _stored_rows(spark, path, src, partition_by)
    if stored is None:
        overwrite_partitions(src, path, partition_by, keys)
        return
    s = src.withColumn("_in_s", F.lit(True)).alias("s")
    t = stored.withColumn("_in_t", F.lit(True)).alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_source = F.col("s._in_s").isNotNull()
    inserted = F.col("t._in_t").isNull() | (in_source & F.coalesce(F.col(f"s.{BATCH}") == F.col(f"t.{BATCH}"), F.lit(False)))
    late = F.coalesce(F.col(f"s.{LAST_DROP}") < F.col(f"t.{LAST_DROP}"), F.lit(False))
    earlier = F.col(f"s.{FIRST_DROP}") < F.col(f"t.{FIRST_DROP}")
    out = []
    for c in [*columns, BATCH]:
        if c in update_cols or c == LAST_DROP:
            taken = inserted | (in_source & ~late)
        elif c in (updated_col, created_col, BATCH):
            taken = inserted
        else:
            taken = inserted | earlier
        kept = F.when(in_source, now).otherwise(F.col(f"t.{c}")) if c == updated_col else F.col(f"t.{c}")
        out.append(F.when(taken, F.col(f"s.{c}")).otherwise(kept).alias(c))
    overwrite_partitions(joined.select(*out), path, partition_by, keys)


def fold_selected(source: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  update_cols: Sequence[str], *, created_col: str, updated_col: str,
                  order_col: str = FILE_DATE, now: Column | None = None) -> DataFrame:
    """Reduce a batch of drops to the rows a drop-by-drop merge would leave.

    Per key: inserted columns from its first drop, ``update_cols`` from its
    last; ``updated_col`` is ``now`` when two or more drops delivered it.
    One aggregation on the key, with partial aggregation before the shuffle.
    """
    now = now if now is not None else F.current_timestamp()
    body = [c for c in source.columns]
    row = F.struct(*[F.col(c) for c in body])
    g = (source.groupBy(*keys)
         .agg(F.min_by(row, F.col(order_col)).alias("_first"),
              F.max_by(row, F.col(order_col)).alias("_last"),
              F.count(F.lit(1)).alias("_drops")))
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.col(f"_last.{c}").alias(c))
        elif c == created_col:
            out.append(now.alias(c))
        elif c == updated_col:
            out.append(F.when(F.col("_drops") > 1, now).cast("timestamp").alias(c))
        elif c in (FIRST_DROP, LAST_DROP):
            out.append(F.col(f"{'_first' if c == FIRST_DROP else '_last'}.{order_col}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return g.select(*out)
