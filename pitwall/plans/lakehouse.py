"""The stored tables of one warehouse and the jobs that maintain them.

``Lakehouse(spark, root)`` names where each table lives:
``<root>/silver/<feed>``, ``<root>/gold/<table>`` and a log of completed
drops. ``process_batch`` takes one drop, or several in date order, from the
raw feeds through the eight cleaned tables to the four presentation tables;
``process_backlog`` catches up on every pending drop and resumes after a
stop from the first drop not completed.

Raw feeds are given as a mapping ``feed name -> DataFrame`` of raw rows
tagged with ``file_date`` (see ``sources.readers``), so the same jobs run
over feed tables or over drop folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from pitwall.operators.asof import Dimension, version_ranges
from pitwall.operators.bounded import MAX_BROADCAST_ROWS
from pitwall.operators.upsert import BATCH, in_touched_folders, merge_selected, overwrite_table, read_table, upsert
from pitwall.plans import gold
from pitwall.plans.silver import (DEFAULT_SOURCE, clean, dimension_table, ingest_fact,
                                  race_bucket, reduce_drop, silver_columns, up_to)
from pitwall.plans.standings import of_kind, recomputes, result_spans, standings_after
from pitwall.session import discarding, stored
from pitwall.sources.catalog import ensure_database, register_external
from pitwall.sources.feeds import FEED_ORDER, RACE_BUCKET, feed

FILE_DATE = "file_date"
GOLD_TABLES = ("race_results", "driver_standings", "constructor_standings",
               "calculated_race_results")
ALL_TABLES = FEED_ORDER + GOLD_TABLES
GOLD_LAYOUT = {"race_results": RACE_BUCKET, "driver_standings": "race_year",
               "constructor_standings": "race_year", "calculated_race_results": RACE_BUCKET}

RawFeeds = Mapping[str, DataFrame] | Callable[[str], DataFrame]

# Independent jobs (the eight loads, the standings tables) are submitted
# together, so their stages share the cluster instead of queueing.
PARALLEL_JOBS = 4


def run_together(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_JOBS) -> list:
    """Run independent Spark jobs concurrently from one application and
    return their results in order; the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a log, none before the first."""
    log = read_table(spark, path)
    return spark.createDataFrame([], schema) if log is None else log


def _raw(raw: RawFeeds, name: str) -> DataFrame:
    return raw(name) if callable(raw) else raw[name]


class Lakehouse:
    """Tables are updated in place, folder by folder, or replaced as a whole: then the
    new version is written to a folder of its own, and noted in a log once it is
    complete. Until then, and if the write fails, the old one is what readers get. Old
    versions stay for those that still read them; :meth:`superseded` lists them."""

    def __init__(self, spark: SparkSession, root: str, source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self._versions: dict[str, str] | None = None

    # -- locations -----------------------------------------------------
    def path(self, table: str) -> str:
        """Where the current version of a table lies."""
        if self._versions is None:
            latest = self._version_log().groupBy("table_name").agg(F.max_by("folder", "version"))
            self._versions = dict(map(tuple, latest.collect()))
        layer = "gold" if table in GOLD_TABLES else "silver"
        return f"{self.root}/{layer}/{self._versions.get(table, table)}"

    def _version_log(self) -> DataFrame:
        """Every complete version of every replaced table, a few rows for each."""
        return read_log(self.spark, f"{self.root}/_log/versions", "folder string, version long, table_name string")

    def replace(self, table: str, rows: DataFrame, partition_by: str | None = None) -> None:
        """Make ``rows``, which may read the table itself, its new version."""
        version = self._version_log().where(F.col("table_name") == table).count() + 1
        layer, folder = self.path(table).rsplit("/", 1)[0], f"{table}-{version}-{uuid.uuid4().hex[:8]}"
        overwrite_table(rows, f"{layer}/{folder}", partition_by)
        done = self.spark.createDataFrame([(folder, version)], "folder string, version long")
        # A folder for each table, as several may be replaced at once.
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/_log/versions/table_name={table}")
        self._versions[table] = folder

    def superseded(self) -> DataFrame:
        """``table_name`` and ``folder`` of versions that a later one has replaced."""
        later = F.lead("version").over(Window.partitionBy("table_name").orderBy("version"))
        return self._version_log().withColumn("later", later).where("later is not null").select("table_name", "folder")

    def name_tables(self, database: str) -> list[str]:
        """Name the stored tables ``<database>.<table>`` for SQL, where they lie now. To be
        called again after tables were replaced or have new folders."""
        ensure_database(self.spark, database, f"{self.root}/{database}.db")
        names = []
        for table in ALL_TABLES:
            if self.table(table) is not None:
                layout = feed(table).partition if table in FEED_ORDER else GOLD_LAYOUT[table]
                columns = ", ".join(f"`{c}` {self.table(table).schema[c].dataType.simpleString()}"
                                    for c in self.columns(table))
                if layout and layout not in self.columns(table):
                    columns += f", `{layout}` bigint"
                register_external(self.spark, f"{database}.{table}", columns, "parquet", self.path(table),
                                  partition_by=layout)
                names.append(f"{database}.{table}")
        return names

    def table(self, name: str) -> DataFrame | None:
        """A stored table by location, without its layout column when
        that column is not part of the table."""
        df = read_table(self.spark, self.path(name))
        if df is None:
            return None
        return df.select(*self.columns(name))

    def columns(self, name: str) -> list[str]:
        if name in FEED_ORDER:
            return silver_columns(feed(name))
        return {"race_results": gold.RACE_RESULTS_COLUMNS,
                "driver_standings": gold.DRIVER_STANDINGS_COLUMNS,
                "constructor_standings": gold.CONSTRUCTOR_STANDINGS_COLUMNS,
                "calculated_race_results": gold.SCORED_COLUMNS}[name]

    def row_counts(self, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
        """One row per stored table: its name and row count. Counts come
        from a single aggregation per table."""
        def count(t):
            df = self.table(t)
            return (t, 0 if df is None else df.count())
        rows = run_together([lambda t=t: count(t) for t in tables])
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # -- the completed-drops log ---------------------------------------
    def _drop_log(self) -> DataFrame:
        return read_log(self.spark, f"{self.root}/_log/completed_drops", f"{FILE_DATE} string")

    def completed_drops(self) -> list[str]:
        return sorted(r[0] for r in self._drop_log().distinct().collect())

    def _mark_done(self, drops: Sequence[str]) -> None:
        df = self.spark.createDataFrame([(d,) for d in drops], f"{FILE_DATE} string")
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_log/completed_drops")

    def _run_name(self, drops: Sequence[str]) -> str:
        """Name of a run over ``drops``: the same until it has completed, another after."""
        return f"{drops[0]} to {drops[-1]}, {len(drops)} drops, after {self._drop_log().count()}"

    # -- jobs ------------------------------------------------------------
    def ingest(self, raw: RawFeeds, drops: Sequence[str], run: str | None = None) -> None:
        """The eight ingestion jobs for a batch of drops. Snapshots hold the
        latest versions of all drops so far, also after a late, older one."""
        drops = sorted(drops)
        last = max([*self.completed_drops(), drops[-1]])

        def load(name):
            fd = feed(name)
            rows = _raw(raw, name)
            if fd.kind == "dimension":
                self.replace(name, dimension_table(rows, name, last, self.source), fd.partition)
            else:
                batch = rows.where(F.col(FILE_DATE).isin(list(drops)))
                ingest_fact(self.spark, batch, name, self.path(name), self.source, batch=run)
        # Largest feeds first, so they start before the small ones.
        order = ["lap_times", "results", "qualifying", "pit_stops",
                 "races", "drivers", "constructors", "circuits"]
        run_together([lambda n=n: load(n) for n in order])

    def transform(self, raw: RawFeeds, drops: Sequence[str], run: str | None = None) -> None:
        """The four presentation jobs for a batch of drops.

        Standings are computed before race results are rewritten, since they
        read the race results stored before the batch. ``run`` is the same for every
        attempt at a batch: race results that carry it tell that the other tables are done.
        """
        drops = sorted(drops)
        cached = {k: d.persist(StorageLevel.MEMORY_AND_DISK)
                  for k, d in dimension_versions(raw, drops[-1], self.source).items()}
        # Each dimension goes to every task if it is small enough by count; else its
        # frequent keys are dealt over several.
        sizes = run_together([lambda d=d: d.count() for d in cached.values()])
        v = {k: Dimension(d, n <= MAX_BROADCAST_ROWS) for (k, d), n in zip(cached.items(), sizes)}
        results = results_batch(raw, drops, self.source).persist(StorageLevel.MEMORY_AND_DISK)
        rr = gold.race_result_rows(results, v["races"], v["circuits"], v["drivers"], v["constructors"])
        rr = rr.withColumn(RACE_BUCKET, race_bucket("race_id")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not self._has_results_of(run, rr):
                self._standings_and_scores(raw, results, rr, v, run)
            upsert(self.spark, rr, self.path("race_results"), ["race_id", "driver_name"], RACE_BUCKET,
                   rows_per_key="all", batch=run)
        finally:
            for d in (rr, results, *cached.values()):
                d.unpersist()

    def _has_results_of(self, run: str | None, batch_rows: DataFrame) -> bool:
        table = read_table(self.spark, self.path("race_results"))
        if run is None or table is None:
            return False
        return not in_touched_folders(table, batch_rows, RACE_BUCKET).where(F.col(BATCH) == run).isEmpty()

    def _standings_and_scores(self, raw: RawFeeds, results: DataFrame, rr: DataFrame,
                              v: Mapping[str, Dimension], run: str | None) -> None:
        def standings():
            spans = result_spans(self.touched_race_results(rr, _raw(raw, "races")), rr)
            with discarding(self.spark):
                both = stored(standings_after(spans, recomputes(rr)), "standings")
                run_together([lambda n=name, k=kind, key=key: upsert(
                    self.spark, of_kind(both, k), self.path(n), ["race_year", key], "race_year", order_col=None,
                    rows_per_key="all", batch=run)
                    for name, kind, key in (("driver_standings", "driver", "driver_name"),
                                            ("constructor_standings", "team", "team"))])

        def scored():
            rows = gold.scored_rows(results, v["races"], v["drivers"], v["constructors"])
            merge_selected(self.spark, rows, self.path("calculated_race_results"),
                           ["driver_id", "race_id"], RACE_BUCKET,
                           gold.SCORED_COLUMNS + [RACE_BUCKET], gold.SCORED_UPDATES,
                           created_col="created_date", updated_col="updated_date", batch=run)

        run_together([standings, scored])

    def touched_race_results(self, batch_rows: DataFrame, races: DataFrame) -> DataFrame | None:
        """Stored race results of the seasons a batch touches, reading only
        the race-bucket folders that hold races of those seasons. ``races``: the raw
        feed with all its drops, as later ones may have been processed before."""
        table = read_table(self.spark, self.path("race_results"))
        if table is None:
            return None
        seasons = batch_rows.select("race_year").distinct()
        buckets = (races.withColumnRenamed("year", "race_year").join(F.broadcast(seasons), "race_year", "left_semi")
                   .select(race_bucket("raceId").alias(RACE_BUCKET)))
        return in_touched_folders(table, buckets, RACE_BUCKET).select(*self.columns("race_results"))

    def process_batch(self, raw: RawFeeds, drops: Sequence[str], known_present: bool = False) -> bool:
        """One drop, or several in date order, from raw feeds to the four
        presentation tables. Drops with no rows in any feed are skipped
        (``known_present`` skips that check for drops taken from
        :func:`all_drops`); returns False when nothing was written. After a failure,
        call it again with the same drops."""
        if not known_present:
            present = set(drops_present(raw, drops))
            drops = [d for d in drops if d in present]
        drops = sorted(drops)
        if not drops:
            return False
        run = self._run_name(drops)
        self.ingest(raw, drops, run)
        self.transform(raw, drops, run)
        self._mark_done(drops)
        return True

    def process_backlog(self, raw: RawFeeds, max_drops_per_batch: int | None = None,
                        stop_after_batches: int | None = None) -> list[str]:
        """Catch up on every drop not yet completed, in ascending order, in
        batches of at most ``max_drops_per_batch`` drops. Safe to re-run
        after a stop: completed drops are skipped."""
        done = set(self.completed_drops())
        pending = [d for d in all_drops(raw) if d not in done]
        size = max_drops_per_batch or max(len(pending), 1)
        processed = []
        for i in range(0, len(pending), size):
            if stop_after_batches is not None and i // size >= stop_after_batches:
                break
            chunk = pending[i:i + size]
            self.process_batch(raw, chunk, known_present=True)
            processed += chunk
        return processed


def dimension_versions(raw: RawFeeds, last_drop: str | None = None,
                       source: str = DEFAULT_SOURCE) -> dict[str, DataFrame]:
    """Version ranges of the four dimension feeds up to ``last_drop``."""
    out = {}
    for name in ("races", "circuits", "drivers", "constructors"):
        fd = feed(name)
        cleaned = clean(fd, up_to(_raw(raw, name), last_drop), source)
        out[name] = version_ranges(cleaned, fd.keys[0])
    return out


def results_batch(raw: RawFeeds, drops: Sequence[str] | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """A batch's result rows (all drops without a list) as each drop left them in the
    cleaned table: per drop, race and driver, the lowest result id."""
    rows = _raw(raw, "results")
    if drops is not None:
        rows = rows.where(F.col(FILE_DATE).isin(list(drops)))
    return clean(feed("results"), reduce_drop(feed("results"), rows.repartition("raceId")),
                 source)


def all_drops(raw: RawFeeds) -> list[str]:
    """Every drop date delivered by any feed, ascending."""
    dates = None
    for name in FEED_ORDER:
        d = _raw(raw, name).select(FILE_DATE)
        dates = d if dates is None else dates.unionByName(d)
    return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)


def drops_present(raw: RawFeeds, drops: Sequence[str]) -> list[str]:
    """Those of ``drops`` that any feed delivered rows for."""
    wanted = list(drops)
    dates = None
    for name in FEED_ORDER:
        d = _raw(raw, name).select(FILE_DATE).where(F.col(FILE_DATE).isin(wanted))
        dates = d if dates is None else dates.unionByName(d)
    return sorted(r[0] for r in dates.distinct().collect())
