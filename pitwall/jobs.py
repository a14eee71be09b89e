"""Runnable jobs over a folder of feed tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds one
table per feed (``<name>.parquet``), every row tagged with the ``file_date``
of the drop that delivered it. Jobs that maintain stored tables write them
into a fresh warehouse under the session's shared checkpoint folder and
return the stored table read back; analytics return a lazy DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import gold
from pitwall.plans.lakehouse import Lakehouse, all_drops
from pitwall.plans.silver import DEFAULT_SOURCE, dimension_table, ingest_fact, latest_drop
from pitwall.session import new_warehouse
from pitwall.sources.feeds import FEED_ORDER, feed
from pitwall.sources.readers import read_feed_table


def feed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Lazy readers of the eight feed tables (declared schemas)."""
    return {name: read_feed_table(spark, tables_dir, name) for name in FEED_ORDER}


def feed_drops(raw: DataFrame, last_drop: str | None = None) -> list[str]:
    """The drops one feed delivered, up to ``last_drop``, ascending."""
    d = raw.select("file_date").distinct()
    if last_drop is not None:
        d = d.where(F.col("file_date") <= last_drop)
    return sorted(r[0] for r in d.collect() if r[0] is not None)


def new_lakehouse(spark: SparkSession, label: str, source: str = DEFAULT_SOURCE) -> Lakehouse:
    return Lakehouse(spark, new_warehouse(spark, label), source)


# -- ingestion -------------------------------------------------------------

def ingest(spark: SparkSession, tables_dir: str, name: str, last_drop: str | None = None,
           source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load one feed into its cleaned table as of ``last_drop`` (default: the
    latest drop) and return the stored table.

    Dimensions are replaced as a whole by their snapshot. Facts are created
    from the first drop, then the later drops are folded in by upsert.
    """
    raw = read_feed_table(spark, tables_dir, name)
    lake = new_lakehouse(spark, f"ingest-{name}", source)
    fd = feed(name)
    if fd.kind == "dimension":
        lake.replace(name, dimension_table(raw, name, last_drop, source), fd.partition)
    else:
        drops = feed_drops(raw, last_drop)
        last = drops[-1] if drops else None
        if drops:
            first = drops[0]
            ingest_fact(spark, raw.where(F.col("file_date") == first), name,
                        lake.path(name), source)
            if len(drops) > 1:
                later = raw.where((F.col("file_date") > first) & (F.col("file_date") <= last))
                ingest_fact(spark, later, name, lake.path(name), source)
    return lake.table(name)


ingest_circuits = partial(ingest, name="circuits")
ingest_races = partial(ingest, name="races")
ingest_constructors = partial(ingest, name="constructors")
ingest_drivers = partial(ingest, name="drivers")
ingest_results = partial(ingest, name="results")
ingest_pit_stops = partial(ingest, name="pit_stops")
ingest_lap_times = partial(ingest, name="lap_times")
ingest_qualifying = partial(ingest, name="qualifying")


# -- presentation tables ------------------------------------------------------

def presentation_lake(spark: SparkSession, tables_dir: str,
                      source: str = DEFAULT_SOURCE) -> Lakehouse:
    """Maintain the four presentation tables over every drop: the whole
    backlog is folded in as one batch, which creates the tables and leaves
    them as processing the drops one by one would."""
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "presentation", source)
    drops = all_drops(raw)
    if drops:
        lake.transform(raw, drops)
    return lake


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation_lake(spark, tables_dir).table("race_results")


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation_lake(spark, tables_dir).table("driver_standings")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation_lake(spark, tables_dir).table("constructor_standings")


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation_lake(spark, tables_dir).table("calculated_race_results")


# -- reports ------------------------------------------------------------------

def scored_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final scored table as a lazy DataFrame: every drop's top-ten
    finishes folded as the drop-by-drop merge would leave them."""
    from pitwall.operators.asof import Dimension
    from pitwall.operators.upsert import fold_selected
    from pitwall.plans.lakehouse import dimension_versions, results_batch
    raw = feed_tables(spark, tables_dir)
    drops = all_drops(raw)
    v = {name: Dimension(ranges) for name, ranges in dimension_versions(raw, drops[-1]).items()}
    results = results_batch(raw, drops)
    scored = gold.scored_rows(results, v["races"], v["drivers"], v["constructors"])
    return fold_selected(scored, ["driver_id", "race_id"], gold.SCORED_COLUMNS,
                         gold.SCORED_UPDATES, created_col="created_date",
                         updated_col="updated_date")


def dominant_drivers(spark, tables_dir, years=None, min_races=50):
    return gold.dominance(scored_finishes(spark, tables_dir), "driver_name", min_races, years)


def dominant_teams(spark, tables_dir, years=None, min_races=100):
    return gold.dominance(scored_finishes(spark, tables_dir), "team_name", min_races, years)


dominant_drivers_2011_2020 = partial(dominant_drivers, years=(2011, 2020))
dominant_drivers_2001_2010 = partial(dominant_drivers, years=(2001, 2010))
dominant_teams_2011_2020 = partial(dominant_teams, years=(2011, 2020))
dominant_teams_2001_2010 = partial(dominant_teams, years=(2001, 2010))


def race_classification(spark: SparkSession, tables_dir: str, year: int = 2020,
                        race_name: str | None = None) -> DataFrame:
    """One race's presentation rows, best points first. Without a name, the
    season's first race by round. Only that race's results are read and joined."""
    from pitwall.operators.asof import Dimension
    from pitwall.operators.dedupe import latest_per_key
    from pitwall.plans.lakehouse import dimension_versions, results_batch
    raw = feed_tables(spark, tables_dir)
    if race_name is None:
        first = (raw["races"].where(F.col("year") == year).orderBy("round", "raceId")
                 .select("name").first())
        race_name = first[0] if first else ""
    raw = gold.results_named(raw, year, race_name)
    v = {name: Dimension(ranges) for name, ranges in dimension_versions(raw).items()}
    rows = gold.race_result_rows(results_batch(raw), **v)
    final = latest_per_key(rows, ["race_id", "driver_name"], all_rows_of_latest=True)
    return gold.classification(final, year, race_name)


def scored_drop(spark: SparkSession, tables_dir: str, drop: str | None = None) -> DataFrame:
    """The top-ten finishes that one drop (default: the latest of results) brought, with their
    scores, through a view bound to its date."""
    from pitwall.sources.catalog import view
    for name in ("results", "races", "drivers", "constructors"):
        silver(spark, tables_dir, name).createOrReplaceTempView(f"cleaned_{name}")
    return view(spark, "scored_drop", gold.SCORED_DROP_SQL, _drop_or_latest(spark, tables_dir, "results", drop))


# -- shared inputs --------------------------------------------------------------

def silver(spark: SparkSession, tables_dir: str, name: str,
           last_drop: str | None = None) -> DataFrame:
    """A cleaned table as of ``last_drop`` (default: all drops), lazily."""
    from pitwall.plans.silver import silver_view
    return silver_view(name, read_feed_table(spark, tables_dir, name), last_drop)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.silver import race_calendar
    return race_calendar(read_feed_table(spark, tables_dir, "races"))


def row_bound(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Rows of a raw feed table: an upper bound of its distinct ids."""
    return read_feed_table(spark, tables_dir, name).count()


# -- laps and pit stops -----------------------------------------------------------

def _laps(spark, tables_dir):
    return silver(spark, tables_dir, "lap_times")


def _pits(spark, tables_dir):
    return silver(spark, tables_dir, "pit_stops")


def lap_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.lap_time_stats(_laps(spark, tables_dir))


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.fastest_lap_per_race(_laps(spark, tables_dir))


def slow_lap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.slow_lap_outliers(_laps(spark, tables_dir))


def laps_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.laps_led(_laps(spark, tables_dir))


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.lead_changes(_laps(spark, tables_dir))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.lap_position_changes(_laps(spark, tables_dir))


def gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.gap_to_leader(_laps(spark, tables_dir))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.pit_stop_summary(_pits(spark, tables_dir))


def pit_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.pit_stints(_laps(spark, tables_dir), _pits(spark, tables_dir))


def pit_lane_time_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.pit_lane_time_loss(_pits(spark, tables_dir), _laps(spark, tables_dir))


def overtakes_between_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each driver overtook each other driver on the track."""
    from pitwall.plans import battles
    return battles.overtakes(_laps(spark, tables_dir), _pits(spark, tables_dir))


def pit_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops made before the car just ahead made its own, and whether they
    won the place."""
    from pitwall.plans import battles
    return battles.undercuts(_laps(spark, tables_dir), _pits(spark, tables_dir))


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.circuit_lap_records(_laps(spark, tables_dir), silver(spark, tables_dir, "races"),
                                    row_bound(spark, tables_dir, "circuits"))


def approx_lap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.approx_lap_quantiles(_laps(spark, tables_dir), silver(spark, tables_dir, "races"))


def sampled_laps(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                 seed: int = 42) -> DataFrame:
    from pitwall.plans import laps
    return laps.sampled_laps(_laps(spark, tables_dir), fraction, seed)


def top_fastest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.top_fastest_pit_stops(_pits(spark, tables_dir), silver(spark, tables_dir, "races"))


def results_lap_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import laps
    return laps.results_lap_reconciliation(silver(spark, tables_dir, "results"),
                                           _laps(spark, tables_dir))


# -- seasons and careers ------------------------------------------------------------

def _results(spark, tables_dir):
    return silver(spark, tables_dir, "results")


def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.grid_to_finish_gain(_results(spark, tables_dir))


def qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.qualifying_best_times(silver(spark, tables_dir, "qualifying"))


def qualifying_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.qualifying_gap_to_pole(silver(spark, tables_dir, "qualifying"))


def pole_to_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.pole_to_win(_results(spark, tables_dir), calendar(spark, tables_dir))


def season_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.season_calendar(calendar(spark, tables_dir))


def circuit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.circuit_summary(silver(spark, tables_dir, "circuits"),
                                   calendar(spark, tables_dir), _results(spark, tables_dir),
                                   _laps(spark, tables_dir))


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.driver_career_summary(_results(spark, tables_dir), calendar(spark, tables_dir),
                                         silver(spark, tables_dir, "drivers"),
                                         row_bound(spark, tables_dir, "drivers"))


def constructor_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.constructor_season_summary(_results(spark, tables_dir),
                                              calendar(spark, tables_dir),
                                              silver(spark, tables_dir, "constructors"))


def nationality_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.nationality_points(race_results(spark, tables_dir))


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    lake = presentation_lake(spark, tables_dir)
    return seasons.season_champions(lake.table("driver_standings"),
                                    lake.table("constructor_standings"))


def rescore_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.rescore_history(_results(spark, tables_dir), calendar(spark, tables_dir))


def driver_age_first_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.driver_age_first_win(_results(spark, tables_dir), calendar(spark, tables_dir),
                                        silver(spark, tables_dir, "drivers"))


def approx_distinct_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.approx_distinct_drivers(_results(spark, tables_dir), calendar(spark, tables_dir))


def standings_after_each_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.standings_after_each_round(_results(spark, tables_dir),
                                              calendar(spark, tables_dir),
                                              row_bound(spark, tables_dir, "races"))


def constructor_standings_after_each_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.constructor_standings_after_each_round(
        _results(spark, tables_dir), calendar(spark, tables_dir),
        row_bound(spark, tables_dir, "races"))


def driver_circuit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.driver_circuit_record(_results(spark, tables_dir), calendar(spark, tables_dir))


def championship_clinch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.championship_clinch(_results(spark, tables_dir), calendar(spark, tables_dir))


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.teammate_head_to_head(_results(spark, tables_dir), calendar(spark, tables_dir))


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.rolling_form(_results(spark, tables_dir), calendar(spark, tables_dir),
                                drivers_bound=row_bound(spark, tables_dir, "drivers"))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import seasons
    return seasons.win_streaks(_results(spark, tables_dir), calendar(spark, tables_dir),
                               drivers_bound=row_bound(spark, tables_dir, "drivers"))


# -- data quality ---------------------------------------------------------------------

def _bounds(spark, tables_dir):
    return {n: row_bound(spark, tables_dir, n)
            for n in ("races", "drivers", "constructors", "circuits")}


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.orphan_facts(feed_tables(spark, tables_dir), _bounds(spark, tables_dir))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.duplicate_audit(feed_tables(spark, tables_dir))


def drop_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.drop_quality_profile(feed_tables(spark, tables_dir))


def race_calendar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.race_calendar_changes(read_feed_table(spark, tables_dir, "races"))


def weekly_race_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import windows
    return windows.weekly_race_windows(silver(spark, tables_dir, "races"),
                                       calendar(spark, tables_dir))


def available_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import windows
    return windows.available_drops(feed_tables(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.late_arrivals(feed_tables(spark, tables_dir),
                                 weekly_race_windows(spark, tables_dir),
                                 row_bound(spark, tables_dir, "races"))


def driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers' version history, merged drop batch by drop batch into a
    stored history table (first drop, then the rest)."""
    from pitwall.plans.history import merge_driver_history
    raw = read_feed_table(spark, tables_dir, "drivers")
    lake = new_lakehouse(spark, "driver-history")
    path = f"{lake.root}/silver/driver_history"
    first = feed_drops(raw)[0]
    merge_driver_history(spark, raw.where(F.col("file_date") == first), path)
    merge_driver_history(spark, raw.where(F.col("file_date") > first), path)
    from pitwall.plans.history import read_history
    return read_history(spark, path)


def quarantine_bad_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw results: good rows go on to the cleaned results table,
    bad ones to a quarantine table with their reasons (returned)."""
    from pitwall.plans import quality
    from pitwall.operators.upsert import overwrite_table
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "quarantine")
    problems = quality.result_problems(raw["results"], raw["races"], raw["drivers"],
                                       raw["constructors"], _bounds(spark, tables_dir))
    problems = problems.persist()
    good = problems.where(F.size("reasons") == 0).drop("reasons")
    ingest_fact(spark, good, "results", lake.path("results"))
    qpath = f"{lake.root}/silver/results_quarantine"
    overwrite_table(quality.quarantined(problems), qpath, "file_date")
    problems.unpersist()
    return (spark.read.schema("result_id bigint, race_id bigint, driver_id bigint, "
                              "reason string, file_date string").parquet(qpath)
            .select("result_id", "race_id", "driver_id", "file_date", "reason"))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every results drop into the cleaned and presentation tables
    (corrections replace earlier versions; touched seasons are re-ranked),
    then list each corrected result with its first and final version."""
    from pitwall.plans import quality
    from pitwall.plans.lakehouse import results_batch
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "late-corrections")
    drops = all_drops(raw)
    ingest_fact(spark, raw["results"], "results", lake.path("results"))
    lake.transform(raw, drops)
    return quality.late_corrections(results_batch(raw, drops))


# -- catalog ----------------------------------------------------------------------

def _drop_or_latest(spark, tables_dir, name, drop):
    return drop or latest_drop(read_feed_table(spark, tables_dir, name))


def raw_drop_tables(spark: SparkSession, tables_dir: str, drop: str | None = None) -> DataFrame:
    """Register the eight feeds of one drop (default: the latest) as raw SQL
    tables and count their rows."""
    from pitwall.sources.catalog import raw_row_counts, register_raw_drop
    drop = drop or max(all_drops(feed_tables(spark, tables_dir)))
    lake = new_lakehouse(spark, "raw")
    register_raw_drop(spark, tables_dir, drop, "raw", f"{lake.root}/raw.db")
    return raw_row_counts(spark, "raw")


def races_as_text(spark: SparkSession, tables_dir: str, drop: str | None = None) -> DataFrame:
    """One drop's races (default: the latest) with every field as text."""
    from pitwall.sources.catalog import as_text
    raw = read_feed_table(spark, tables_dir, "races")
    drop = _drop_or_latest(spark, tables_dir, "races", drop)
    return as_text(raw.where(F.col("file_date") == drop).drop("file_date"))


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the twelve stored tables, after every drop has
    gone through ingestion and presentation."""
    from pitwall.plans.lakehouse import ALL_TABLES
    from pitwall.sources.catalog import describe
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "describe")
    lake.process_batch(raw, all_drops(raw), known_present=True)
    out = None
    for name in ALL_TABLES:
        view = f"pitwall_{name}"
        lake.table(name).createOrReplaceTempView(view)
        d = describe(spark, view).select(F.lit(name).alias("table_name"), "col_name",
                                         F.lower("data_type").alias("data_type"))
        out = d if out is None else out.unionByName(d)
    return out


def table_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File format and location of the twelve stored tables, as SQL knows them after every
    drop has gone through ingestion and presentation."""
    from functools import reduce
    from pitwall.sources.catalog import describe_storage
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "locations")
    lake.process_batch(raw, all_drops(raw), known_present=True)
    return reduce(DataFrame.unionByName, [
        describe_storage(spark, name).select(F.lit(name.split(".")[1]).alias("table_name"), "provider", "location")
        for name in lake.name_tables("warehouse")])


# -- whole-drop processing -------------------------------------------------------------

def process_drop(spark: SparkSession, tables_dir: str, drop: str | None = None,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """Process one drop (default: the latest) from raw feeds to presentation
    tables, after catching up on the earlier drops; return each table's row
    count, or no rows when the drop is absent."""
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "process-drop", source)
    drops = all_drops(raw)
    drop = drop or (drops[-1] if drops else None)
    earlier = [d for d in drops if drop is not None and d < drop]
    if earlier:
        lake.process_batch(raw, earlier, known_present=True)
    if drop is None or not lake.process_batch(raw, [drop]):
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return lake.row_counts()


def process_all_drops(spark: SparkSession, tables_dir: str, batch_drops: int = 64,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Catch up on every pending drop in date order, batch by batch. The run
    is stopped after its first batch and resumed, as after a failure, from
    the completed-drops log."""
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "process-all", source)
    lake.process_backlog(raw, batch_drops, stop_after_batches=1)
    lake.process_backlog(raw, batch_drops)
    return lake.row_counts()


def replay_latest_drop(spark: SparkSession, tables_dir: str,
                       source: str = DEFAULT_SOURCE) -> DataFrame:
    """Process every drop, then the latest one again; return race results."""
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "replay", source)
    drops = all_drops(raw)
    lake.process_batch(raw, drops, known_present=True)
    lake.process_batch(raw, drops[-1:], known_present=True)
    return lake.table("race_results")


def full_gold_rebuild(spark: SparkSession, tables_dir: str,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Rebuild the four presentation tables from the final cleaned tables in
    one pass; return the rebuilt race results."""
    from pitwall.plans.rebuild import rebuild_presentation
    raw = feed_tables(spark, tables_dir)
    lake = new_lakehouse(spark, "rebuild", source)
    for name in ("circuits", "races", "constructors", "drivers"):
        lake.replace(name, dimension_table(raw[name], name, None, source), feed(name).partition)
    ingest_fact(spark, raw["results"], "results", lake.path("results"), source)
    rebuild_presentation(lake)
    return lake.table("race_results")


def replace_race_partitions(spark: SparkSession, tables_dir: str,
                            last_drop: str | None = None) -> DataFrame:
    """Lap-time drops applied in order, each replacing whole races and
    leaving every other race (and its folder) untouched."""
    from pitwall.plans.rebuild import replace_races
    raw = read_feed_table(spark, tables_dir, "lap_times")
    lake = new_lakehouse(spark, "replace-races")
    path = f"{lake.root}/silver/lap_times_by_race"
    drops = feed_drops(raw, last_drop)
    last = drops[-1] if drops else None
    if drops:
        replace_races(spark, raw.where(F.col("file_date") == drops[0]), path)
    if len(drops) > 1:
        replace_races(spark, raw.where((F.col("file_date") > drops[0])
                                       & (F.col("file_date") <= last)), path)
    return spark.read.parquet(path).select("race_id", "driver_id", "lap", "position", "time",
                                           "milliseconds", "file_date")


# -- ratings ------------------------------------------------------------------------

def driver_beat_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import ratings
    return ratings.driver_beat_rank(_results(spark, tables_dir))


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import ratings
    return ratings.teammate_components(_results(spark, tables_dir))


# -- models ------------------------------------------------------------------------

def finish_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import models
    return models.finish_classifier(_results(spark, tables_dir), calendar(spark, tables_dir),
                                    silver(spark, tables_dir, "qualifying"),
                                    row_bound(spark, tables_dir, "drivers"))


def lap_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans import models
    return models.lap_time_model(_laps(spark, tables_dir), calendar(spark, tables_dir),
                                 _pits(spark, tables_dir))
