"""Data-quality audits over the raw feeds as delivered.

Raw rows are audited with repeats included. Each audit is one or two
aggregations per feed; id sets of the dimension tables are broadcast only under the row
bound of those (small) tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import is_placeholder
from pitwall.operators.bounded import broadcast_bounded
from pitwall.sources.feeds import FEED_ORDER

FILE_DATE = "file_date"

# Checked links: (table, column, linked table, linked column).
LINKS = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
)

# Natural keys of the raw feeds, for repeated and conflicting deliveries.
NATURAL_KEYS = {
    "circuits": ("circuitId",), "races": ("raceId",), "constructors": ("constructorId",),
    "drivers": ("driverId",), "results": ("raceId", "driverId"),
    "qualifying": ("qualifyId",), "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}


def orphan_facts(raw: Mapping[str, DataFrame], bounds: Mapping[str, int]) -> DataFrame:
    """Per checked link: rows and distinct values pointing at no row of
    the linked table in any drop (NULL is not an orphan). Rows are counted by
    value first, so a frequent value is one row in the join."""
    parts = []
    for table, col, ref, ref_col in LINKS:
        ids = raw[ref].select(F.col(ref_col).alias("_id")).distinct()
        ids = broadcast_bounded(ids, bounds[ref])
        values = raw[table].groupBy(F.col(col).alias("_id")).count().where(F.col("_id").isNotNull())
        orphans = values.join(ids, "_id", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_ids"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "orphan_rows", "orphan_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and drop: rows, extra exact copies, and natural keys carried
    by two or more different rows (NULL equals NULL)."""
    parts = []
    for name in FEED_ORDER:
        key = list(NATURAL_KEYS[name])
        # Both groupings keep to this partitioning.
        df = raw[name].repartition(FILE_DATE, *key)
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (distinct_rows.groupBy(FILE_DATE, *key)
                   .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")))
        parts.append(per_key.groupBy(FILE_DATE)
                     .agg(F.sum("_rows").cast("bigint").alias("row_count"),
                          (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("extra_copies"),
                          F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
                     .select(F.lit(name).alias("table_name"), FILE_DATE, "row_count",
                             "extra_copies", "conflicting_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_quality_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, drop and top-level column: rows, NULLs and text
    placeholders (empty or ``\\N`` after trimming). One aggregation per
    feed, unpivoted to rows."""
    parts = []
    for name in FEED_ORDER:
        df = raw[name]
        cols = [f for f in df.schema.fields if f.name != FILE_DATE]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in cols:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(is_placeholder(f.name)).alias(f"p__{f.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"p__{f.name}"))
        g = df.groupBy(FILE_DATE).agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("nulls"),
                     F.col(f"p__{f.name}").alias("placeholders")) for f in cols]))
        parts.append(g.select(F.lit(name).alias("table_name"), FILE_DATE, "rows",
                              stacked.alias("_c"))
                     .select("table_name", FILE_DATE, F.col("_c.column_name"), "rows",
                             F.col("_c.nulls"), F.col("_c.placeholders")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def race_calendar_changes(raw_races: DataFrame) -> DataFrame:
    """Races delivered in two or more drops, with their first and latest
    date and time as delivered."""
    per_drop = raw_races.groupBy("raceId", FILE_DATE).agg(
        F.first(F.struct("date", "time")).alias("_v"))
    return (per_drop.groupBy("raceId")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min(FILE_DATE).alias("first_file_date"),
                 F.max(FILE_DATE).alias("last_file_date"),
                 F.min_by("_v", FILE_DATE).alias("_first"),
                 F.max_by("_v", FILE_DATE).alias("_last"))
            .where(F.col("deliveries") >= 2)
            .select(F.col("raceId").alias("race_id"), "deliveries", "first_file_date",
                    "last_file_date", F.col("_first.date").alias("first_date"),
                    F.col("_first.time").alias("first_time"),
                    F.col("_last.date").alias("last_date"),
                    F.col("_last.time").alias("last_time")))


def late_rows(raw: Mapping[str, DataFrame], race_weeks: DataFrame, races_bound: int,
              first_drop: str = "2021-03-21",
              feeds=("results", "qualifying", "pit_stops", "lap_times")) -> DataFrame:
    """Raw rows delivered after their race's own weekly window, with the
    race week and the delay in whole weeks. Unknown races are skipped."""
    weeks = broadcast_bounded(
        race_weeks.select(F.col("race_id").alias("raceId"), F.col("batch_label").alias("race_week")),
        races_bound)
    parts = []
    for name in feeds:
        r = raw[name].select("raceId", FILE_DATE).join(weeks, "raceId")
        r = r.where((F.col("race_week") > F.lit(first_drop)) & (F.col(FILE_DATE) > F.col("race_week")))
        parts.append(r.select(F.col("raceId").alias("race_id"), F.lit(name).alias("table_name"),
                              FILE_DATE, "race_week"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("delay_weeks", (F.datediff(F.to_date(FILE_DATE),
                                                     F.to_date("race_week")) / 7).cast("int"))


def late_arrivals(raw: Mapping[str, DataFrame], race_weeks: DataFrame, races_bound: int,
                  first_drop: str = "2021-03-21") -> DataFrame:
    """Per race, feed and drop: rows that came after the race's week."""
    return (late_rows(raw, race_weeks, races_bound, first_drop)
            .groupBy("race_id", "table_name", FILE_DATE, "race_week", "delay_weeks")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("race_id", "table_name", FILE_DATE, "race_week", "delay_weeks", "rows"))


def driver_versions(raw_drivers: DataFrame) -> DataFrame:
    """Every version of each driver as delivered (slowly changing dimension,
    type 2): a delivery equal to the previous one in every field but the
    drop starts no version; ``valid_to`` is the next version's start."""
    fields = ["driverRef", "number", "code", "name", "dob", "nationality"]
    per_drop = raw_drivers.groupBy("driverId", FILE_DATE).agg(
        F.first(F.struct(*fields)).alias("_v"))
    w = Window.partitionBy("driverId").orderBy(FILE_DATE)
    changed = per_drop.withColumn("_prev", F.lag("_v").over(w)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_v")))
    versions = changed.withColumn("valid_to", F.lead(FILE_DATE).over(w))
    return versions.select(
        F.col("driverId").alias("driver_id"), F.col("_v.driverRef").alias("driver_ref"),
        F.col("_v.number").alias("number"), F.col("_v.code").alias("code"),
        F.col("_v.name.forename").alias("forename"), F.col("_v.name.surname").alias("surname"),
        F.col("_v.dob").alias("dob"), F.col("_v.nationality").alias("nationality"),
        F.col(FILE_DATE).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def result_problems(raw_results: DataFrame, raw_races: DataFrame, raw_drivers: DataFrame,
                    raw_constructors: DataFrame, bounds: Mapping[str, int]) -> DataFrame:
    """Every raw result row with the list of reasons it is bad (empty for a
    good row): unknown race or driver as of its drop, unknown team, an exact
    repeat within its drop, or a second entry for its race and driver."""
    def first_seen(df, col, name):
        seen = df.groupBy(F.col(col).alias(col)).agg(F.min(FILE_DATE).alias(name))
        return broadcast_bounded(seen, bounds[name.split("_")[0]])

    r = (raw_results
         .join(first_seen(raw_races, "raceId", "races_seen"), "raceId", "left")
         .join(first_seen(raw_drivers, "driverId", "drivers_seen"), "driverId", "left")
         .join(first_seen(raw_constructors, "constructorId", "constructors_seen"),
               "constructorId", "left"))
    cols = raw_results.columns
    w_copy = Window.partitionBy(*cols).orderBy(F.lit(1))
    w_entry = Window.partitionBy(FILE_DATE, "raceId", "driverId")
    r = (r.withColumn("_copy", F.row_number().over(w_copy))
         .withColumn("_lowest", F.min("resultId").over(w_entry)))
    reasons = F.array_compact(F.array(
        F.when(F.col("races_seen").isNull() | (F.col("races_seen") > F.col(FILE_DATE)),
               F.lit("unknown_race")),
        F.when(F.col("drivers_seen").isNull() | (F.col("drivers_seen") > F.col(FILE_DATE)),
               F.lit("unknown_driver")),
        F.when(F.col("constructors_seen").isNull(), F.lit("unknown_constructor")),
        F.when(F.col("_copy") > 1, F.lit("repeat")),
        F.when(F.col("resultId") > F.col("_lowest"), F.lit("second_entry"))))
    return r.select(*cols, reasons.alias("reasons"))


def quarantined(problems: DataFrame) -> DataFrame:
    """One row per bad row copy and reason."""
    return (problems.where(F.size("reasons") > 0)
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), FILE_DATE,
                    F.explode("reasons").alias("reason")))


def late_corrections(results_by_drop: DataFrame) -> DataFrame:
    """Results kept in two or more drops, with their first and final
    version (``results_by_drop``: cleaned per-drop reduced results)."""
    v = F.struct("position", "points", "driver_id")
    return (results_by_drop.groupBy("result_id", "race_id")
            .agg(F.countDistinct(FILE_DATE).alias("deliveries"),
                 F.min(FILE_DATE).alias("first_file_date"),
                 F.max(FILE_DATE).alias("last_file_date"),
                 F.min_by(v, FILE_DATE).alias("_f"), F.max_by(v, FILE_DATE).alias("_l"))
            .where(F.col("deliveries") >= 2)
            .select("result_id", "race_id", F.col("_l.driver_id").alias("driver_id"),
                    "deliveries", "first_file_date", "last_file_date",
                    F.col("_f.position").alias("first_position"),
                    F.col("_l.position").alias("last_position"),
                    F.col("_f.points").alias("first_points"),
                    F.col("_l.points").alias("last_points")))


# Reference SQL over the raw feed tables (views named like the feeds).
ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, "
    f"count(DISTINCT {c}) AS orphan_ids FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {r} WHERE {rc} IS NOT NULL)"
    for t, c, r, rc in LINKS)

RACE_CALENDAR_CHANGES_SQL = """
WITH per_drop AS (SELECT DISTINCT ON (raceId, file_date) raceId, file_date, date, time
                  FROM races ORDER BY raceId, file_date)
SELECT raceId AS race_id, count(*) AS deliveries, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date, arg_min(date, file_date) AS first_date,
       arg_min(time, file_date) AS first_time, arg_max(date, file_date) AS last_date,
       arg_max(time, file_date) AS last_time
FROM per_drop GROUP BY raceId HAVING count(*) >= 2
"""
