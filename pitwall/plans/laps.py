"""Lap and pit-stop analytics over the cleaned lap_times and pit_stops.

A race is bounded (a few dozen cars, under a hundred laps each) however much
data there is, so per-race and per-car steps run as windows over the
cleaned tables' race clustering, with no further shuffle. Groups that grow
with the data (circuits, seasons) are reduced with partial aggregation or
a partial top-k before any shuffle, and only relations of a proven bound
(one row per circuit) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.bounded import broadcast_bounded
from pitwall.operators.dedupe import all_not_null

CAR = ["race_id", "driver_id"]


def lap_time_stats(laps: DataFrame) -> DataFrame:
    """Per race and car: lap count, best, mean, exact median and total."""
    return (laps.groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.min("milliseconds").alias("best_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.median("milliseconds").cast("double").alias("median_ms"),
                 F.sum("milliseconds").cast("bigint").alias("total_ms")))


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Every lap row holding its race's smallest time (ties all kept)."""
    w = Window.partitionBy("race_id")
    return (laps.withColumn("_best", F.min("milliseconds").over(w))
            .where(F.col("milliseconds") == F.col("_best"))
            .select("race_id", "driver_id", "lap", "milliseconds", "time"))


def with_car_median(laps: DataFrame) -> DataFrame:
    """Each lap row with the exact median lap time of its car in the race."""
    return laps.withColumn("median_ms", F.median("milliseconds").over(
        Window.partitionBy(*CAR)).cast("double"))


def slow_lap_outliers(laps: DataFrame, factor: float = 2.0) -> DataFrame:
    """Laps at least ``factor`` times the car's median lap of that race."""
    m = with_car_median(laps)
    return (m.where(F.col("milliseconds") >= F.lit(factor) * F.col("median_ms"))
            .select(*CAR, "lap", "milliseconds", "median_ms",
                    (F.col("milliseconds") / F.col("median_ms")).alias("ratio")))


def laps_led(laps: DataFrame) -> DataFrame:
    """Per race and car, laps completed in the lead."""
    return (laps.where(F.col("position") == 1).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("laps_led")))


def lead_changes(laps: DataFrame) -> DataFrame:
    """Per race: laps with a single leader, changes of leader between
    consecutive such laps, and distinct leaders."""
    leaders = (laps.where(F.col("position") == 1).groupBy("race_id", "lap")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("driver_id").alias("leader"))
               .where(F.col("_n") == 1))
    w = Window.partitionBy("race_id").orderBy("lap")
    changes = leaders.withColumn("_prev", F.lag("leader").over(w))
    return (changes.groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("laps_with_leader"),
                 F.count_if(F.col("_prev").isNotNull()
                            & (F.col("_prev") != F.col("leader"))).alias("lead_changes"),
                 F.countDistinct("leader").alias("leaders")))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Per race and car: places gained and lost lap by lap, and the net
    change from the first to the last lap row (positive is a gain)."""
    w = Window.partitionBy(*CAR).orderBy("lap")
    d = laps.withColumn("_delta", F.col("position") - F.lag("position").over(w))
    return (d.groupBy(*CAR)
            .agg(F.coalesce(F.sum(F.when(F.col("_delta") < 0, -F.col("_delta"))),
                            F.lit(0)).cast("bigint").alias("places_gained"),
                 F.coalesce(F.sum(F.when(F.col("_delta") > 0, F.col("_delta"))),
                            F.lit(0)).cast("bigint").alias("places_lost"),
                 (F.min_by("position", "lap") - F.max_by("position", "lap"))
                 .cast("int").alias("net_change")))


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Every lap row with elapsed race time and the gap to the quickest car
    at the end of that lap. Both windows cluster on the race."""
    run = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    at_lap = Window.partitionBy("race_id", "lap")
    c = laps.withColumn("cum_ms", F.sum(F.col("milliseconds").cast("bigint")).over(run))
    return c.select(*CAR, "lap", "cum_ms",
                    (F.col("cum_ms") - F.min("cum_ms").over(at_lap)).alias("gap_ms"))


def pit_stop_summary(pits: DataFrame) -> DataFrame:
    """Per race and car: stops, total and fastest stop time, last stop lap."""
    return (pits.where(F.col("driver_id").isNotNull()).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("milliseconds").cast("bigint").alias("total_pit_ms"),
                 F.min("milliseconds").alias("fastest_stop_ms"),
                 F.max("lap").alias("last_stop_lap")))


def pit_stints(laps: DataFrame, pits: DataFrame) -> DataFrame:
    """Each car's race split at its stop laps into stints, with length and
    mean lap time. Stops are put among the car's laps, so a lap's stint is one
    more than the stops on laps before it, counted in one pass."""
    stops = pits.where(F.col("driver_id").isNotNull() & F.col("lap").isNotNull()).select(*CAR, "lap").distinct()
    rows = (laps.select(*CAR, "lap", "milliseconds", F.lit(False).alias("_stop"))
            .unionByName(stops.withColumns({"milliseconds": F.lit(None).cast("int"), "_stop": F.lit(True)})))
    car = Window.partitionBy(*CAR).orderBy("lap")
    before = car.rangeBetween(Window.unboundedPreceding, -1)
    whole = car.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stop_lap = F.when(F.col("_stop"), F.col("lap"))
    # A stop on the last lap or later ends no stint, nor does one of a car without laps.
    rows = (rows.withColumns({"stint": F.count(stop_lap).over(before) + 1,
                              "start_lap": F.coalesce(F.max(stop_lap).over(before) + 1, F.lit(1)),
                              "_last": F.max(F.when(~F.col("_stop"), F.col("lap"))).over(whole)})
            .where(~F.col("_stop") | (F.col("lap") < F.col("_last"))))
    inside = ~F.col("_stop") & (F.col("lap") >= F.col("start_lap")) & all_not_null(CAR)
    return (rows.groupBy(*CAR, "stint")
            .agg(F.min("start_lap").alias("start_lap"), F.coalesce(F.max(stop_lap), F.max("_last")).alias("end_lap"),
                 F.count_if(inside).alias("laps"), F.avg(F.when(inside, F.col("milliseconds"))).alias("mean_lap_ms"))
            .select(*CAR, F.col("stint").cast("int"), "start_lap", "end_lap", "laps", "mean_lap_ms"))


def pit_lane_time_loss(pits: DataFrame, laps: DataFrame) -> DataFrame:
    """Per stop with a lap row on its lap: that lap's time against the car's
    median lap of the race."""
    m = with_car_median(laps).select(*CAR, "lap", F.col("milliseconds").alias("in_lap_ms"),
                                     "median_ms")
    p = pits.where(F.col("driver_id").isNotNull()).select(
        *CAR, "stop", "lap", F.col("milliseconds").alias("stop_ms"))
    return (p.join(m, [*CAR, "lap"])
            .select(*CAR, "stop", "lap", "stop_ms", "in_lap_ms", "median_ms",
                    (F.col("in_lap_ms") - F.col("median_ms")).alias("time_loss_ms")))


def circuit_lap_records(laps: DataFrame, races: DataFrame, circuits_bound: int) -> DataFrame:
    """The fastest lap rows ever at each circuit (ties all kept).

    The per-circuit minimum is a partial aggregation (skew-safe however many
    laps a circuit has) and has one row per circuit, so it is broadcast back
    under the circuits table's row bound instead of shuffling the laps.
    """
    lr = laps.join(races.select("race_id", "circuit_id", "race_year"), "race_id")
    best = lr.groupBy("circuit_id").agg(F.min("milliseconds").alias("_best"))
    best = broadcast_bounded(best, circuits_bound)
    return (lr.join(best, "circuit_id").where(F.col("milliseconds") == F.col("_best"))
            .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"))


def approx_lap_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per circuit: exact lap count and approximate 50th, 90th and 99th
    percentile lap times (each a time present at the circuit, rank error at
    most ``1/accuracy`` of the laps). Mergeable sketches, partial per task."""
    lr = laps.join(races.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    return (lr.groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))


def sampled_laps(laps: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row is kept when a seeded hash of
    its key falls under ``fraction``, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), "race_id", "driver_id", "lap")
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return (laps.where(u < F.lit(fraction))
            .select("race_id", "driver_id", "lap", "position", "time", "milliseconds"))


def top_fastest_pit_stops(pits: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest stops of each season, ties at the cut kept.

    ``rank() <= k`` plans a partial window-group limit before the shuffle,
    so a season's stops are cut to its top ``k`` (plus ties) in every task
    first."""
    p = (pits.where(F.col("driver_id").isNotNull())
         .join(races.select("race_id", "race_year"), "race_id"))
    w = Window.partitionBy("race_year").orderBy("milliseconds")
    return (p.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("race_year", "race_id", "driver_id", "stop", "milliseconds", "rank"))


def results_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Results that disagree with their lap rows, on lap count or on total
    time, for races that have lap rows."""
    agg = laps.groupBy(*CAR).agg(F.count(F.lit(1)).alias("lap_rows"),
                                 F.sum("milliseconds").cast("bigint").alias("lap_ms_sum"))
    races_with_laps = laps.select("race_id").distinct()
    r = (results.join(races_with_laps, "race_id", "left_semi")
         .join(agg, CAR, "left")
         .withColumn("lap_rows", F.coalesce("lap_rows", F.lit(0)).cast("bigint")))
    bad_laps = F.col("lap_rows") != F.col("laps")
    bad_time = F.col("milliseconds").isNotNull() & ~F.col("milliseconds").cast("bigint").eqNullSafe(F.col("lap_ms_sum"))
    issue = (F.when(bad_laps & bad_time, "laps_and_time").when(bad_laps, "laps")
             .when(bad_time, "time"))
    return (r.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("result_id", "race_id", "driver_id", "laps", "lap_rows", "milliseconds",
                    "lap_ms_sum", "issue"))


# Reference SQL over the raw feed tables (views named like the feeds), for
# checking the jobs above with another engine. The cleaned lap table: per
# race, car and lap, the row of the latest drop.
CLEANED_LAPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                   ORDER BY file_date DESC) AS rn
      FROM lap_times) AS t
WHERE rn = 1
"""

LAP_TIME_STATS_SQL = f"""
WITH laps AS ({CLEANED_LAPS_SQL})
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms,
       CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS median_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY race_id, driver_id
"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH laps AS ({CLEANED_LAPS_SQL})
SELECT race_id, driver_id, lap, milliseconds, time
FROM (SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best FROM laps) AS t
WHERE milliseconds = best
"""

LAPS_LED_SQL = f"""
WITH laps AS ({CLEANED_LAPS_SQL})
SELECT race_id, driver_id, count(*) AS laps_led
FROM laps WHERE position = 1 GROUP BY race_id, driver_id
"""

PIT_STOP_SUMMARY_SQL = """
WITH stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                     ORDER BY file_date DESC) AS rn
        FROM pit_stops WHERE driverId IS NOT NULL) AS t
  WHERE rn = 1)
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms,
       min(milliseconds) AS fastest_stop_ms, max(lap) AS last_stop_lap
FROM stops GROUP BY race_id, driver_id
"""
