"""Learned models over the cleaned tables, with Spark ML.

Features are built with DataFrame operations (joins, partial aggregations,
windows over bounded groups) and models are fitted with Spark ML's
distributed solvers, so training scales with the tables. Categorical ids
that grow with the data (drivers) enter as target encodings learned on the
training rows, not as one-hot columns.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_ms
from pitwall.operators.bounded import broadcast_bounded
from pitwall.session import stored

# Seasons a driver's history can span (bounds the per-driver-season table).
MAX_SEASONS = 100


def _held_out(race_id: str = "race_id", folds: int = 5) -> F.Column:
    """A repeatable split by race: one race in ``folds`` is held out."""
    return F.pmod(F.xxhash64(F.col(race_id)), F.lit(folds)) == 0


def driver_history(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per driver and season, the driver's record in earlier seasons:
    starts and share classified. A driver has one row per season, so the
    window over a driver's seasons stays small."""
    per = (results.join(calendar.select("race_id", "race_year"), "race_id")
           .groupBy("driver_id", "race_year")
           .agg(F.count(F.lit(1)).alias("_starts"),
                F.count_if(F.col("position").isNotNull()).alias("_classified")))
    w = (Window.partitionBy("driver_id").orderBy("race_year")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per.select(
        "driver_id", "race_year",
        F.coalesce(F.sum("_starts").over(w), F.lit(0)).cast("double").alias("prior_starts"),
        (F.sum("_classified").over(w) / F.sum("_starts").over(w)).alias("prior_finish_rate"))


def finish_features(results: DataFrame, calendar: DataFrame, qualifying: DataFrame,
                    drivers_bound: int | None = None) -> DataFrame:
    hist = driver_history(results, calendar)
    if drivers_bound is not None:
        # One row per driver and season: broadcast, so the results of a
        # driver with many starts are never gathered by a shuffle.
        hist = broadcast_bounded(hist, drivers_bound * MAX_SEASONS)
    quali = (qualifying.groupBy("race_id", "driver_id")
             .agg(F.min("position").alias("quali_position"),
                  F.min(F.least(lap_text_ms("q1"), lap_text_ms("q2"), lap_text_ms("q3")))
                  .alias("_best_q")))
    r = (results.join(calendar.select("race_id", "race_year", "circuit_id"), "race_id")
         .join(hist, ["driver_id", "race_year"], "left")
         .join(quali, ["race_id", "driver_id"], "left"))
    return r.select(
        "result_id", "race_id", "driver_id", "race_year",
        F.col("circuit_id").cast("string").alias("circuit"),
        F.col("constructor_id").cast("string").alias("team"),
        F.col("grid").cast("double").alias("grid"),
        (F.col("grid") == 0).cast("double").alias("pit_lane_start"),
        F.col("race_year").cast("double").alias("season"),
        F.coalesce("prior_starts", F.lit(0.0)).alias("prior_starts"),
        F.coalesce("prior_finish_rate", F.lit(0.5)).alias("prior_finish_rate"),
        F.col("prior_finish_rate").isNull().cast("double").alias("rookie"),
        F.coalesce(F.col("quali_position").cast("double"), F.col("grid").cast("double"))
        .alias("quali_position"),
        F.col("position").isNotNull().cast("double").alias("label"))


def finish_classifier(results: DataFrame, calendar: DataFrame, qualifying: DataFrame,
                      drivers_bound: int | None = None) -> DataFrame:
    """Fit a logistic model of "classified at the finish" on four races in
    five and score every result. Returns one row per result: the truth, the
    predicted probability and class, and whether its race was held out of
    training (accuracy is judged on those)."""
    data = (finish_features(results, calendar, qualifying, drivers_bound)
            .withColumn("_test", _held_out()))
    train = data.where(~F.col("_test"))
    stages = [
        StringIndexer(inputCols=["circuit", "team"], outputCols=["_ci", "_ti"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ci", "_ti"], outputCols=["_cv", "_tv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["grid", "pit_lane_start", "season", "prior_starts",
                                   "prior_finish_rate", "rookie", "quali_position", "_cv", "_tv"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select("result_id", "race_id", "driver_id", "race_year",
                         (F.col("label") == 1.0).alias("classified"),
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1.0).alias("predicted"),
                         F.col("_test").alias("held_out"))


def lap_features(laps: DataFrame, calendar: DataFrame, pits: DataFrame) -> DataFrame:
    """Each lap with its circuit, season, stint (1 + stops on earlier laps)
    and laps since the last stop. A car stops a handful of times, so its stop
    laps come to each of its laps as one short list."""
    stops = (pits.where(F.col("driver_id").isNotNull()).groupBy("race_id", "driver_id")
             .agg(F.collect_set("lap").alias("_stops")))
    earlier = F.filter("_stops", lambda stop: stop < F.col("lap"))
    return (laps.select("race_id", "driver_id", "lap", "milliseconds")
            .join(stops, ["race_id", "driver_id"], "left")
            .join(calendar.select("race_id", "race_year", "circuit_id"), "race_id")
            .withColumn("_earlier", F.coalesce(earlier, F.array().cast("array<int>")))
            .select("race_id", "driver_id", "lap", "milliseconds", "race_year", "circuit_id",
                    (F.size("_earlier") + 1).cast("bigint").alias("stint"),
                    (F.col("lap") - F.coalesce(F.array_max("_earlier"), F.lit(0))).alias("stint_lap")))


def lap_time_model(laps: DataFrame, calendar: DataFrame, pits: DataFrame,
                   unusual_ratio: float = 1.5) -> DataFrame:
    """Learn expected lap time and flag unusual laps.

    log(lap time) = circuit-season pace (approximate median, a mergeable
    sketch per circuit and season) + driver pace offset (mean residual of the
    driver on training races) + a linear model of lap number, stint, laps
    into the stint and season. Fitted on four races in five; every lap is
    scored, and a lap is unusual when it is ``unusual_ratio`` times its
    expected time or more.

    The features are stored once, as each step of the fit reads them. Laps with equal
    features enter the linear model as one, with their mean and their number as
    weight, which gives the same least squares."""
    f = (stored(lap_features(laps, calendar, pits), "lap-features").withColumn("_test", _held_out())
         .withColumn("_y", F.log(F.col("milliseconds").cast("double"))))
    train = f.where(~F.col("_test"))
    pace = stored(train.groupBy("circuit_id", "race_year")
                  .agg(F.percentile_approx("_y", 0.5, 1000).alias("_pace")), "lap-pace")
    f = f.join(broadcast_bounded(pace, pace.count()), ["circuit_id", "race_year"], "left")
    overall = train.agg(F.percentile_approx("_y", 0.5, 1000)).first()[0]
    f = f.withColumn("_pace", F.coalesce("_pace", F.lit(overall)))
    usual = ~F.col("_test") & (F.col("_y") - F.col("_pace") < F.log(F.lit(1.3)))
    driver = stored(f.where(usual).groupBy("driver_id")
                    .agg(F.avg(F.col("_y") - F.col("_pace")).alias("_driver")), "lap-drivers")
    f = (f.join(broadcast_bounded(driver, driver.count()), "driver_id", "left")
         .withColumn("_driver", F.coalesce("_driver", F.lit(0.0)))
         .withColumn("_target", F.col("_y") - F.col("_pace") - F.col("_driver"))
         .withColumn("lap_d", F.col("lap").cast("double"))
         .withColumn("stint_d", F.col("stint").cast("double"))
         .withColumn("stint_lap_d", F.col("stint_lap").cast("double"))
         .withColumn("season_d", F.col("race_year").cast("double") - 2000.0))
    inputs = ["lap_d", "stint_d", "stint_lap_d", "season_d"]
    fit_rows = (f.where(usual).groupBy(*inputs)
                .agg(F.avg("_target").alias("_target"), F.count("_target").cast("double").alias("_laps")))
    lr = LinearRegression(featuresCol="features", labelCol="_target", weightCol="_laps", regParam=0.0,
                          solver="normal")
    model = lr.fit(VectorAssembler(inputCols=inputs, outputCol="features").transform(stored(fit_rows, "lap-fit")))
    prediction = reduce(add, [F.col(c) * F.lit(float(k)) for c, k in zip(inputs, model.coefficients)],
                        F.lit(float(model.intercept)))
    expected = F.exp(prediction + F.col("_pace") + F.col("_driver"))
    return f.select(
        "race_id", "driver_id", "lap", "milliseconds", "race_year", "circuit_id", "stint",
        expected.alias("expected_ms"),
        (F.col("milliseconds") / expected).alias("ratio"),
        (F.col("milliseconds") >= F.lit(unusual_ratio) * expected).alias("unusual"),
        F.col("_test").alias("held_out"))
