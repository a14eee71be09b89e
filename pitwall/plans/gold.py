"""Presentation (gold) tables: race results and scored finishes; for standings
see :mod:`pitwall.plans.standings`.

Each function here is DataFrame -> DataFrame. A *batch* is one or more drops;
processing a batch gives exactly what processing its drops one after
another would give.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score, truncate_points
from pitwall.operators.asof import Dimension, as_of_join
from pitwall.plans.silver import race_bucket

FILE_DATE = "file_date"

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "file_date", "created_date"]

DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality",
                            "total_points", "win", "rank"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "win", "rank"]

SCORED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id",
                  "position", "points", "calculated_points", "created_date",
                  "updated_date"]
SCORED_UPDATES = ["position", "points", "calculated_points"]

TOP_TEN = 10


def race_result_rows(results: DataFrame, races: Dimension, circuits: Dimension,
                     drivers: Dimension, constructors: Dimension,
                     created: Column | None = None) -> DataFrame:
    """Join a batch of cleaned result rows to the dimension rows valid at
    each row's drop. A missing race, circuit, driver or team drops
    the row."""
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", FILE_DATE)
    r = as_of_join(r, races, "race_id", "race_id",
                   ["race_year", "name", "race_timestamp", "circuit_id"], prefix="r_")
    r = as_of_join(r, circuits, "r_circuit_id", "circuit_id", ["location"], prefix="c_")
    r = as_of_join(r, drivers, "driver_id", "driver_id",
                   ["name", "number", "nationality"], prefix="d_")
    r = as_of_join(r, constructors, "constructor_id", "constructor_id", ["name"],
                   prefix="t_")
    return r.select(
        "race_id", F.col("r_race_year").alias("race_year"),
        F.col("r_name").alias("race_name"), F.col("r_race_timestamp").alias("race_date"),
        F.col("c_location").alias("circuit_location"), F.col("d_name").alias("driver_name"),
        F.col("d_number").alias("driver_number"),
        F.col("d_nationality").alias("driver_nationality"), F.col("t_name").alias("team"),
        "grid", "fastest_lap", "race_time", "points", "position", FILE_DATE,
        (created if created is not None else F.current_timestamp()).alias("created_date"))


def scored_rows(results: DataFrame, races: Dimension, drivers: Dimension,
                constructors: Dimension, cutoff: int = TOP_TEN) -> DataFrame:
    """Top-ten finishes of a batch, scored ``cutoff + 1 - position``.
    Circuits are not joined, so an unknown circuit keeps the row."""
    r = results.where(F.col("position").between(1, cutoff)).select(
        "race_id", "driver_id", "constructor_id", "position", "points", FILE_DATE)
    r = as_of_join(r, races, "race_id", "race_id", ["race_year"], prefix="r_")
    r = as_of_join(r, drivers, "driver_id", "driver_id", ["name"], prefix="d_")
    r = as_of_join(r, constructors, "constructor_id", "constructor_id", ["name"],
                   prefix="t_")
    return r.select(
        F.col("r_race_year").alias("race_year"), F.col("t_name").alias("team_name"),
        "driver_id", F.col("d_name").alias("driver_name"), "race_id", "position",
        truncate_points("points").alias("points"),
        position_score("position", cutoff).alias("calculated_points"),
        FILE_DATE, race_bucket("race_id").alias("race_bucket"))


def dominance(scored: DataFrame, name_col: str, min_races: int,
              years: tuple[int, int] | None = None) -> DataFrame:
    """Count, total and mean score per name over scored finishes, keeping
    names with at least ``min_races`` finishes, best mean first.
    ``total_races`` counts top-ten finishes, not starts."""
    df = scored
    if years is not None:
        df = df.where(F.col("race_year").between(years[0], years[1]))
    return (df.groupBy(name_col)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .where(F.col("total_races") >= min_races)
            .orderBy(F.col("avg_points").desc()))


#: Scored top-ten finishes that came in the drop ``:file_date``, from cleaned tables.
SCORED_DROP_SQL = """
SELECT r.race_year, c.name AS team_name, f.driver_id, d.name AS driver_name, f.race_id, f.position,
       CAST(f.points AS INT) AS points, 11 - f.position AS calculated_points
FROM cleaned_results f
JOIN cleaned_drivers d ON d.driver_id = f.driver_id
JOIN cleaned_constructors c ON c.constructor_id = f.constructor_id
JOIN cleaned_races r ON r.race_id = f.race_id
WHERE f.position BETWEEN 1 AND 10 AND f.file_date = :file_date
"""


def classification(race_results: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's presentation rows, best points first."""
    return (race_results.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
            .orderBy(F.col("points").desc()))


def results_named(raw: Mapping[str, DataFrame], year: int, race_name: str) -> dict[str, DataFrame]:
    """The feeds cut down to the races that any drop gave this season and name: their
    results, and the drivers and teams in these. Races carry few results, so the lists of
    ids are broadcast."""
    ids = raw["races"].where((F.col("year") == year) & (F.col("name") == race_name)).select("raceId").distinct()
    low, high = (ids.agg(f("raceId")).scalar() for f in (F.min, F.max))
    results = raw["results"].where(F.col("raceId").between(low, high)).join(F.broadcast(ids), "raceId", "left_semi")

    def of_results(feed, key):
        return raw[feed].join(F.broadcast(results.select(key).distinct()), key, "left_semi")
    return {"results": results, "races": raw["races"].join(F.broadcast(ids), "raceId", "left_semi"),
            "drivers": of_results("drivers", "driverId"), "constructors": of_results("constructors", "constructorId"),
            "circuits": raw["circuits"]}
