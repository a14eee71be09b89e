"""Season, career and circuit analytics over the cleaned results.

Inputs are the cleaned tables as DataFrames. ``calendar`` is one row per
race from its latest delivery (``silver.race_calendar``), carrying the race
``date`` field as ``race_date``. Aggregations by driver or team use partial
aggregation, so a driver with a large share of all results costs no more
than any other; ordered per-driver steps use ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_ms, modern_points, normalised_text
from pitwall.operators.bounded import broadcast_bounded
from pitwall.operators.sequence import ordered_sequence, trailing_window


def known_races(results: DataFrame, calendar: DataFrame, races_bound: int | None = None,
                cols=("race_year", "round", "race_date", "circuit_id")) -> DataFrame:
    """Results of races present in the calendar, with the race's details."""
    cal = calendar.select("race_id", *cols)
    if races_bound is not None:
        cal = broadcast_bounded(cal, races_bound)
    return results.join(cal, "race_id")


def grid_to_finish_gain(results: DataFrame) -> DataFrame:
    """Places gained from grid slot to finish, for classified grid starters."""
    return (results.where((F.col("grid") > 0) & F.col("position").isNotNull())
            .select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gain")))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session lap texts as milliseconds, each car's best, and its rank in
    the race (a car without a time ranks last)."""
    q = qualifying.select("qualify_id", "race_id", "driver_id",
                          lap_text_ms("q1").alias("q1_ms"), lap_text_ms("q2").alias("q2_ms"),
                          lap_text_ms("q3").alias("q3_ms"))
    q = q.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))
    w = Window.partitionBy("race_id").orderBy(F.col("best_ms").asc_nulls_last())
    return q.withColumn("best_rank", F.rank().over(w))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each car's best qualifying lap against the race's fastest: the gap in
    milliseconds and as a share of the pole time. Cars without a valid time
    are left out. A race is small, so the window per race is bounded."""
    q = qualifying_best_times(qualifying).where(F.col("best_ms").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return (q.withColumn("pole_ms", pole)
            .select("qualify_id", "race_id", "driver_id", "best_ms", "best_rank", "pole_ms",
                    (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
                    ((F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms") * 100.0)
                    .alias("gap_pct")))


def pole_to_win(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per season: races with a pole sitter, races the pole sitter won, rate."""
    r = known_races(results, calendar, cols=("race_year",))
    per_race = (r.groupBy("race_year", "race_id")
                .agg(F.max((F.col("grid") == 1).cast("int")).alias("_pole"),
                     F.max(((F.col("grid") == 1) & (F.col("position") == 1)).cast("int"))
                     .alias("_won")))
    return (per_race.where(F.col("_pole") == 1).groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("races_with_pole"),
                 F.sum("_won").cast("bigint").alias("pole_wins"))
            .withColumn("win_rate", F.col("pole_wins") / F.col("races_with_pole")))


def season_calendar(calendar: DataFrame) -> DataFrame:
    """Per season: races, first and last race date, distinct circuits."""
    return (calendar.groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("races"), F.min("race_date").alias("first_race"),
                 F.max("race_date").alias("last_race"),
                 F.countDistinct("circuit_id").alias("circuits")))


def circuit_summary(circuits: DataFrame, calendar: DataFrame, results: DataFrame,
                    laps: DataFrame) -> DataFrame:
    """Per circuit with races: races held, first and last season, distinct
    winners and the best lap ever. Each part is a per-circuit aggregate
    (partial aggregation first), joined on the circuit id."""
    held = (calendar.join(circuits.select("circuit_id", "name").withColumnRenamed("name", "_cname"),
                          "circuit_id")
            .groupBy("circuit_id", "_cname")
            .agg(F.count(F.lit(1)).alias("races"), F.min("race_year").alias("first_season"),
                 F.max("race_year").alias("last_season")))
    cal = calendar.select("race_id", "circuit_id")
    winners = (results.where(F.col("position") == 1).join(cal, "race_id")
               .groupBy("circuit_id").agg(F.countDistinct("driver_id").alias("winners")))
    best = (laps.join(cal, "race_id").groupBy("circuit_id")
            .agg(F.min("milliseconds").alias("best_lap_ms")))
    return (held.join(winners, "circuit_id", "left").join(best, "circuit_id", "left")
            .select("circuit_id", F.col("_cname").alias("name"), "races", "first_season",
                    "last_season", F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners"),
                    "best_lap_ms"))


def driver_career_summary(results: DataFrame, calendar: DataFrame, drivers: DataFrame,
                          drivers_bound: int | None = None) -> DataFrame:
    """Per driver: starts, wins, podiums, pole starts, points, best finish,
    first and last season; results of unknown races or drivers left out.
    The known-driver check is a broadcast semi-join under the drivers'
    bound, so no driver's results are gathered by a shuffle."""
    ids = drivers.select("driver_id")
    if drivers_bound is not None:
        ids = broadcast_bounded(ids, drivers_bound)
    r = (known_races(results, calendar, cols=("race_year",))
         .join(ids, "driver_id", "left_semi"))
    agg = (r.groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("starts"),
                F.count_if(F.col("position") == 1).alias("wins"),
                F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                F.count_if(F.col("grid") == 1).alias("poles"),
                F.sum("points").cast("double").alias("points"),
                F.min("position").alias("best_finish"),
                F.min("race_year").alias("first_season"),
                F.max("race_year").alias("last_season")))
    return (agg.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .select("driver_id", "driver_name", "starts", "wins", "podiums", "poles", "points",
                    "best_finish", "first_season", "last_season"))


def constructor_season_summary(results: DataFrame, calendar: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    """Per season and team: entries, wins, podiums, points, unclassified
    cars and their share."""
    r = known_races(results, calendar, cols=("race_year",))
    agg = (r.groupBy("race_year", "constructor_id")
           .agg(F.count(F.lit(1)).alias("entries"),
                F.count_if(F.col("position") == 1).alias("wins"),
                F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                F.sum("points").cast("double").alias("points"),
                F.count_if(F.col("position").isNull()).alias("unclassified")))
    names = constructors.select("constructor_id", F.col("name").alias("team_name"))
    return (agg.join(names, "constructor_id", "left")
            .select("race_year", "constructor_id", "team_name", "entries", "wins", "podiums",
                    "points", "unclassified",
                    (F.col("unclassified") / F.col("entries")).alias("unclassified_rate")))


def nationality_points(race_results: DataFrame) -> DataFrame:
    """Per season and normalised driver nationality: distinct drivers, wins
    and points."""
    return (race_results.withColumn("nationality", normalised_text("driver_nationality"))
            .groupBy("race_year", "nationality")
            .agg(F.countDistinct("driver_name").alias("drivers"),
                 F.count_if(F.col("position") == 1).alias("wins"),
                 F.sum("points").cast("double").alias("total_points")))


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Rank-1 rows of both standings, shared titles kept."""
    d = driver_standings.where(F.col("rank") == 1).select(
        F.lit("driver").alias("kind"), "race_year", F.col("driver_name").alias("name"),
        "total_points", "win")
    t = constructor_standings.where(F.col("rank") == 1).select(
        F.lit("team").alias("kind"), "race_year", F.col("team").alias("name"),
        "total_points", "win")
    return d.unionByName(t)


def rescore_history(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every season rescored on the modern points scale, against the points
    actually given, with the rescored rank."""
    r = known_races(results, calendar, cols=("race_year",))
    agg = (r.groupBy("race_year", "driver_id")
           .agg(F.sum(modern_points("position")).cast("bigint").alias("rescored_points"),
                F.sum("points").cast("double").alias("actual_points")))
    w = Window.partitionBy("race_year").orderBy(F.col("rescored_points").desc())
    return agg.withColumn("rescored_rank", F.rank().over(w))


def driver_age_first_win(results: DataFrame, calendar: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win (earliest race date, then race id) and age
    in days on that day."""
    wins = known_races(results.where(F.col("position") == 1), calendar, cols=("race_date",))
    first = (wins.groupBy("driver_id")
             .agg(F.min(F.struct("race_date", "race_id")).alias("_f")))
    return (first.join(drivers.select("driver_id", F.col("name").alias("driver_name"), "dob"),
                       "driver_id")
            .select("driver_id", "driver_name", F.col("_f.race_id").alias("first_win_race_id"),
                    F.col("_f.race_date").alias("first_win_date"),
                    F.datediff(F.col("_f.race_date"), F.col("dob")).alias("age_days")))


def approx_distinct_drivers(results: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season: exact race count and an estimate of distinct drivers
    (HyperLogLog++ sketches, merged across tasks)."""
    r = known_races(results, calendar, cols=("race_year",))
    return (r.groupBy("race_year")
            .agg(F.countDistinct("race_id").alias("races"),
                 F.approx_count_distinct("driver_id", rsd).alias("drivers")))


def cumulative_by_round(results: DataFrame, calendar: DataFrame,
                        races_bound: int | None = None, who: str = "driver_id") -> DataFrame:
    """Per season, round and entrant (``who``: driver or team) seen by then:
    cumulative points and wins over the season's races up to that round."""
    r = known_races(results, calendar, cols=("race_year", "round"))
    per_round = (r.groupBy("race_year", "round", who)
                 .agg(F.sum("points").cast("double").alias("_p"),
                      F.count_if(F.col("position") == 1).alias("_w")))
    first = per_round.groupBy("race_year", who).agg(F.min("round").alias("_first"))
    rounds = calendar.select("race_year", "round").distinct()
    if races_bound is not None:
        rounds = broadcast_bounded(rounds, races_bound)
    grid = (first.join(rounds, "race_year").where(F.col("round") >= F.col("_first"))
            .select("race_year", "round", who))
    g = grid.join(per_round, ["race_year", "round", who], "left")
    w = (Window.partitionBy("race_year", who).orderBy("round")
         .rowsBetween(Window.unboundedPreceding, 0))
    return g.select("race_year", "round", who,
                    F.coalesce(F.sum("_p").over(w), F.lit(0.0)).alias("cumulative_points"),
                    F.coalesce(F.sum("_w").over(w), F.lit(0)).cast("bigint").alias("cumulative_wins"))


def standings_after_each_round(results: DataFrame, calendar: DataFrame,
                               races_bound: int | None = None) -> DataFrame:
    """Driver standings as they stood after every round of every season."""
    c = cumulative_by_round(results, calendar, races_bound)
    w = Window.partitionBy("race_year", "round").orderBy(
        F.col("cumulative_points").desc(), F.col("cumulative_wins").desc())
    return c.withColumn("rank", F.rank().over(w))


def constructor_standings_after_each_round(results: DataFrame, calendar: DataFrame,
                                           races_bound: int | None = None) -> DataFrame:
    """Team standings as they stood after every round of every season:
    cumulative points and wins of all the team's cars, and rank."""
    c = cumulative_by_round(results, calendar, races_bound, who="constructor_id")
    w = Window.partitionBy("race_year", "round").orderBy(
        F.col("cumulative_points").desc(), F.col("cumulative_wins").desc())
    return c.withColumn("rank", F.rank().over(w))


def driver_circuit_record(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each driver's record at each circuit: starts, wins, podiums, best
    and mean classified finish, points. Partial aggregation per (driver,
    circuit), so a driver with many starts costs no more than others."""
    r = known_races(results, calendar, cols=("circuit_id",))
    return (r.groupBy("driver_id", "circuit_id")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count_if(F.col("position") == 1).alias("wins"),
                 F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                 F.min("position").alias("best_finish"),
                 F.avg("position").alias("mean_finish"),
                 F.sum("points").cast("double").alias("points")))


def teammate_head_to_head(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """For teammate pairs per season: shared races and who finished ahead.
    Pairs come from a self-join within (race, team), a group of a few cars."""
    r = known_races(results, calendar, cols=("race_year",)).select(
        "race_year", "race_id", "constructor_id", "driver_id", "position_order")
    per = (r.groupBy("race_year", "race_id", "constructor_id", "driver_id")
           .agg(F.min("position_order").alias("po")))
    a = per.alias("a")
    b = per.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    return (pairs.groupBy(F.col("a.race_year").alias("race_year"),
                          F.col("a.constructor_id").alias("constructor_id"),
                          F.col("a.driver_id").alias("driver_a"),
                          F.col("b.driver_id").alias("driver_b"))
            .agg(F.count(F.lit(1)).alias("races_together"),
                 F.count_if(F.col("a.po") < F.col("b.po")).alias("a_ahead"),
                 F.count_if(F.col("b.po") < F.col("a.po")).alias("b_ahead")))


def driver_results_in_order(results: DataFrame, calendar: DataFrame,
                            drivers_bound: int | None = None) -> DataFrame:
    """Each driver's results numbered in race order (date, race id, result
    id), skew-safe for drivers with a large share of all results."""
    r = known_races(results, calendar, cols=("race_date",))
    return ordered_sequence(r, ["driver_id"], ["race_date", "race_id", "result_id"],
                            group_bound=drivers_bound)


def rolling_form(results: DataFrame, calendar: DataFrame, last: int = 5,
                 drivers_bound: int | None = None) -> DataFrame:
    """For every result, the driver's mean points over it and up to
    ``last - 1`` preceding results."""
    seq = driver_results_in_order(results, calendar, drivers_bound)
    out = trailing_window(seq, ["driver_id"], "seq", last,
                          {"rolling_avg_points": F.avg(F.col("points").cast("double")),
                           "races_in_window": F.count(F.lit(1))})
    return out.select("result_id", "race_id", "driver_id", "race_date", "points",
                      "rolling_avg_points", F.col("races_in_window").cast("int"))


def win_streaks(results: DataFrame, calendar: DataFrame,
                drivers_bound: int | None = None) -> DataFrame:
    """Each winner's longest run of consecutive wins (earliest on ties), as
    gaps-and-islands over skew-safe per-driver positions."""
    seq = driver_results_in_order(results, calendar, drivers_bound)
    wins = seq.where(F.col("position") == 1)
    wins = ordered_sequence(wins, ["driver_id"], ["seq"], out="wseq", group_bound=drivers_bound)
    islands = (wins.withColumn("_island", F.col("seq") - F.col("wseq"))
               .groupBy("driver_id", "_island")
               .agg(F.count(F.lit(1)).alias("_len"), F.min("seq").alias("_start"),
                    F.min_by("race_id", "seq").alias("_first_race"),
                    F.max_by("race_id", "seq").alias("_last_race")))
    best = (islands.groupBy("driver_id")
            .agg(F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_ns"),
                                F.col("_first_race"), F.col("_last_race"))).alias("_b")))
    return best.select("driver_id", F.col("_b._len").cast("int").alias("longest_streak"),
                       F.col("_b._first_race").alias("start_race_id"),
                       F.col("_b._last_race").alias("end_race_id"))


def championship_clinch(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per season: the eventual champion (most points after the last round,
    then wins) and the first round after which no rival could catch them.

    Points still available after round r are, per remaining race, the most
    points any car actually scored in it, so era scales, half points and
    bonus points are all respected. A rival is out of reach when even that
    maximum leaves them strictly behind.
    """
    r = known_races(results, calendar, cols=("race_year", "round"))
    race_max = (r.groupBy("race_year", "round", "race_id")
                .agg(F.max("points").cast("double").alias("_m"))
                .groupBy("race_year", "round").agg(F.sum("_m").alias("_round_max")))
    by_round = Window.partitionBy("race_year").orderBy("round")
    to_come = by_round.rowsBetween(1, Window.unboundedFollowing)
    rounds = (calendar.select("race_year", "round").distinct().join(race_max, ["race_year", "round"], "left")
              .withColumn("_left", F.coalesce(F.sum("_round_max").over(to_come), F.lit(0.0))))
    last_round = rounds.groupBy("race_year").agg(F.max("round").alias("rounds"))
    scored = (r.groupBy("race_year", "round", "driver_id")
              .agg(F.coalesce(F.sum("points").cast("double"), F.lit(0.0)).alias("_p"),
                   F.count_if(F.col("position") == 1).alias("_w")))
    champ = (scored.groupBy("race_year", "driver_id").agg(F.sum("_p").alias("_p"), F.sum("_w").alias("_w"))
             .groupBy("race_year").agg(F.max(F.struct("_p", "_w", (-F.col("driver_id")).alias("_id"))).alias("_c"))
             .join(last_round, "race_year")
             .select("race_year", (-F.col("_c._id")).alias("champion_id"), F.col("_c._p").alias("champion_points"), "rounds"))
    # Totals never fall, so the best one up to a round is that of a driver's last race by then.
    so_far = F.sum("_p").over(Window.partitionBy("race_year", "driver_id").orderBy("round"))
    own = F.col("driver_id") == F.col("champion_id")
    best = (scored.withColumn("_sum", so_far).join(champ.select("race_year", "champion_id"), "race_year")
            .groupBy("race_year", "round").agg(F.max(F.when(own, F.col("_sum"))).alias("_mine"),
                                               F.max(F.when(~own, F.col("_sum"))).alias("_rival")))
    per_round = (rounds.join(best, ["race_year", "round"], "left")
                 .select("race_year", "round", "_left", *[F.max(c).over(by_round).alias(c) for c in ("_mine", "_rival")]))
    safe = per_round.where(F.col("_mine").isNotNull() & (
        F.col("_rival").isNull() | (F.col("_rival") + F.col("_left") < F.col("_mine"))))
    clinch = safe.groupBy("race_year").agg(F.min("round").alias("clinch_round"))
    return (champ.join(clinch, "race_year", "left")
            .select("race_year", "champion_id", "champion_points", "rounds",
                    F.coalesce("clinch_round", "rounds").alias("clinch_round"),
                    (F.col("rounds") - F.coalesce("clinch_round", "rounds")).alias("rounds_to_spare")))


# Reference SQL over the raw feed tables (views named like the feeds). The
# cleaned results: per drop, race and driver the lowest result id; then per
# result the latest drop's version.
CLEANED_RESULTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
  FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                     ORDER BY resultId) AS rn1
        FROM results) AS a
  WHERE rn1 = 1) AS b
WHERE rn2 = 1
"""

GRID_TO_FINISH_GAIN_SQL = f"""
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS gain
FROM ({CLEANED_RESULTS_SQL}) AS r
WHERE grid > 0 AND position IS NOT NULL
"""

SEASON_CALENDAR_SQL = """
SELECT year AS race_year, count(*) AS races, min(date) AS first_race, max(date) AS last_race,
       count(DISTINCT circuitId) AS circuits
FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn
      FROM races) AS r
WHERE rn = 1
GROUP BY year
"""
