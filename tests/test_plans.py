"""Plan shape: no Python UDFs or Cartesian products; filters and column
pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from pitwall import jobs
from pitwall.plans import silver

ANALYTICS = ["lap_time_stats", "fastest_lap_per_race", "gap_to_leader", "pit_stints",
             "circuit_lap_records", "approx_lap_quantiles", "top_fastest_pit_stops",
             "results_lap_reconciliation", "driver_career_summary", "standings_after_each_round",
             "teammate_head_to_head", "rescore_history", "orphan_facts", "duplicate_audit",
             "drop_quality_profile", "late_arrivals", "weekly_race_windows", "available_drops",
             "qualifying_best_times", "pole_to_win", "circuit_summary", "championship_clinch"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.silver(spark, f"{data_root}/sf0.001", "lap_times", last_drop="2021-03-21")
    plan = plan_of(df.select("race_id", "milliseconds"))
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date,2021-03-21)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "position" not in scan and "time:" not in scan


def test_lap_analytics_shuffle_once_by_race(spark, data_root):
    plan = plan_of(jobs.lap_time_stats(spark, f"{data_root}/sf0.001"))
    tree = plan.split("\n\n")[0]
    # One shuffle by race per scanned branch, none between the reduction
    # and the per-car aggregation.
    assert tree.count("Exchange") == tree.count("Scan parquet"), plan


def test_season_top_k_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(jobs.top_fastest_pit_stops(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_circuit_records_broadcast_the_per_circuit_minimum(spark, data_root):
    plan = plan_of(jobs.circuit_lap_records(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tasks_by_race_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(silver, "ROWS_PER_TASK", 10)
    laps = spark.range(1000).selectExpr("id as raceId", "1L as driverId", "1 as lap", "1 as position", "'1:30.000' as time",
                                        "90000 as milliseconds", "'2021-03-21' as file_date")
    assert ", 101), REPARTITION_BY_NUM" in plan_of(silver.silver_view("lap_times", laps))


def test_tasks_by_race_stay_few_while_their_rows_fit(spark, data_root, monkeypatch):
    monkeypatch.setattr(silver, "ROWS_PER_TASK", 10)
    tree = plan_of(jobs.gap_to_leader(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(raceId#" in tree and f", {silver.UNSORTED_TASKS})" in tree


def test_stints_gather_the_laps_once(spark, data_root):
    tree = plan_of(jobs.pit_stints(spark, f"{data_root}/sf0.001"))
    # One branch for rows with a whole key and one for the others.
    assert sum("Location" in line and "lap_times.parquet" in line for line in tree.splitlines()) == 2
