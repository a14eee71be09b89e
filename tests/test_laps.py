"""Lap and pit-stop analytics against plain pandas on whole small tables."""

import math

import numpy as np
import pandas as pd
import pytest

from pitwall import jobs
from tests.helpers import calendar, frame_bag, silver_laps, silver_pits, silver_results, spark_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def laps(folder):
    return silver_laps(folder)


def test_lap_time_stats(spark, folder, laps):
    g = laps.groupby(["race_id", "driver_id"]).milliseconds
    exp = pd.DataFrame({"laps": g.size(), "best_ms": g.min(), "mean_ms": g.mean(),
                        "median_ms": g.median(), "total_ms": g.sum()}).reset_index()
    cols = ["race_id", "driver_id", "laps", "best_ms", "mean_ms", "median_ms", "total_ms"]
    assert spark_bag(jobs.lap_time_stats(spark, folder), cols) == frame_bag(exp, cols)


def test_fastest_lap_per_race(spark, folder, laps):
    best = laps.groupby("race_id").milliseconds.transform("min")
    exp = laps[laps.milliseconds == best]
    cols = ["race_id", "driver_id", "lap", "milliseconds", "time"]
    assert spark_bag(jobs.fastest_lap_per_race(spark, folder), cols) == frame_bag(exp, cols)


def test_slow_lap_outliers(spark, folder, laps):
    med = laps.groupby(["race_id", "driver_id"]).milliseconds.transform("median")
    exp = laps.assign(median_ms=med, ratio=laps.milliseconds / med)
    exp = exp[exp.milliseconds >= 2 * exp.median_ms]
    cols = ["race_id", "driver_id", "lap", "milliseconds", "median_ms", "ratio"]
    assert spark_bag(jobs.slow_lap_outliers(spark, folder), cols) == frame_bag(exp, cols)


def test_laps_led_and_lead_changes(spark, folder, laps):
    led = laps[laps.position == 1].groupby(["race_id", "driver_id"]).size().rename("laps_led")
    cols = ["race_id", "driver_id", "laps_led"]
    assert spark_bag(jobs.laps_led(spark, folder), cols) == frame_bag(led.reset_index(), cols)
    first = laps[laps.position == 1]
    one = first.groupby(["race_id", "lap"]).filter(lambda g: len(g) == 1).sort_values(["race_id", "lap"])
    rows = []
    for race, g in one.groupby("race_id"):
        seq = list(g.driver_id)
        rows.append({"race_id": race, "laps_with_leader": len(seq),
                     "lead_changes": sum(1 for a, b in zip(seq, seq[1:]) if a != b),
                     "leaders": len(set(seq))})
    cols = ["race_id", "laps_with_leader", "lead_changes", "leaders"]
    assert spark_bag(jobs.lead_changes(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_lap_position_changes(spark, folder, laps):
    rows = []
    for (race, drv), g in laps.sort_values("lap").groupby(["race_id", "driver_id"]):
        d = np.diff(g.position.to_numpy())
        rows.append({"race_id": race, "driver_id": drv, "places_gained": int(-d[d < 0].sum()),
                     "places_lost": int(d[d > 0].sum()),
                     "net_change": int(g.position.iloc[0] - g.position.iloc[-1])})
    cols = ["race_id", "driver_id", "places_gained", "places_lost", "net_change"]
    assert spark_bag(jobs.lap_position_changes(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_gap_to_leader(spark, folder, laps):
    d = laps.sort_values("lap").copy()
    d["cum_ms"] = d.groupby(["race_id", "driver_id"]).milliseconds.cumsum()
    d["gap_ms"] = d.cum_ms - d.groupby(["race_id", "lap"]).cum_ms.transform("min")
    cols = ["race_id", "driver_id", "lap", "cum_ms", "gap_ms"]
    assert spark_bag(jobs.gap_to_leader(spark, folder), cols) == frame_bag(d, cols)


def test_pit_stop_summary_and_stints(spark, folder, laps):
    pits = silver_pits(folder)
    g = pits.groupby(["race_id", "driver_id"])
    exp = pd.DataFrame({"stops": g.size(), "total_pit_ms": g.milliseconds.sum(),
                        "fastest_stop_ms": g.milliseconds.min(), "last_stop_lap": g.lap.max()}).reset_index()
    cols = ["race_id", "driver_id", "stops", "total_pit_ms", "fastest_stop_ms", "last_stop_lap"]
    assert spark_bag(jobs.pit_stop_summary(spark, folder), cols) == frame_bag(exp, cols)
    rows = []
    stops = pits.groupby(["race_id", "driver_id"]).lap.apply(lambda s: sorted(set(s))).to_dict()
    for (race, drv), g in laps.groupby(["race_id", "driver_id"]):
        last = g.lap.max()
        ends = [p for p in stops.get((race, drv), []) if p < last] + [last]
        start = 1
        for k, end in enumerate(ends, 1):
            inside = g[(g.lap >= start) & (g.lap <= end)]
            rows.append({"race_id": race, "driver_id": drv, "stint": k, "start_lap": start,
                         "end_lap": end, "laps": len(inside),
                         "mean_lap_ms": inside.milliseconds.mean() if len(inside) else None})
            start = end + 1
    cols = ["race_id", "driver_id", "stint", "start_lap", "end_lap", "laps", "mean_lap_ms"]
    assert spark_bag(jobs.pit_stints(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_pit_lane_time_loss(spark, folder, laps):
    pits = silver_pits(folder)
    med = laps.assign(median_ms=laps.groupby(["race_id", "driver_id"]).milliseconds.transform("median"))
    j = pits.merge(med[["race_id", "driver_id", "lap", "milliseconds", "median_ms"]]
                   .rename(columns={"milliseconds": "in_lap_ms"}), on=["race_id", "driver_id", "lap"])
    j = j.assign(stop_ms=j.milliseconds, time_loss_ms=j.in_lap_ms - j.median_ms)
    cols = ["race_id", "driver_id", "stop", "lap", "stop_ms", "in_lap_ms", "median_ms", "time_loss_ms"]
    assert spark_bag(jobs.pit_lane_time_loss(spark, folder), cols) == frame_bag(j, cols)


def test_circuit_records_and_quantiles(spark, folder, laps):
    cal = calendar(folder)
    lr = laps.merge(cal[["race_id", "circuit_id", "race_year"]], on="race_id")
    best = lr.groupby("circuit_id").milliseconds.transform("min")
    exp = lr[lr.milliseconds == best]
    cols = ["circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"]
    assert spark_bag(jobs.circuit_lap_records(spark, folder), cols) == frame_bag(exp, cols)
    got = jobs.approx_lap_quantiles(spark, folder).toPandas().set_index("circuit_id")
    for cid, g in lr.groupby("circuit_id"):
        v = np.sort(g.milliseconds.to_numpy())
        n = len(v)
        assert got.loc[cid, "laps"] == n
        for q, c in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            x = got.loc[cid, c]
            lo = np.searchsorted(v, x, "left") + 1
            hi = np.searchsorted(v, x, "right")
            target = math.ceil(q * n)
            assert lo <= hi, "value not present at the circuit"
            assert max(lo - target, target - hi, 0) <= 0.01 * n


def test_sampled_laps_is_repeatable_and_bounded(spark, folder, laps):
    a = jobs.sampled_laps(spark, folder, 0.01, 7).toPandas()
    b = jobs.sampled_laps(spark, folder, 0.01, 7).toPandas()
    key = ["race_id", "driver_id", "lap"]
    assert sorted(map(tuple, a[key].values)) == sorted(map(tuple, b[key].values))
    assert not a.duplicated(key).any()
    n = len(laps)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 10
    m = a.merge(laps, on=key, suffixes=("", "_s"))
    assert len(m) == len(a) and (m.milliseconds == m.milliseconds_s).all()


def test_top_fastest_pit_stops(spark, folder):
    pits = silver_pits(folder).merge(calendar(folder)[["race_id", "race_year"]], on="race_id")
    pits["rank"] = pits.groupby("race_year").milliseconds.rank(method="min").astype(int)
    exp = pits[pits["rank"] <= 10]
    cols = ["race_year", "race_id", "driver_id", "stop", "milliseconds", "rank"]
    assert spark_bag(jobs.top_fastest_pit_stops(spark, folder), cols) == frame_bag(exp, cols)


def test_results_lap_reconciliation(spark, folder, laps):
    res = silver_results(folder)
    agg = laps.groupby(["race_id", "driver_id"]).milliseconds.agg(["size", "sum"]).reset_index()
    r = res[res.race_id.isin(set(laps.race_id))].merge(agg, on=["race_id", "driver_id"], how="left")
    r["lap_rows"] = r["size"].fillna(0).astype(int)
    r["lap_ms_sum"] = r["sum"]
    bad_laps = r.lap_rows != r.laps
    bad_time = r.milliseconds.notna() & ~(r.milliseconds == r.lap_ms_sum)
    r["issue"] = np.where(bad_laps & bad_time, "laps_and_time",
                          np.where(bad_laps, "laps", np.where(bad_time, "time", None)))
    exp = r[r.issue.notna()]
    cols = ["result_id", "race_id", "driver_id", "laps", "lap_rows", "milliseconds", "lap_ms_sum", "issue"]
    assert spark_bag(jobs.results_lap_reconciliation(spark, folder), cols) == frame_bag(exp, cols)
