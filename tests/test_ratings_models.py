"""Graph ratings against brute force; models on signals planted in rows
built here."""

import numpy as np
import pandas as pd
import pytest

from pitwall import jobs
from pitwall.operators.graph import beat_rank
from pitwall.plans import models
from tests.helpers import silver_results


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_beat_rank_matches_power_iteration(spark, folder):
    res = silver_results(folder)
    got = jobs.driver_beat_rank(spark, folder).toPandas().set_index("driver_id").score
    ids = sorted(res.driver_id.unique())
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for _, g in res.groupby("race_id"):
        po = g.position_order.to_numpy()
        dv = [ix[d] for d in g.driver_id]
        for a in range(len(po)):
            for b in range(len(po)):
                if po[a] > po[b]:
                    w[dv[a], dv[b]] += 1
    out = w.sum(1)
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        x = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0)
        s2 = 0.15 / n + 0.85 * (w.T @ x + s[out == 0].sum() / n)
        if np.abs(s2 - s).sum() < 1e-15:
            s = s2
            break
        s = s2
    exp = pd.Series(s, index=ids)
    assert abs(got.sum() - 1.0) < 1e-9
    assert (got.reindex(ids) - exp).abs().max() < 1e-9


def test_beat_rank_takes_few_rounds_where_eras_hardly_meet(spark):
    # Twelve cars a race; the drivers of a race are neighbours, so those far apart never meet.
    rng = np.random.default_rng(3)
    rows = [(race, int(driver), place) for race in range(400)
            for place, driver in enumerate(rng.permutation(np.arange(race // 4, race // 4 + 12)))]
    entries = spark.createDataFrame(rows, "race_id long, node long, order int")
    scores = beat_rank(entries, max_rounds=60).toPandas().set_index("node").score.sort_index().to_numpy()
    w = np.zeros((111, 111))
    for race in range(400):
        cars = [driver for r, driver, _ in rows[race * 12:race * 12 + 12]]
        for place, driver in enumerate(cars):
            w[driver, cars[:place]] += 1
    out = w.sum(1)
    links = w / np.where(out > 0, out, 1)[:, None] + (out == 0)[:, None] / 111
    expected = np.linalg.solve(np.eye(111) - 0.85 * links.T, np.full(111, 0.15 / 111))
    assert np.abs(scores - expected).sum() < 1e-10


def test_teammate_components_match_union_find(spark, folder):
    res = silver_results(folder)
    parent = {d: d for d in res.driver_id.unique()}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for _, g in res.groupby(["race_id", "constructor_id"]):
        ds = list(g.driver_id)
        for d in ds[1:]:
            ra, rb = find(ds[0]), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for d in parent:
        comp.setdefault(find(d), []).append(d)
    exp = {d: (min(m), len(m)) for m in comp.values() for d in m}
    got = {r.driver_id: (r.component_id, r.component_size)
           for r in jobs.teammate_components(spark, folder).collect()}
    assert got == exp


def test_finish_classifier_learns_a_planted_signal(spark):
    # Made-up results: a car starting in the top ten finishes, one starting
    # further back retires, with one result in twenty flipped at random.
    rng = np.random.default_rng(3)
    rows, cal, quali = [], [], []
    rid = 0
    for race in range(1, 401):
        cal.append((race, 2000 + race % 20, 1 + race % 7))
        for car in range(12):
            rid += 1
            grid = int(rng.integers(1, 21))
            finished = (grid <= 10) != (rng.random() < 0.05)
            rows.append((rid, race, car + 1, car // 2 + 1, grid, 1 if finished else None))
    results = spark.createDataFrame(rows, "result_id bigint, race_id bigint, driver_id bigint, "
                                    "constructor_id bigint, grid int, position int")
    calendar = spark.createDataFrame(cal, "race_id bigint, race_year int, circuit_id bigint")
    qualifying = spark.createDataFrame([], "race_id bigint, driver_id bigint, position int, "
                                       "q1 string, q2 string, q3 string")
    everything = models.finish_classifier(results, calendar, qualifying).toPandas()
    assert len(everything) == len(rows) and everything.probability.between(0, 1).all()
    out = everything[everything.held_out]
    assert 0 < len(out) < len(rows)
    accuracy = (out.classified == out.predicted).mean()
    base = max(out.classified.mean(), 1 - out.classified.mean())
    assert accuracy > base + 0.2


def test_lap_time_model_learns_and_flags(spark):
    # Made-up laps: each circuit has its own pace, laps get slower through a
    # stint, and a few laps are stoppages five times slower.
    rows, cal, pits = [], [], []
    rng = np.random.default_rng(5)
    for race in range(1, 121):
        circuit = race % 6
        cal.append((race, 2010 + race % 10, circuit))
        base = 70000 + circuit * 6000
        for drv in range(1, 9):
            pits.append((race, drv, "1", 25))
            for lap in range(1, 51):
                stint_lap = lap if lap <= 25 else lap - 25
                ms = base + 60 * stint_lap + drv * 150 + int(rng.normal(0, 200))
                if lap == 30 and drv == 1 and race % 10 == 0:
                    ms *= 5
                rows.append((race, drv, lap, ms))
    laps = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, milliseconds int")
    calendar = spark.createDataFrame(cal, "race_id bigint, race_year int, circuit_id bigint")
    stops = spark.createDataFrame(pits, "race_id bigint, driver_id bigint, stop string, lap int")
    out = models.lap_time_model(laps, calendar, stops).toPandas()
    held = out[out.held_out & ~out.unusual]
    y, yh = np.log(held.milliseconds), np.log(held.expected_ms)
    r2 = 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 > 0.9
    flagged = out[out.unusual]
    assert len(flagged) == 12 and (flagged.lap == 30).all() and (flagged.driver_id == 1).all()


def test_lap_features_are_built_once(spark, capsys):
    # Made-up laps: two cars, one of which stops on laps 3 and 5.
    laps = spark.createDataFrame([(race, car, lap, 70000 + 50 * lap + car) for race in range(20)
                                  for car in (1, 2) for lap in range(1, 9)],
                                 "race_id bigint, driver_id bigint, lap int, milliseconds int")
    calendar = spark.createDataFrame([(race, 2010 + race % 2, 1) for race in range(20)],
                                     "race_id bigint, race_year int, circuit_id bigint")
    stops = spark.createDataFrame([(race, 1, "1", lap) for race in range(20) for lap in (3, 5, 5)],
                                  "race_id bigint, driver_id bigint, stop string, lap int")
    features = models.lap_features(laps, calendar, stops).where("race_id = 0").orderBy("driver_id", "lap").collect()
    assert [(r.stint, r.stint_lap) for r in features] == [
        (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)] + [(1, lap) for lap in range(1, 9)]
    out = models.lap_time_model(laps, calendar, stops)
    out.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert out.count() == 320
