"""Presentation tables folded in one pass equal a drop-by-drop replay."""

import math
from collections import Counter

import pytest

from pitwall import jobs
from tests.simulate import replay


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, replay(folder)


def test_race_results(spark, case):
    folder, want = case
    got = jobs.race_results(spark, folder).collect()
    cols = ["race_id", "race_year", "race_name", "circuit_location", "driver_name",
            "driver_number", "driver_nationality", "team", "grid", "race_time",
            "points", "position", "file_date"]
    exp = want["race_results"][cols].astype(object).where(want["race_results"][cols].notna(), None)
    assert bag(got, cols) == bag(exp.to_dict("records"), cols)


def test_driver_standings(spark, case):
    folder, want = case
    got = jobs.driver_standings(spark, folder).collect()
    cols = ["race_year", "driver_name", "driver_nationality", "total_points", "win", "rank"]
    exp = want["driver_standings"][cols].astype(object)
    exp = exp.where(want["driver_standings"][cols].notna(), None)
    assert bag(got, cols) == bag(exp.to_dict("records"), cols)


def test_constructor_standings(spark, case):
    folder, want = case
    got = jobs.constructor_standings(spark, folder).collect()
    cols = ["race_year", "team", "total_points", "win", "rank"]
    exp = want["constructor_standings"][cols].astype(object)
    assert bag(got, cols) == bag(exp.to_dict("records"), cols)


def test_calculated_race_results(spark, case):
    folder, want = case
    got = [dict(r.asDict(), updated=r["updated_date"] is not None)
           for r in jobs.calculated_race_results(spark, folder).collect()]
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
            "points", "calculated_points", "updated"]
    exp = want["calculated_race_results"][cols].astype(object)
    exp = exp.where(want["calculated_race_results"][cols].notna(), None)
    assert bag(got, cols) == bag(exp.to_dict("records"), cols)
