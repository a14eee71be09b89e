"""Overtaking and undercuts equal a comparison of every pair of cars in plain Python."""

from collections import Counter, defaultdict

import pytest

from pitwall import jobs
from tests.helpers import silver_laps, silver_pits


@pytest.fixture(scope="module")
def race_laps(data_root):
    """Folder, positions by race and lap, and laps with a stop by race and driver."""
    folder = f"{data_root}/sf0.001"
    places, stops = defaultdict(dict), defaultdict(set)
    for r in silver_laps(folder).itertuples():
        places[r.race_id, r.lap][r.driver_id] = r.position
    for r in silver_pits(folder).itertuples():
        stops[r.race_id, int(r.driver_id)].add(r.lap)
    return folder, places, stops


def test_overtakes(spark, race_laps):
    folder, places, stops = race_laps
    times, races = Counter(), defaultdict(set)
    for (race, lap), now in places.items():
        then = places.get((race, lap - 1), {})
        free = [d for d in now if d in then and not stops[race, d] & {lap - 1, lap}]
        for a in free:
            for b in free:
                if then[b] < then[a] and now[a] < now[b]:
                    times[a, b] += 1
                    races[a, b].add(race)
    got = {(r.driver_id, r.overtaken_id): (r.overtakes, r.races)
           for r in jobs.overtakes_between_drivers(spark, folder).collect()}
    assert got and got == {pair: (n, len(races[pair])) for pair, n in times.items()}


def test_undercuts(spark, race_laps):
    folder, places, stops = race_laps
    want = set()
    for (race, a), own in list(stops.items()):
        for k in own:
            then = places.get((race, k - 1), {})
            for b in [d for d in then if a in then and then[d] == then[a] - 1]:
                later = [x for x in stops[race, b] if x > k]
                if k in stops[race, b] or not later:
                    continue
                m = min(later)
                end = places.get((race, m + 1), {})
                if not own & set(range(k + 1, m + 2)) and a in end and b in end:
                    want.add((race, a, k, b, m, end[a] < end[b]))
    got = [tuple(r) for r in jobs.pit_undercuts(spark, folder).collect()]
    assert got and len(got) == len(want) and set(got) == want
