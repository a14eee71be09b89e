"""Plain pandas versions of the cleaned tables and comparison helpers, for
checking the Spark jobs on small tables."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def raw(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def latest(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    return df.sort_values("file_date").drop_duplicates(key, keep="last")


def silver_laps(folder: str) -> pd.DataFrame:
    d = latest(raw(folder, "lap_times"), ["raceId", "driverId", "lap"])
    return d.rename(columns={"raceId": "race_id", "driverId": "driver_id"})


def silver_results(folder: str) -> pd.DataFrame:
    r = raw(folder, "results").sort_values("resultId")
    r = r.drop_duplicates(["file_date", "raceId", "driverId"], keep="first")
    r = latest(r, ["resultId", "raceId"])
    return r.rename(columns={"resultId": "result_id", "raceId": "race_id",
                             "driverId": "driver_id", "constructorId": "constructor_id",
                             "positionOrder": "position_order"})


def silver_pits(folder: str) -> pd.DataFrame:
    p = raw(folder, "pit_stops").drop_duplicates()
    keyed = latest(p[p.driverId.notna()], ["raceId", "driverId", "stop"])
    return keyed.rename(columns={"raceId": "race_id", "driverId": "driver_id"})


def calendar(folder: str) -> pd.DataFrame:
    r = latest(raw(folder, "races"), ["raceId"])
    return r.rename(columns={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id",
                             "date": "race_date"})[["race_id", "race_year", "round", "circuit_id",
                                                    "race_date", "name"]]


def silver_drivers(folder: str) -> pd.DataFrame:
    d = latest(raw(folder, "drivers"), ["driverId"]).copy()
    fore = d["name"].map(lambda s: s["forename"])
    sur = d["name"].map(lambda s: s["surname"])
    full = fore.astype(object) + " " + sur.astype(object)
    full[fore.isna() | sur.isna()] = None
    d["full_name"] = full
    return d.rename(columns={"driverId": "driver_id"})


def norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if v is pd.NaT:
        return None
    return v


def bag(rows, cols) -> Counter:
    """A multiset of rows (dicts or Rows) restricted to ``cols``."""
    out = Counter()
    for r in rows:
        out[tuple(norm(r[c]) for c in cols)] += 1
    return out


def frame_bag(df: pd.DataFrame, cols) -> Counter:
    d = df[list(cols)].astype(object)
    d = d.where(df[list(cols)].notna(), None)
    return bag(d.to_dict("records"), cols)


def spark_bag(df, cols) -> Counter:
    return bag(df.select(*cols).collect(), cols)
