"""A brute-force, drop-by-drop replay of the presentation jobs in pandas.

It follows the job rules literally, one drop at a time, on small tables, so
the set-based Spark jobs (which fold many drops in one pass) can be checked
against it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

FEEDS = ("circuits", "races", "constructors", "drivers", "results")


def load(folder: str) -> dict[str, pd.DataFrame]:
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in FEEDS}


def as_of(df: pd.DataFrame, key: str, drop: str) -> pd.DataFrame:
    d = df[df.file_date <= drop].sort_values("file_date")
    return d.drop_duplicates(key, keep="last")


def driver_name(drivers: pd.DataFrame) -> pd.Series:
    fore = drivers["name"].map(lambda s: s["forename"] if s is not None else None)
    sur = drivers["name"].map(lambda s: s["surname"] if s is not None else None)
    out = fore.astype(object) + " " + sur.astype(object)
    out[fore.isna() | sur.isna()] = None
    return out


def standings(rr: pd.DataFrame, seasons, group: list[str]) -> pd.DataFrame:
    d = rr[rr.race_year.isin(seasons)].copy()
    d["w"] = (d.position == 1).astype(int)
    g = (d.groupby(["race_year", *group], dropna=False)
         .agg(total_points=("points", lambda s: float(np.sum(s.astype(float)))),
              win=("w", "sum")).reset_index())
    g["rank"] = 0
    for y, part in g.groupby("race_year"):
        keys = list(zip(part.total_points, part.win))
        for i in part.index:
            mine = (g.at[i, "total_points"], g.at[i, "win"])
            g.at[i, "rank"] = 1 + sum(1 for k in keys if k > mine)
    return g


def replace_by_key(stored: pd.DataFrame, new: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    """Stored rows sharing a non-NULL key with a new row go; all new rows come in."""
    nk = new.dropna(subset=key)[key].drop_duplicates()
    if len(stored) and len(nk):
        m = stored.merge(nk.assign(_hit=1), on=key, how="left")
        stored = stored[m["_hit"].isna().to_numpy()]
    return pd.concat([stored, new], ignore_index=True)


def replay(folder: str) -> dict[str, pd.DataFrame]:
    t = load(folder)
    drops = sorted(set().union(*[set(df.file_date) for df in t.values()]))
    rr = pd.DataFrame()
    ds = pd.DataFrame()
    cs = pd.DataFrame()
    scored: dict[tuple, dict] = {}
    res = t["results"]
    for d in drops:
        r = res[res.file_date == d].sort_values("resultId")
        r = r.drop_duplicates(["raceId", "driverId"], keep="first")
        races = as_of(t["races"], "raceId", d)
        circuits = as_of(t["circuits"], "circuitId", d)
        drivers = as_of(t["drivers"], "driverId", d).copy()
        drivers["dname"] = driver_name(drivers)
        cons = as_of(t["constructors"], "constructorId", d)
        j = (r.merge(races[["raceId", "year", "name", "circuitId"]].rename(columns={"name": "race_name"}), on="raceId")
             .merge(circuits[["circuitId", "location"]], on="circuitId")
             .merge(drivers[["driverId", "dname", "number", "nationality"]].rename(columns={"number": "driver_number"}), on="driverId")
             .merge(cons[["constructorId", "name"]].rename(columns={"name": "team"}), on="constructorId"))
        new = pd.DataFrame({
            "race_id": j.raceId, "race_year": j.year, "race_name": j.race_name,
            "circuit_location": j.location, "driver_name": j.dname,
            "driver_number": j.driver_number, "driver_nationality": j.nationality,
            "team": j.team, "grid": j.grid, "fastest_lap": j.fastestLap, "race_time": j.time,
            "points": j.points, "position": j.position, "file_date": d})
        if len(new):
            rr = replace_by_key(rr, new, ["race_id", "driver_name"])
            seasons = sorted(set(new.race_year))
            nd = standings(rr, seasons, ["driver_name", "driver_nationality"])
            ds = replace_by_key(ds, nd, ["race_year", "driver_name"])
            nc = standings(rr, seasons, ["team"])
            cs = replace_by_key(cs, nc, ["race_year", "team"])
        top = r[r.position.between(1, 10)]
        k = (top.merge(races[["raceId", "year"]], on="raceId")
             .merge(drivers[["driverId", "dname"]], on="driverId")
             .merge(cons[["constructorId", "name"]], on="constructorId"))
        for row in k.itertuples():
            key = (row.driverId, row.raceId)
            vals = {"position": row.position, "points": int(row.points),
                    "calculated_points": 11 - row.position}
            if key in scored:
                scored[key].update(vals, updated=True)
            else:
                scored[key] = {"race_year": row.year, "team_name": row.name,
                               "driver_name": row.dname, "updated": False, **vals}
    sc = pd.DataFrame([{"driver_id": k[0], "race_id": k[1], **v} for k, v in scored.items()])
    return {"race_results": rr, "driver_standings": ds, "constructor_standings": cs,
            "calculated_race_results": sc}
