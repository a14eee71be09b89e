"""Ingestion, data-quality audits and weekly windows against plain pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from pitwall import jobs
from pitwall.sources.feeds import FEED_ORDER, FEEDS
from tests.helpers import frame_bag, latest, raw, silver_results, spark_bag

NATURAL = {"circuits": ["circuitId"], "races": ["raceId"], "constructors": ["constructorId"],
           "drivers": ["driverId"], "results": ["raceId", "driverId"], "qualifying": ["qualifyId"],
           "pit_stops": ["raceId", "driverId", "stop"], "lap_times": ["raceId", "driverId", "lap"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def hashable(df):
    d = df.copy()
    for c in d.columns:
        if d[c].dtype == object:
            d[c] = d[c].map(lambda v: tuple(sorted(v.items())) if isinstance(v, dict) else v)
    return d


def test_ingest_results_and_pit_stops(spark, folder):
    got = jobs.ingest_results(spark, folder)
    exp = silver_results(folder)
    cols = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]
    assert spark_bag(got, cols) == frame_bag(exp, cols)
    p = raw(folder, "pit_stops").drop_duplicates()
    keyed = p[p.driverId.notna()]
    if keyed.duplicated(["file_date", "raceId", "driverId", "stop"]).any():
        # Two different rows of one drop share a key: the load must fail.
        with pytest.raises(Exception, match="conflicting"):
            jobs.ingest_pit_stops(spark, folder).collect()
        return
    keyed = latest(keyed, ["raceId", "driverId", "stop"])
    exp = pd.concat([keyed, p[p.driverId.isna()]]).rename(columns={"raceId": "race_id", "driverId": "driver_id"})
    cols = ["race_id", "driver_id", "stop", "lap", "duration", "milliseconds", "file_date"]
    assert spark_bag(jobs.ingest_pit_stops(spark, folder), cols) == frame_bag(exp, cols)


def test_ingest_drivers_and_races(spark, folder):
    d = latest(raw(folder, "drivers"), ["driverId"])
    fore = d["name"].map(lambda s: s["forename"])
    sur = d["name"].map(lambda s: s["surname"])
    name = fore.astype(object) + " " + sur.astype(object)
    name[fore.isna() | sur.isna()] = None
    exp = d.assign(name=name).rename(columns={"driverId": "driver_id"})
    cols = ["driver_id", "number", "code", "name", "nationality", "file_date"]
    assert spark_bag(jobs.ingest_drivers(spark, folder), cols) == frame_bag(exp, cols)
    got = jobs.ingest_races(spark, folder).toPandas()
    r = latest(raw(folder, "races"), ["raceId"]).set_index("raceId")
    assert sorted(got.race_id) == sorted(r.index)
    for row in got.itertuples():
        t = r.loc[row.race_id, "time"]
        ok = isinstance(t, str) and len(t) == 8 and t[2] == ":" and t[5] == ":"
        if ok:
            want = pd.Timestamp(f"{r.loc[row.race_id, 'date']} {t}")
            assert pd.Timestamp(row.race_timestamp) == want
        else:
            assert pd.isna(row.race_timestamp)


def test_duplicate_audit(spark, folder):
    rows = []
    for name in FEED_ORDER:
        df = hashable(raw(folder, name))
        for d, g in df.groupby("file_date"):
            distinct = g.drop_duplicates()
            keys = distinct.groupby(NATURAL[name], dropna=False).size()
            rows.append({"table_name": name, "file_date": d, "row_count": len(g),
                         "extra_copies": len(g) - len(distinct), "conflicting_keys": int((keys > 1).sum())})
    cols = ["table_name", "file_date", "row_count", "extra_copies", "conflicting_keys"]
    assert spark_bag(jobs.duplicate_audit(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_orphan_facts(spark, folder):
    t = {n: raw(folder, n) for n in FEED_ORDER}
    refs = [("results", "raceId", "races", "raceId"), ("results", "driverId", "drivers", "driverId"),
            ("results", "constructorId", "constructors", "constructorId"),
            ("qualifying", "raceId", "races", "raceId"), ("qualifying", "driverId", "drivers", "driverId"),
            ("qualifying", "constructorId", "constructors", "constructorId"),
            ("pit_stops", "raceId", "races", "raceId"), ("pit_stops", "driverId", "drivers", "driverId"),
            ("lap_times", "raceId", "races", "raceId"), ("lap_times", "driverId", "drivers", "driverId"),
            ("races", "circuitId", "circuits", "circuitId")]
    rows = []
    for table, col, ref, rcol in refs:
        v = t[table][col].dropna()
        bad = v[~v.isin(set(t[ref][rcol]))]
        rows.append({"table_name": table, "column_name": col, "orphan_rows": len(bad), "orphan_ids": bad.nunique()})
    cols = ["table_name", "column_name", "orphan_rows", "orphan_ids"]
    assert spark_bag(jobs.orphan_facts(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_drop_quality_profile(spark, folder):
    rows = []
    for name in FEED_ORDER:
        df = raw(folder, name)
        for d, g in df.groupby("file_date"):
            for f in FEEDS[name].raw_schema.fields:
                c = g[f.name]
                text = f.dataType.simpleString() == "string"
                ph = int(c.dropna().map(lambda s: s.strip() in ("", "\\N")).sum()) if text else 0
                rows.append({"table_name": name, "file_date": d, "column_name": f.name, "rows": len(g),
                             "nulls": int(c.isna().sum()), "placeholders": ph})
    cols = ["table_name", "file_date", "column_name", "rows", "nulls", "placeholders"]
    assert spark_bag(jobs.drop_quality_profile(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_calendar_changes_and_history(spark, folder):
    r = raw(folder, "races").drop_duplicates(["raceId", "file_date"]).sort_values("file_date")
    g = r.groupby("raceId")
    rows = []
    for rid, x in g:
        if len(x) >= 2:
            rows.append({"race_id": rid, "deliveries": len(x), "first_file_date": x.file_date.iloc[0],
                         "last_file_date": x.file_date.iloc[-1], "first_date": x.date.iloc[0],
                         "first_time": x.time.iloc[0], "last_date": x.date.iloc[-1], "last_time": x.time.iloc[-1]})
    cols = ["race_id", "deliveries", "first_file_date", "last_file_date", "first_date", "first_time",
            "last_date", "last_time"]
    exp = pd.DataFrame(rows, columns=cols)
    assert spark_bag(jobs.race_calendar_changes(spark, folder), cols) == frame_bag(exp, cols)
    d = hashable(raw(folder, "drivers")).drop_duplicates(["driverId", "file_date"]).sort_values("file_date")
    fields = ["driverRef", "number", "code", "name", "dob", "nationality"]
    rows = []
    for did, x in d.groupby("driverId"):
        prev = None
        versions = []
        for rec in x.itertuples():
            val = tuple(None if (isinstance(getattr(rec, f), float) and np.isnan(getattr(rec, f))) else getattr(rec, f)
                        for f in fields)
            if val != prev:
                versions.append((rec.file_date, val))
            prev = val
        for i, (fd, val) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            rows.append({"driver_id": did, "number": val[1], "code": val[2], "valid_from": fd,
                         "valid_to": nxt, "is_current": nxt is None})
    cols = ["driver_id", "number", "code", "valid_from", "valid_to", "is_current"]
    assert spark_bag(jobs.driver_history(spark, folder), cols) == frame_bag(pd.DataFrame(rows), cols)


def test_available_drops(spark, folder):
    seen = {}
    for name in FEED_ORDER:
        for d in raw(folder, name).file_date.unique():
            seen.setdefault(d, set()).add(name)
    lo, hi = min(seen), max(seen)
    rows = []
    day = dt.date.fromisoformat(lo)
    while day <= dt.date.fromisoformat(hi):
        k = day.isoformat()
        rows.append((k, k in seen, tuple(sorted(seen.get(k, ())))))
        day += dt.timedelta(days=7)
    got = sorted((r.window_end, r.has_drop, tuple(r.feeds)) for r in jobs.available_drops(spark, folder).collect())
    assert got == rows


def test_late_corrections(spark, folder):
    r = raw(folder, "results").sort_values("resultId").drop_duplicates(["file_date", "raceId", "driverId"])
    rows = []
    for (rid, race), x in r.sort_values("file_date").groupby(["resultId", "raceId"]):
        if x.file_date.nunique() >= 2:
            f, l = x.iloc[0], x.iloc[-1]
            rows.append({"result_id": rid, "race_id": race, "driver_id": l.driverId,
                         "deliveries": x.file_date.nunique(), "first_file_date": f.file_date,
                         "last_file_date": l.file_date, "first_position": f.position,
                         "last_position": l.position, "first_points": f.points, "last_points": l.points})
    cols = ["result_id", "race_id", "driver_id", "deliveries", "first_file_date", "last_file_date",
            "first_position", "last_position", "first_points", "last_points"]
    exp = pd.DataFrame(rows, columns=cols)
    assert spark_bag(jobs.late_corrections(spark, folder), cols) == frame_bag(exp, cols)


def test_quarantine_reasons(spark, folder):
    res = raw(folder, "results")
    first_race = raw(folder, "races").groupby("raceId").file_date.min()
    first_drv = raw(folder, "drivers").groupby("driverId").file_date.min()
    cons = set(raw(folder, "constructors").constructorId)
    rows = []
    seen = {}
    lowest = res.groupby(["file_date", "raceId", "driverId"]).resultId.transform("min")
    for i, r in enumerate(res.itertuples(index=False)):
        key = tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
        reasons = []
        fr = first_race.get(r.raceId)
        if fr is None or fr > r.file_date:
            reasons.append("unknown_race")
        fdv = first_drv.get(r.driverId)
        if fdv is None or fdv > r.file_date:
            reasons.append("unknown_driver")
        if r.constructorId not in cons:
            reasons.append("unknown_constructor")
        if key in seen:
            reasons.append("repeat")
        seen[key] = True
        if r.resultId > lowest.iloc[i]:
            reasons.append("second_entry")
        for why in reasons:
            rows.append({"result_id": r.resultId, "race_id": r.raceId, "driver_id": r.driverId,
                         "file_date": r.file_date, "reason": why})
    cols = ["result_id", "race_id", "driver_id", "file_date", "reason"]
    exp = pd.DataFrame(rows, columns=cols)
    assert spark_bag(jobs.quarantine_bad_results(spark, folder), cols) == frame_bag(exp, cols)


def test_weekly_windows_and_late_arrivals(spark, folder):
    w = jobs.weekly_race_windows(spark, folder).toPandas()
    assert (w.window_end - w.window_start == pd.Timedelta(hours=168)).all()
    assert ((w.event_time >= w.window_start) & (w.event_time < w.window_end)).all()
    assert (w.window_end.dt.dayofweek == 6).all() and (w.window_end.dt.hour == 22).all()
    weeks = dict(zip(w.race_id, w.batch_label))
    rows = []
    for name in ("results", "qualifying", "pit_stops", "lap_times"):
        df = raw(folder, name)
        df = df[df.raceId.isin(weeks)]
        wk = df.raceId.map(weeks)
        late = df[(wk > "2021-03-21") & (df.file_date > wk)]
        for (race, d), g in late.groupby(["raceId", "file_date"]):
            rw = weeks[race]
            rows.append({"race_id": race, "table_name": name, "file_date": d, "race_week": rw,
                         "delay_weeks": (dt.date.fromisoformat(d) - dt.date.fromisoformat(rw)).days // 7,
                         "rows": len(g)})
    cols = ["race_id", "table_name", "file_date", "race_week", "delay_weeks", "rows"]
    exp = pd.DataFrame(rows, columns=cols)
    assert spark_bag(jobs.late_arrivals(spark, folder), cols) == frame_bag(exp, cols)
