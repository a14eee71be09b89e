"""File-stream ingestion over a landing zone written here: restarts, late
drops and replays leave the table a batch load gives."""

import json
import os

from pitwall.plans.lakehouse import Lakehouse
from pitwall.plans.silver import ingest_fact
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import drop_path, with_file_date
from pitwall.streaming.ingest import ingest_stream


def land_results(root, drop, rows):
    path = drop_path(root, "results", drop)
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-{len(os.listdir(path))}.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))


def result(rid, race, drv, pos, pts):
    return {"resultId": rid, "raceId": race, "driverId": drv, "constructorId": 1, "grid": 1,
            "position": pos, "positionText": str(pos), "positionOrder": pos, "points": pts,
            "laps": 50, "statusId": "1"}


def table_rows(spark, root):
    df = Lakehouse(spark, root).table("results")
    return sorted((r.result_id, r.race_id, r.position, r.points, r.file_date) for r in df.collect())


def test_stream_restart_and_late_drop(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    base = f"{scratch_dir}/lake"
    table = f"{base}/silver/results"
    ckpt = f"{scratch_dir}/checkpoint"
    # Made-up results over three drops; result 2 is corrected in the third.
    land_results(landing, "2021-03-21", [result(1, 1, 1, 1, 25.0), result(2, 1, 2, 2, 18.0),
                                         result(3, 1, 2, 5, 10.0)])
    land_results(landing, "2021-03-28", [result(4, 2, 1, 1, 25.0)])
    ingest_stream(spark, landing, "results", table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = table_rows(spark, base)
    assert first == [(1, 1, 1, 25.0, "2021-03-21"), (2, 1, 2, 18.0, "2021-03-21"),
                     (4, 2, 1, 25.0, "2021-03-28")]
    # A restart with nothing new changes nothing.
    ingest_stream(spark, landing, "results", table, ckpt).awaitTermination()
    assert table_rows(spark, base) == first
    # A late correction lands in a new drop folder and is folded in.
    land_results(landing, "2021-04-04", [result(2, 1, 2, 3, 15.0)])
    ingest_stream(spark, landing, "results", table, ckpt).awaitTermination()
    streamed = table_rows(spark, base)
    assert streamed == [(1, 1, 1, 25.0, "2021-03-21"), (2, 1, 3, 15.0, "2021-04-04"),
                        (4, 2, 1, 25.0, "2021-03-28")]
    # The same drops loaded as one batch give the same table.
    batch_root = f"{scratch_dir}/batch"
    raw = spark.read.schema(with_file_date(FEEDS["results"].raw_schema)).json(
        f"{landing}/{FEEDS['results'].file_path}")
    ingest_fact(spark, raw, "results", f"{batch_root}/silver/results")
    assert table_rows(spark, batch_root) == streamed
