"""Readers of the landing zone and of delivered files, on rows written here."""

import datetime as dt
import json
import os

from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import (drop_path, read_all_drops, read_csv, read_drop, read_json,
                                     with_file_date)

D1, D2 = "2021-03-21", "2021-03-28"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_with_header_binds_by_position(spark, scratch_dir):
    # Made-up circuits; the header names differ from the schema on purpose.
    write(f"{scratch_dir}/circuits.csv/file_date={D1}/part-0.csv",
          "id,ref,n,loc,cty,la,ln,al,u\n"
          "1,ring,Ring,Town,Land,1.5,2.5,\\N,http://x\n"
          "2,oval,Oval,City,Land,bad,3.0,10,http://y,extra\n")
    df = read_drop(spark, scratch_dir, "circuits", D1)
    rows = {r.circuitId: r for r in df.collect()}
    assert rows[1].alt is None and rows[1].lat == 1.5 and rows[1].file_date == D1
    assert rows[2].lat is None and rows[2].alt == 10.0 and rows[2].url == "http://y"


def test_headerless_folder_and_all_drops(spark, scratch_dir):
    # Made-up lap rows in two drops.
    write(f"{scratch_dir}/lap_times/file_date={D1}/a.csv", "1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,91000\n")
    write(f"{scratch_dir}/lap_times/file_date={D1}/b.csv", "1,2,1,2,1:32.000,92000\n")
    write(f"{scratch_dir}/lap_times/file_date={D2}/a.csv", "2,1,1,1,1:29.500,89500\n")
    df = read_all_drops(spark, scratch_dir, "lap_times")
    got = sorted((r.raceId, r.driverId, r.lap, r.milliseconds, r.file_date) for r in df.collect())
    assert got == [(1, 1, 1, 90000, D1), (1, 1, 2, 91000, D1), (1, 2, 1, 92000, D1),
                   (2, 1, 1, 89500, D2)]
    assert df.schema["file_date"].dataType.simpleString() == "string"


def test_json_lines_nested_and_multiline(spark, scratch_dir):
    # Made-up drivers and pit stops; "4.5" is a deliberately bad number.
    drivers = [{"driverId": 1, "driverRef": "a", "number": "4.5", "code": "AAA",
                "name": {"forename": "Ann ", "surname": "Alpha"}, "dob": "1990-01-02",
                "nationality": "x", "url": "u"},
               {"driverId": 2, "driverRef": "b", "name": {"forename": "Bo"}, "url": "u"}]
    write(drop_path(scratch_dir, "drivers", D1) + "/part-0.json",
          "\n".join(json.dumps(d) for d in drivers))
    rows = {r.driverId: r for r in read_drop(spark, scratch_dir, "drivers", D1).collect()}
    assert rows[1].number is None and rows[1].dob == dt.date(1990, 1, 2)
    assert rows[1].name.forename == "Ann " and rows[2].name.surname is None
    stops = [{"raceId": 1, "driverId": 3, "stop": "1", "lap": 10, "time": "13:00:00",
              "duration": "22.1", "milliseconds": 22100},
             {"raceId": 1, "driverId": None, "stop": "1", "lap": 12, "time": "13:02:00",
              "duration": "1:02.5", "milliseconds": 62500}]
    write(drop_path(scratch_dir, "pit_stops", D1) + "/part-0.json", json.dumps(stops, indent=2))
    got = sorted((r.lap, r.duration) for r in read_drop(spark, scratch_dir, "pit_stops", D1).collect())
    assert got == [(10, "22.1"), (12, "1:02.5")]


def test_glob_and_ddl_schema(spark, scratch_dir):
    # Made-up qualifying and team rows; notes.json must not match the glob.
    q = {"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 5,
         "position": 1, "q1": "1:20.000", "q2": None, "q3": None}
    write(f"{scratch_dir}/q/qualifying_split_1.json", json.dumps([q], indent=1))
    write(f"{scratch_dir}/q/qualifying_split_2.json", json.dumps([dict(q, qualifyId=2)], indent=1))
    write(f"{scratch_dir}/q/notes.json", json.dumps([dict(q, qualifyId=3)]))
    df = read_json(spark, f"{scratch_dir}/q/qualifying_split_*.json", FEEDS["qualifying"].raw_schema,
                   multiline=True)
    assert sorted(r.qualifyId for r in df.collect()) == [1, 2]
    write(f"{scratch_dir}/c/constructors.json", '{"constructorId": 7, "name": "Red ", "url": "u"}\n')
    df = read_json(spark, f"{scratch_dir}/c/constructors.json", FEEDS["constructors"].raw_ddl)
    r = df.first()
    assert (r.constructorId, r.name, r.nationality) == (7, "Red ", None)
    assert with_file_date(FEEDS["races"].raw_schema).names[-1] == "file_date"


def test_untyped_csv_keeps_text(spark, scratch_dir):
    # A made-up race row.
    write(f"{scratch_dir}/races.csv", "raceId,year,date,time\n7,2021,2021-03-28,\\N\n")
    r = read_csv(spark, f"{scratch_dir}/races.csv").first()
    assert (r.raceId, r.year, r.date, r.time) == ("7", "2021", "2021-03-28", "\\N")


def test_load_from_named_files(spark, scratch_dir):
    """SQL tables over delivered files: a warehouse loaded from them alone."""
    from pitwall.plans.delivery import load_delivered, load_report
    from pitwall.plans.lakehouse import Lakehouse
    # All rows are made up; the circuit's name has a comma, quotes, a line break and blanks.
    files = {
        "circuits": 'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
                    '1,ring," The ""Old"", new\nRing ","",Land,1.5,2.5,,u\n',
        "races": "raceId,year,round,circuitId,name,date,time,url\n1,2021,1,1,Spring,2021-03-14,\\N,u\n",
        "constructors": '{"constructorId": 1, "constructorRef": "red", "name": "Red", "url": "u"}\n',
        "drivers": '{"driverId": 1, "name": {"forename": "Zoë", "surname": "Alpha"}}\n',
        "results": '{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1, "points": 25.0}\n',
        "pit_stops": '[\n {"raceId": 1, "driverId": 1,\n  "stop": "1", "lap": 3}\n]',
        "lap_times": "1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,91000\n",
        "qualifying": '[\n {"qualifyId": 1, "raceId": 1,\n  "driverId": 1, "q1": "1:20.000"}\n]'}
    for name, text in files.items():
        write(f"{drop_path(f'{scratch_dir}/landing', name, D1)}/part-0", text)
    lake = Lakehouse(spark, f"{scratch_dir}/lake")
    load_delivered(lake, f"{scratch_dir}/landing", "from_files")
    circuit = lake.table("circuits").first()
    assert (circuit.name, circuit.location, circuit.altitude) == (' The "Old", new\nRing ', "", None)
    assert [r.calculated_points for r in spark.table("from_files.calculated_race_results").collect()] == [10]
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.total) for r in load_report(lake).collect()}
    assert got["lap_times", "milliseconds"] == (2, 0, 181000.0)
    assert got["circuits", "altitude"] == (1, 1, None) and got["circuits", "file_date"] == (1, 0, 10.0)
    assert got["driver_standings", "driver_name"] == (1, 0, 9.0)


def test_delivered_facts_are_parsed_once(spark, scratch_dir):
    """What the load reads several times are stored rows, not the delivered texts (made up here)."""
    from pitwall.plans.delivery import load_delivered
    from pitwall.plans.lakehouse import Lakehouse
    from pitwall.sources.feeds import FEED_ORDER

    class Seen(Lakehouse):
        def process_backlog(self, raw):
            self.laps = raw["lap_times"].count(), raw["lap_times"].inputFiles()
            os.makedirs(self.path("calculated_race_results"), exist_ok=True)
    for name in FEED_ORDER:
        text = "1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,91000\n" if name == "lap_times" else ""
        write(f"{drop_path(f'{scratch_dir}/landing', name, D1)}/part-0", text)
    lake = Seen(spark, f"{scratch_dir}/lake")
    load_delivered(lake, f"{scratch_dir}/landing", "parsed_once")
    rows, files = lake.laps
    assert rows == 2 and files and all(f.endswith(".parquet") for f in files)
