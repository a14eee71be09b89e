"""Declarations of the eight racing feeds.

Each feed says how it is delivered (raw schema, file format and path inside
a drop folder), how its raw names map to the cleaned names, what its keys
are and how the cleaned table is laid out. Jobs read everything from here,
so one feed is added or changed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Race-keyed tables are laid out in folders of `width` consecutive race ids
# (race_bucket = floor(race_id / width)). A race is bounded in size, so the
# width sets the folder size: about 1,200 lap rows per race against about a
# dozen result, qualifying or pit-stop rows. The widths below give folders
# of a few million rows at any scale, few enough folders for a weekly
# upsert to rewrite only the newest ones.
RACE_BUCKET = "race_bucket"
LAP_BUCKET_WIDTH = 2048
RACE_BUCKET_WIDTH = 65536

DRIVER_NAME = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])


@dataclass(frozen=True)
class Feed:
    name: str
    # Raw fields as delivered, in delivery order (without file_date).
    raw_schema: T.StructType
    # raw name -> cleaned name; raw fields not listed keep their name.
    renames: dict[str, str]
    # raw fields left out of the cleaned table.
    dropped: tuple[str, ...]
    # Keys of the cleaned table (cleaned names) used by the upsert.
    keys: tuple[str, ...]
    # Natural key in raw names, for audits of repeated deliveries.
    natural_key: tuple[str, ...]
    # "dimension": a snapshot table; "fact": accumulated by upsert.
    kind: str
    # Layout column of the cleaned table (cleaned name), or None.
    partition: str | None = None
    # Delivery format inside a drop folder: csv, csv_headerless, json,
    # json_multiline.
    file_format: str = "json"
    # Path of the feed inside a drop folder.
    file_path: str = ""
    # Race ids per layout folder, for race-keyed tables.
    bucket_width: int = RACE_BUCKET_WIDTH

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    def cleaned_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)

    @property
    def cleaned_columns(self) -> list[str]:
        return [self.cleaned_name(c) for c in self.raw_columns
                if c not in self.dropped]

    @property
    def raw_ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         for f in self.raw_schema.fields)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()

CIRCUITS = Feed(
    name="circuits",
    raw_schema=_schema(("circuitId", L), ("circuitRef", S), ("name", S),
                       ("location", S), ("country", S), ("lat", D),
                       ("lng", D), ("alt", D), ("url", S)),
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref",
             "lat": "latitude", "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    keys=("circuit_id",),
    natural_key=("circuitId",),
    kind="dimension",
    file_format="csv",
    file_path="circuits.csv",
)

RACES = Feed(
    name="races",
    raw_schema=_schema(("raceId", L), ("year", I), ("round", I),
                       ("circuitId", L), ("name", S), ("date", T.DateType()),
                       ("time", S), ("url", S)),
    renames={"raceId": "race_id", "year": "race_year",
             "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    keys=("race_id",),
    natural_key=("raceId",),
    kind="dimension",
    partition="race_year",
    file_format="csv",
    file_path="races.csv",
)

CONSTRUCTORS = Feed(
    name="constructors",
    raw_schema=_schema(("constructorId", L), ("constructorRef", S),
                       ("name", S), ("nationality", S), ("url", S)),
    renames={"constructorId": "constructor_id",
             "constructorRef": "constructor_ref"},
    dropped=("url",),
    keys=("constructor_id",),
    natural_key=("constructorId",),
    kind="dimension",
    file_format="json",
    file_path="constructors.json",
)

DRIVERS = Feed(
    name="drivers",
    raw_schema=_schema(("driverId", L), ("driverRef", S), ("number", I),
                       ("code", S), ("name", DRIVER_NAME),
                       ("dob", T.DateType()), ("nationality", S),
                       ("url", S)),
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    keys=("driver_id",),
    natural_key=("driverId",),
    kind="dimension",
    file_format="json",
    file_path="drivers.json",
)

RESULTS = Feed(
    name="results",
    raw_schema=_schema(("resultId", L), ("raceId", L), ("driverId", L),
                       ("constructorId", L), ("number", I), ("grid", I),
                       ("position", I), ("positionText", S),
                       ("positionOrder", I), ("points", T.FloatType()),
                       ("laps", I), ("time", S), ("milliseconds", I),
                       ("fastestLap", I), ("rank", I), ("fastestLapTime", S),
                       ("fastestLapSpeed", T.FloatType()), ("statusId", S)),
    renames={"resultId": "result_id", "raceId": "race_id",
             "driverId": "driver_id", "constructorId": "constructor_id",
             "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time",
             "fastestLapSpeed": "fastest_lap_speed"},
    dropped=("statusId",),
    keys=("result_id", "race_id"),
    natural_key=("raceId", "driverId"),
    kind="fact",
    partition=RACE_BUCKET,
    file_format="json",
    file_path="results.json",
)

PIT_STOPS = Feed(
    name="pit_stops",
    raw_schema=_schema(("raceId", L), ("driverId", L), ("stop", S),
                       ("lap", I), ("time", S), ("duration", S),
                       ("milliseconds", I)),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    dropped=(),
    keys=("race_id", "driver_id", "stop"),
    natural_key=("raceId", "driverId", "stop"),
    kind="fact",
    partition=RACE_BUCKET,
    file_format="json_multiline",
    file_path="pit_stops.json",
)

LAP_TIMES = Feed(
    name="lap_times",
    raw_schema=_schema(("raceId", L), ("driverId", L), ("lap", I),
                       ("position", I), ("time", S), ("milliseconds", I)),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    dropped=(),
    keys=("race_id", "driver_id", "lap"),
    natural_key=("raceId", "driverId", "lap"),
    kind="fact",
    partition=RACE_BUCKET,
    file_format="csv_headerless",
    file_path="lap_times",
    bucket_width=LAP_BUCKET_WIDTH,
)

QUALIFYING = Feed(
    name="qualifying",
    raw_schema=_schema(("qualifyId", L), ("raceId", L), ("driverId", L),
                       ("constructorId", L), ("number", I), ("position", I),
                       ("q1", S), ("q2", S), ("q3", S)),
    renames={"qualifyId": "qualify_id", "raceId": "race_id",
             "driverId": "driver_id", "constructorId": "constructor_id"},
    dropped=(),
    keys=("race_id", "qualify_id"),
    natural_key=("qualifyId",),
    kind="fact",
    partition=RACE_BUCKET,
    file_format="json_multiline",
    file_path="qualifying",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES,
    QUALIFYING)}

FEED_ORDER = ("circuits", "races", "constructors", "drivers", "results",
              "pit_stops", "lap_times", "qualifying")

LINEAGE = ("data_source", "file_date", "ingestion_date")


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise KeyError(f"unknown feed {name!r}; known: {sorted(FEEDS)}")
