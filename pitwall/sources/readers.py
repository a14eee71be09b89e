"""Readers for the feeds, in both of the forms they arrive in.

* Feed tables: one columnar table per feed holding every drop, each row
  tagged with the ``file_date`` of the drop that delivered it.
* The landing zone: ``<root>/<feed path>/file_date=<yyyy-MM-dd>/`` holding
  CSV or JSON files, one folder per weekly drop, as the upstream feed
  delivers them.

Every reader takes a declared schema, so no job infers types, and Spark's
PERMISSIVE mode keeps a row whose single field is malformed (that field
becomes NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.feeds import Feed, feed

FILE_DATE = "file_date"

#: Stands for a missing CSV value while it is read. Spark's default, the empty
#: text, would turn texts that are empty ("") into missing ones.
MISSING = "\x01"

#: Spark's reader and its options for each delivery format. Quotes inside a
#: text are doubled. Only files with a header, which are small, may hold line
#: breaks in a text, as such files can't be split.
FILE_FORMATS = {
    "csv": ("csv", {"header": "true", "multiLine": "true", "escape": '"', "nullValue": MISSING}),
    "csv_headerless": ("csv", {"header": "false", "escape": '"', "nullValue": MISSING}),
    "json": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true"}),
}


def with_file_date(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(FILE_DATE, T.StringType())])


def read_feed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All drops of one feed from its table ``<tables_dir>/<name>.parquet``."""
    fd = feed(name)
    return (spark.read.schema(with_file_date(fd.raw_schema))
            .parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, **options) -> DataFrame:
    """CSV with a header (columns bind by position to ``schema``), a
    headerless folder of CSV files, or, without a schema, every column as
    text under its header name."""
    reader = spark.read.option("header", header)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str,
              multiline: bool = False, **options) -> DataFrame:
    """JSON Lines, or multi-line JSON documents, with a declared schema given
    as a ``StructType`` or a DDL string. Fields bind by name; a missing field
    is NULL. ``path`` may be a glob."""
    reader = spark.read.schema(schema).option("multiLine", multiline)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.json(path)


def read_feed_files(spark: SparkSession, fd: Feed, path: str) -> DataFrame:
    """One feed's files at ``path`` in the feed's delivery format."""
    return _reader_for(spark.read, fd, fd.raw_schema).load(path)


def feed_folder(root: str, name: str) -> str:
    """Landing folder of one feed: ``<root>/<feed path>``, holding one
    ``file_date=<yyyy-MM-dd>`` folder per drop."""
    return f"{root.rstrip('/')}/{feed(name).file_path}"


def drop_path(root: str, name: str, file_date: str) -> str:
    """Where one feed of one drop lies in the landing zone."""
    return f"{feed_folder(root, name)}/{FILE_DATE}={file_date}"


def read_drop(spark: SparkSession, root: str, name: str, file_date: str) -> DataFrame:
    """One feed of one dated drop, tagged with its ``file_date``."""
    fd = feed(name)
    return (read_feed_files(spark, fd, drop_path(root, name, file_date))
            .withColumn(FILE_DATE, F.lit(file_date)))


def read_all_drops(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed across every drop folder, each row tagged with the date of
    the folder it was read from (partition discovery on ``file_date``)."""
    fd = feed(name)
    return _reader_for(spark.read, fd, with_file_date(fd.raw_schema)).load(feed_folder(root, name))


def stream_drops(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One feed's landing folder as a file stream; new drop folders are
    picked up as they land, and ``file_date`` comes from the folder."""
    fd = feed(name)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _reader_for(reader, fd, with_file_date(fd.raw_schema)).load(feed_folder(root, name))


def _reader_for(reader, fd: Feed, schema: T.StructType):
    fmt, options = FILE_FORMATS[fd.file_format]
    return reader.schema(schema).format(fmt).options(**options)
