"""The SQL catalog: namespaces, external raw tables and table descriptions.

Raw tables point at delivered files or feed tables without copying data;
re-registering a name replaces only its definition, never the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.feeds import FEED_ORDER, feed
from pitwall.sources.readers import FILE_FORMATS, feed_folder

ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    for part in name.split("."):
        if not IDENT.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _drop_date(d: str) -> str:
    if not ISO_DATE.match(d):
        raise ValueError(f"a drop is a yyyy-MM-dd date, got {d!r}")
    return d


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if absent, optionally at a location."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_ident(name)}"
    if location:
        sql += f" LOCATION {_quote(location)}"
    spark.sql(sql)


def register_external(spark: SparkSession, name: str, ddl: str, fmt: str, path: str,
                      options: dict[str, str] | None = None, replace: bool = True,
                      partition_by: str | None = None) -> None:
    """An SQL table over existing files; with ``replace`` an earlier
    definition is dropped first. The files are never touched. With
    ``partition_by`` that column comes from the names of their folders."""
    if fmt not in ("csv", "json", "parquet"):
        raise ValueError(f"unsupported format {fmt!r}")
    name = _ident(name)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"{_quote(k)} {_quote(str(v))}" for k, v in opts.items())
    layout = f" PARTITIONED BY ({_ident(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt} OPTIONS ({rendered}){layout}")
    if partition_by:
        find_partitions(spark, name)


def find_partitions(spark: SparkSession, name: str) -> None:
    """Let a partitioned table know of folders written since it was named."""
    spark.sql(f"ALTER TABLE {_ident(name)} RECOVER PARTITIONS")


def register_delivered(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Name the delivered files of each feed in the landing folder ``root`` as
    the SQL table ``<database>.<feed>``, with ``file_date`` from the names of
    the drop folders, and return the tables. No data is copied."""
    ensure_database(spark, database)
    for name in FEED_ORDER:
        fd = feed(name)
        fmt, options = FILE_FORMATS[fd.file_format]
        register_external(spark, f"{database}.{name}", fd.raw_ddl + ", `file_date` string", fmt,
                          feed_folder(root, name), options, partition_by="file_date")
    return {name: spark.table(f"{database}.{name}") for name in FEED_ORDER}


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str | None = None,
                 partition_by: str | None = None) -> None:
    """An empty Parquet table with declared types, created if absent."""
    sql = f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({ddl}) USING parquet"
    if partition_by:
        sql += f" PARTITIONED BY ({_ident(partition_by)})"
    if location:
        sql += f" LOCATION {_quote(location)}"
    spark.sql(sql)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns and types of a table or view as rows."""
    d = spark.sql(f"DESCRIBE TABLE {_ident(name)}")
    return d.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))


def describe_storage(spark: SparkSession, name: str) -> DataFrame:
    """One row: the format of a table's files and where they lie."""
    about = spark.sql(f"DESCRIBE EXTENDED {_ident(name)}")
    return about.agg(*[F.max(F.when(F.col("col_name") == c, F.col("data_type"))).alias(c.lower())
                       for c in ("Provider", "Location")])


def register_raw_drop(spark: SparkSession, tables_dir: str, drop: str,
                      database: str = "raw", location: str | None = None) -> list[str]:
    """Expose the eight feeds of one drop to SQL as ``<database>.<feed>``:
    an external table over each feed table, and a view of that table's rows
    of ``drop`` under the raw names and declared types."""
    drop = _drop_date(drop)
    ensure_database(spark, database, location)
    names = []
    for name in FEED_ORDER:
        fd = feed(name)
        store = f"{database}.{name}_deliveries"
        register_external(spark, store, fd.raw_ddl + ", `file_date` string", "parquet",
                          f"{tables_dir.rstrip('/')}/{name}.parquet")
        cols = ", ".join(f"`{c}`" for c in fd.raw_columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS "
                  f"SELECT {cols} FROM {store} WHERE file_date = {_quote(drop)}")
        names.append(f"{database}.{name}")
    return names


def raw_row_counts(spark: SparkSession, database: str = "raw") -> DataFrame:
    """Rows of each registered raw table, one row per feed."""
    parts = [spark.sql(f"SELECT {_quote(name)} AS feed, count(*) AS row_count "
                       f"FROM {_ident(database)}.{name}") for name in FEED_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: whole numbers in plain decimal, dates as
    ``yyyy-MM-dd``, text unchanged, NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def view(spark: SparkSession, name: str, query: str, file_date: str) -> DataFrame:
    """Name a query that takes the drop date as the bound parameter
    ``:file_date`` (never pasted into the text) as a temporary view."""
    df = spark.sql(query, args={"file_date": _drop_date(file_date)})
    df.createOrReplaceTempView(_ident(name))
    return df
