"""Loading a warehouse from delivered files, and a report of what it holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.plans.lakehouse import ALL_TABLES, FILE_DATE, Lakehouse
from pitwall.session import discarding, stored
from pitwall.sources.catalog import ensure_table, find_partitions, register_delivered
from pitwall.sources.feeds import FEED_ORDER, RACE_BUCKET, feed

#: Columns that tell of a load, not of the data.
AUDIT = ("data_source", "ingestion_date", "created_date", "updated_date")

SCORED_DDL = ("race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
              "position int, points int, calculated_points int, created_date timestamp, "
              "updated_date timestamp, first_drop string, last_drop string, batch string, "
              "race_bucket bigint")


def load_delivered(lake: Lakehouse, landing: str, database: str) -> None:
    """Take every drop in the folder ``landing`` that ``lake`` has not
    completed to its twelve tables. The files are named ``<database>.<feed>``
    and read in place; the scored table is ``<database>.calculated_race_results``."""
    spark = lake.spark
    raw = register_delivered(spark, landing, database)
    scored = f"{database}.calculated_race_results"
    ensure_table(spark, scored, SCORED_DDL, lake.path("calculated_race_results"), RACE_BUCKET)
    done = lake.completed_drops()
    with discarding(spark):
        # Facts are read several times, so their texts are parsed once and stored.
        facts = {n: stored(raw[n].where(~F.col(FILE_DATE).isin(done)), f"delivered-{n}")
                 for n in FEED_ORDER if feed(n).kind == "fact"}
        lake.process_backlog({**raw, **facts})
    find_partitions(spark, scored)


def column_totals(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, and the sum of its numbers
    or of its texts' lengths; NULL for other types and without values."""
    def total(f: T.StructField):
        if isinstance(f.dataType, T.NumericType):
            return F.sum(F.col(f.name).cast("double"))
        if isinstance(f.dataType, T.StringType):
            return F.sum(F.length(f.name)).cast("double")
        return F.lit(None).cast("double")
    rows = F.count(F.lit(1))
    columns = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        rows.alias("rows"), (rows - F.count(f.name)).alias("nulls"), total(f).alias("total"))
               for f in df.schema.fields if f.name not in AUDIT]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def load_report(lake: Lakehouse) -> DataFrame:
    """Totals of every column of the twelve stored tables."""
    return reduce(DataFrame.unionByName, [column_totals(lake.table(t), t) for t in ALL_TABLES])
