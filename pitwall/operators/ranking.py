"""Ranks within groups that may be huge, at any moment of their past.

``rank() over (partition by season ...)`` sends a whole season to one task, and a
rank at each of several moments would repeat every row for each. Here rows are
merged by value and range-partitioned, so that a group is spread over slices of
falling values. Each task counts, for the moments asked for, what lies above each
value in its own slice; a small table of slices and moments adds what lies in the
slices above. Equal values are one row, so a tie never crosses a slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.bounded import broadcast_bounded
from pitwall.session import stored


def _count_above(keys: int):
    """For each row of a slice that asks, the entries of its group that lie above
    its value at its moment. Columns: group, ``keys - 1`` values, moment, change of
    the number of entries, whether a rank is asked for, slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pa.Table.from_batches(rows).combine_chunks()
        group = rows.column(0).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        values = [-rows.column(i).to_numpy().astype(np.float64) if pa.types.is_floating(rows.schema.types[i])
                  else ~rows.column(i).to_numpy() for i in range(1, keys)]
        order = np.lexsort([*values[::-1], group])
        rows, group = rows.take(pa.array(order)), group[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new_value = new_group | np.any([np.append(True, np.diff(v[order]) != 0) for v in values], axis=0)
        place = np.cumsum(new_value) - 1
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        moment, change = rows.column(keys).to_numpy(), rows.column(keys + 1).to_numpy()
        asked = rows.column(keys + 2).to_numpy(zero_copy_only=False)
        above, live = np.zeros(len(rows), np.int64), np.zeros(place[-1] + 1, np.int64)
        by_moment = np.argsort(moment, kind="stable")
        for now in np.split(by_moment, np.flatnonzero(np.diff(moment[by_moment])) + 1):
            np.add.at(live, place[now], change[now])
            now = now[asked[now]]
            if len(now):
                before = np.append(0, np.cumsum(live))
                above[now] = before[place[now]] - before[first[now]]
        yield from rows.append_column("_above", pa.array(above)).to_batches()
    return run


def turns(since: str, until: str, sign: str) -> Column:
    """Two rows for each span: 1 in column ``sign`` where it begins (``_at``), -1 where it ends."""
    return F.inline(F.array(*[F.struct(F.col(c).cast("long").alias("_at"), F.lit(n).alias(sign))
                              for c, n in ((since, 1), (until, -1))]))


def _with_higher_slices(asked: DataFrame, counted: DataFrame, group: str) -> DataFrame:
    """``asked`` with ``_higher``: the entries in the slices above at that moment. The table
    behind it has a row for each slice and moment, whatever the number of entries."""
    parts = counted.groupBy(group, "_slice", "_at").agg(F.sum("_change").alias("_change"))
    places = parts.select(group, "_slice").distinct().withColumnRenamed(group, "_group")
    grid = (places.join(parts.select(group, "_at").distinct(), F.col("_group").eqNullSafe(F.col(group))).drop("_group")
            .withColumn("_change", F.lit(0).cast("long")).unionByName(parts)
            .groupBy(group, "_slice", "_at").agg(F.sum("_change").alias("_change")))
    live = F.sum("_change").over(Window.partitionBy(group, "_slice").orderBy("_at"))
    higher = F.sum("_live").over(Window.partitionBy(group, "_at").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    grid = grid.withColumn("_live", live).select(F.col(group).alias("_g"), F.col("_slice").alias("_s"),
                                                 F.col("_at").alias("_m"), F.coalesce(higher, F.lit(0)).alias("_higher"))
    return asked.join(grid, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s"))
                      & (F.col("_at") == F.col("_m"))).drop("_g", "_s", "_m")


def rank_at(rows: DataFrame, spans: DataFrame, group: str, by: Sequence[str], moment: str,
            since: str, until: str, out: str = "rank") -> DataFrame:
    """Add ``out``: the rank of each row's values within its group at its moment.

    ``spans`` holds the entries that are ranked: group, values, and the moments from
    which and until which (exclusive; null: still) an entry has these values. An entry's
    rank is one more than the entries with higher values, compared in the order of
    ``by``; equal ones share a rank and leave a gap. Values are whole numbers without
    nulls, moments too.
    """
    keys = [group, *by]
    points = (spans.select(*keys, turns(since, until, "_change"), F.lit(False).alias("_asked")).where(F.col("_at").isNotNull())
              .unionByName(rows.select(*keys, F.col(moment).cast("long").alias("_at"), F.lit(0).alias("_change"),
                                       F.lit(True).alias("_asked")))
              .groupBy(*keys, "_at").agg(F.sum("_change").alias("_change"), F.max("_asked").alias("_asked")))
    sliced = (points.repartitionByRange(group, *[F.desc(b) for b in by])
              .withColumn("_slice", F.spark_partition_id()))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in sliced.schema.fields)}, _above long"
    counted = stored(sliced.mapInArrow(_count_above(len(keys)), schema), "ranks")
    asked = counted.where("_asked")
    count, slices = counted.agg(F.count_if("_asked"), F.count_distinct("_slice")).first()
    if slices > 1:
        asked = _with_higher_slices(asked, counted, group)
    else:
        asked = asked.withColumn("_higher", F.lit(0))
    names = {k: f"_r{i}" for i, k in enumerate(keys)}
    ranks = asked.select(*[F.col(k).alias(n) for k, n in names.items()], F.col("_at").alias("_when"),
                         (1 + F.col("_above") + F.col("_higher")).cast("int").alias(out))
    same = F.col(group).eqNullSafe(F.col(names[group])) & (F.col(moment) == F.col("_when"))
    for b in by:
        same = same & (F.col(b) == F.col(names[b]))
    return rows.join(broadcast_bounded(ranks, count), same).drop(*names.values(), "_when")
