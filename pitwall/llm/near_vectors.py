"""Near-equal vectors: sign hashing, exact cosines and connected groups.

Every table of the index cuts space by its own random hyperplanes; the sides on
which a vector lies name its bucket. The number of planes grows with the data, so
that buckets stay small, and the number of tables with it, so that a pair at the
threshold shares a bucket with the stated probability. Equal vectors are one,
with a count. Large buckets are compared in blocks; each pair counts in the first
table that brings it together, so links are counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.graph import components
from pitwall.session import stored

#: Vectors compared in one task at most, twice over.
BLOCK = 1024


def index_shape(n: int, least: float, missed: float = 1e-4) -> tuple[int, int]:
    """Planes in a table and number of tables for ``n`` vectors: a pair with
    cosine ``least`` misses all tables with probability ``missed``."""
    planes = max(8, math.ceil(math.log2(max(n, 1) / 16)) if n else 8)
    alike = (1 - math.acos(least) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log1p(-alike))


def _buckets(planes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = {}
        weigh = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                rows = batch.slice(at, 4096)
                names = np.zeros((len(rows), tables), np.int64)
                sizes = rows.column("vector").value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    if size not in normals:
                        normals[size] = np.random.default_rng(7).standard_normal((size, planes * tables))
                    own = np.flatnonzero(sizes == size)
                    x = rows.column("vector").take(pa.array(own)).flatten().to_numpy().reshape(len(own), size)
                    names[own] = ((x @ normals[size]) > 0).reshape(len(own), tables, planes) @ weigh
                yield pa.RecordBatch.from_pydict(
                    {c: rows.column(c) for c in ("vec_id", "label", "n", "vector")}
                    | {"names": pa.array(list(names), pa.list_(pa.int64()))})
    return run


def _compare(least: float):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        table, i, j = key[1].as_py(), key[3].as_py(), key[4].as_py()
        ids, n = group.column("vec_id").to_numpy(), group.column("n").to_numpy()
        names = np.array(group.column("names").to_pylist())
        x = np.array(group.column("vector").to_pylist(), np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        block = group.column("block").to_numpy()
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = x[a] @ x[b].T >= least
        if i == j:
            np.fill_diagonal(near, False)
        for t in range(table):
            near &= names[a, t][:, None] != names[b, t][None, :]
        links = np.zeros(len(ids), np.int64)
        links[a] += near @ n[b]
        if i != j:
            links[b] += near.T @ n[a]
        # Enough links to connect what all of them connect: each vector's
        # component within the block, found by spreading the smallest id.
        src, dst = [], []
        label = np.arange(len(ids))
        for p in np.flatnonzero(near.any(1)):
            for q in b[near[p]]:
                if label[q] != label[a[p]]:
                    label[label == label[q]] = label[a[p]]
                    src.append(ids[a[p]])
                    dst.append(ids[q])
        some = links > 0
        return pa.table({"src": pa.array(np.concatenate([ids[some], np.array(src, np.int64)])),
                         "dst": pa.array([None] * int(some.sum()) + dst, pa.int64()),
                         "n": pa.array(np.concatenate([links[some], np.zeros(len(src), np.int64)]))})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of
    ``vectors`` (``vec_id``, ``embedding``, ``label``; others are ignored).

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least``. A vector that is null, empty or zero, or
    holds a null, an infinity or no number, or has no label, links with nothing.
    Vectors are compared with those of their own length. ``kept``: it has the
    smallest id of its component. Rows without an id are not compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                      & ~bad & F.exists("vector", lambda x: x != 0))
    fine = fine.withColumn("label", F.concat_ws(" ", F.size("vector"), "label"))
    unique = stored(fine.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")),
                    "vectors")
    planes, tables = index_shape(unique.count(), least)
    schema = "vec_id long, label string, n long, vector array<double>, names array<long>"
    named = unique.mapInArrow(_buckets(planes, tables), schema)
    places = named.select("*", F.posexplode("names").alias("table", "bucket"))
    place = ["label", "table", "bucket"]
    busy = stored(places.groupBy(*place).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                  .select(*place, F.ceil(F.col("size") / BLOCK).alias("blocks")), "buckets")
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    pairs = (places.join(busy, place).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    found = stored(pairs.groupBy(*place, "i", "j").applyInArrow(_compare(least), "src long, dst long, n long"), "links")
    counts = found.where("dst is null").groupBy("src").agg(F.sum("n").alias("links"))
    joined = components(found.where("dst is not null").select("src", "dst"))
    classes = (unique.join(counts, F.col("vec_id") == F.col("src"), "left")
               .join(joined, F.col("vec_id") == F.col("id"), "left")
               .select(unique["label"], "vector", F.col("vec_id").alias("first"),
                       (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce(joined["label"], "vec_id").alias("component_id")))
    members = (fine.select("vec_id", "label", "vector").join(classes, ["label", "vector"])
               .select("vec_id", "n_links", "component_id"))
    rest = rows.select("vec_id").join(members.select("vec_id"), "vec_id", "left_anti")
    return members.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
