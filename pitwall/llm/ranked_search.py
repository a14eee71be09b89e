"""Ranked search: the best documents for each item, exactly, by two trees.

The weight of a term grows with its rarity, a term's part in a document with how often
it occurs there, less so in long documents; all of it is whole numbers. Documents are
read and counted once and stored as the few terms that any item has. Each task then
takes its documents in batches and puts them in a tree, as the items are in one. A node
holds, for each term, the highest value of anything below it, so the product of two
nodes bounds every score between them. Pairs of nodes whose bound is below the weakest
last-placed score of the node's items are dropped as a whole; the rest is opened, and
scored at the leaves, the most promising first. What the tasks found is ranked by Spark.

Items are taken in blocks of a bounded size, each a pass over all documents' counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import slices
from pitwall.session import stored

#: Items and different terms of an item block, about; entries of a task's matrix of documents.
BLOCK_ITEMS, BLOCK_TERMS, BATCH = 256, 16_384, 3_000_000
#: Rows below a leaf, and nodes below a node.
ITEM_LEAF, DOCUMENT_LEAF, FANOUT = 8, 32, 8
#: Above this many terms, sums might not be exact as floating-point numbers.
EXACT_TERMS = 100_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z
    become lower case."""
    return text.translate(_LETTERS).split()


def item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item``, ``term``: each term of each item once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            found = [sorted(set(terms(t))) for t in texts]
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [rows.column("item").take(pa.array(at)), pa.array([t for f in found for t in f], pa.binary()).cast("string")],
                ["item", "term"])
    rows = items.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.drop("text").schema.add("term", "string")).distinct()


def term_counts(documents: DataFrame, document: str, text: str, known: dict[bytes, int]) -> DataFrame:
    """``document``, ``size`` (all terms), ``terms`` and ``counts`` (of ``known`` ones) of every document with a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            sizes, found, counts = [], [], []
            for t in texts:
                words = terms(t)
                ids = [i for i in map(known.get, words) if i is not None]
                which, many = np.unique(np.array(ids, np.int64), return_counts=True)
                sizes.append(len(words))
                found.append(which)
                counts.append(many)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            made = pa.RecordBatch.from_arrays(
                [rows.column("document"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int64()))],
                ["document", "size", "terms", "counts"])
            yield made.filter(pa.array(np.array(sizes) > 0))
    rows = documents.select(F.col(document).cast("long").alias("document"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "document long, size long, terms array<int>, counts array<long>")


def _levels(values: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Coordinate maxima of a tree over rows in order: leaves first, the root last."""
    levels = [np.maximum.reduceat(values, np.arange(0, len(values), leaf))]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


class Items:
    """The items of a block in a tree, with the best documents that a task has found."""

    def __init__(self, weights: np.ndarray, k: int):
        # Items that share their weightiest terms lie together.
        self.order = np.lexsort(np.argsort(-weights, axis=1, kind="stable")[:, :3].T[::-1])
        exact = np.float64 if np.count_nonzero(weights, axis=1).max(initial=0) <= EXACT_TERMS else np.int64
        self.weights, self.k = weights[self.order].astype(exact), k
        self.levels = _levels(self.weights, ITEM_LEAF)
        self.columns = [np.flatnonzero(node) for node in self.levels[0]]
        self.rarity = np.argsort(np.argsort(-weights.max(0), kind="stable"))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weights)
        #: The score that a document must reach to be among an item's best.
        self.least = np.ones(len(weights), np.int64)
        self.scored = 0

    def _bounds(self, level: int) -> np.ndarray:
        """The weakest of the scores to reach below each node."""
        least = np.minimum.reduceat(self.least, np.arange(0, len(self.least), ITEM_LEAF))
        for _ in range(level):
            least = np.minimum.reduceat(least, np.arange(0, len(least), FANOUT))
        return least

    def search(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Rank a batch of documents: ``values`` has a row for each and a column for
        each term."""
        values = values.astype(self.weights.dtype)
        levels = _levels(values, DOCUMENT_LEAF)
        depth = max(len(levels), len(self.levels))
        alive = np.ones((1, 1), bool)
        for up in range(depth - 1, -1, -1):
            own, other = min(up, len(self.levels) - 1), min(up, len(levels) - 1)
            above, document_above = self.levels[own], levels[other]
            if up < depth - 1:
                if up + 1 < len(self.levels):
                    alive = np.repeat(alive, FANOUT, 0)[:len(above)]
                if up + 1 < len(levels):
                    alive = np.repeat(alive, FANOUT, 1)[:, :len(document_above)]
            rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            if not len(rows):
                return
            bounds = np.zeros(alive.shape, self.weights.dtype)
            bounds[np.ix_(rows, columns)] = above[rows] @ document_above[columns].T
            alive = alive & (bounds >= self._bounds(own)[:, None])
        for node in np.flatnonzero(alive.any(1)).tolist():
            self._leaf(node, np.flatnonzero(alive[node]), bounds[node], values, ids)

    def _leaf(self, node: int, leaves: np.ndarray, bounds: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        """Score an item leaf against document leaves, the most promising first."""
        items = slice(node * ITEM_LEAF, (node + 1) * ITEM_LEAF)
        columns = self.columns[node]
        weights = self.weights[items, columns]
        leaves = leaves[np.argsort(-bounds[leaves], kind="stable")]
        at = 0
        while at < len(leaves):
            some = leaves[at:at + FANOUT]
            some = some[bounds[some] >= self.least[items].min()]
            if not len(some):
                return
            at += FANOUT
            rows = (some[:, None] * DOCUMENT_LEAF + np.arange(DOCUMENT_LEAF)).ravel()
            rows = rows[rows < len(values)]
            scores = (weights @ values[np.ix_(rows, columns)].T).astype(np.int64)
            self.scored += scores.size
            for item in np.flatnonzero((scores >= self.least[items, None]).any(1)).tolist():
                self._keep(node * ITEM_LEAF + item, scores[item], ids[rows])

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[item]
        scores, ids = np.append(self.best[item][0], scores[good]), np.append(self.best[item][1], ids[good])
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[item] = scores[first], ids[first]
        if len(first) == self.k:
            self.least[item] = scores[first[-1]]


def _search(weights: np.ndarray, total: int, length: int, k: int):
    """Search for the best documents of a task's own share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, most = Items(weights, k), max(1, BATCH // weights.shape[1])
        for batch in batches:
            for at in range(0, len(batch), most):
                rows = batch.slice(at, most)
                size = rows.column("size").to_numpy()
                found, counts = rows.column("terms"), rows.column("counts").flatten().to_numpy()
                many = found.value_lengths().to_numpy()
                term, row = found.flatten().to_numpy(), np.repeat(np.arange(len(rows)), many)
                damping = 50 + 50 * size * total // length
                part = 1_000_000_000 * counts // (1000 * counts + 20 * damping[row])
                # Documents with the same rarest term lie together, so that maxima are tight.
                rarest = np.full(len(rows), weights.shape[1])
                np.minimum.at(rarest, row, items.rarity[term])
                order = np.argsort(rarest, kind="stable")
                place = np.empty(len(rows), int)
                place[order] = np.arange(len(rows))
                values = np.zeros((len(rows), weights.shape[1]))
                values[place[row], term] = part
                ids = rows.column("document").fill_null(_NO_ID).to_numpy()
                items.search(values, ids[order])
        item = np.repeat(items.order, [len(s) for s, _ in items.best])
        score, ids = (np.concatenate([b[i] for b in items.best]) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({"place": item, "document": pa.array(ids, mask=ids == _NO_ID), "score": score})
    return run


#: Stands for a document without an id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def best_documents(items: DataFrame, documents: DataFrame, k: int = 50, item: str = "item_id",
                   document: str = "doc_id", text: str = "text") -> DataFrame:
    """``item``, ``rank`` (from 1), ``document`` (a whole number) and ``score`` of the ``k``
    documents with the highest score above 0 for each item, equal scores by ascending id.

    Rows of ``items`` with the same id, null included, are one item with the terms of all.
    Every row of ``documents`` counts as a document of its own; one without an id comes last
    among equals. Null, empty and termless texts match nothing. A very long text needs
    memory in proportion to its length.
    """
    spark = items.sparkSession
    wanted = stored(item_terms(items, item, text), "item-terms")
    size = wanted.agg(F.count_distinct(F.struct("item")).alias("items"), F.count("*").alias("terms")).first()
    blocks = max(1, math.ceil(size["items"] / BLOCK_ITEMS), math.ceil(size["terms"] / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_block(wanted.where(block == b), documents, k, document, text) for b in range(blocks)]
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("document").alias(document), "score"))


def _block(wanted: DataFrame, documents: DataFrame, k: int, document: str, text: str) -> DataFrame:
    """The best documents that each task finds for one block of items."""
    rows = wanted.groupBy("item").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect()
    known = {t: i for i, t in enumerate(sorted({t for r in rows for t in r.terms}))}
    counts = stored(term_counts(documents, document, text, {t.encode(): i for t, i in known.items()}), "term-counts")
    total, length = counts.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(max(len(known), 1))
    for term, many in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = many
    rarity = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding])
    weights = np.zeros((len(rows), len(holding)), np.int64)
    for i, r in enumerate(rows):
        own = [known[t] for t in r.terms]
        weights[i, own] = rarity[own]
    ids = wanted.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)],
                                              wanted.select(F.lit(0).alias("place"), "item").schema)
    if not rows or not total:
        return ids.limit(0).select("item", F.lit(0).cast("long").alias("document"), F.lit(0).cast("long").alias("score"))
    hits = counts.mapInArrow(_search(weights, total, length, k), "place long, document long, score long")
    return hits.join(F.broadcast(ids), "place").select("item", "document", "score")
