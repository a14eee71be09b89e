"""Removal of long passages that an earlier document has too.

The method is recompression. Each text, as a row of word names, is rewritten
in rounds: runs of one word, then pairs of neighbouring symbols, get a name of
their own. What is joined, and its name, depend only on the symbols themselves,
so a passage that occurs twice is cut into the same high-level symbols both
times, apart from a few words at its ends. A passage can only repeat where all
borders of symbols inside it do, with the words around them. One aggregation
finds the borders that several documents have; then just the windows whose
borders are all shared are named, by 96 bits each, and the earliest document
with each of them is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import mix, slices, window_names, word_names
from pitwall.session import stored

#: Longest symbol, in words, that each round joins to a neighbour; the first
#: round joins runs of one word.
ROUNDS = (1, 1, 1, 1, 2, 2, 2, 4, 4)
#: How far from a border of symbols, in words, the text can have an effect on it.
REACH = sum(ROUNDS)


def borders(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the high-level symbols of texts begin. A symbol never crosses
    from one text to the next."""
    at, end = np.arange(len(names)), len(names)
    first = np.zeros(end + 1, bool)
    first[starts] = True
    for turn, longest in enumerate(ROUNDS):
        if len(at) < 2:
            break
        short = np.diff(np.append(at, end)) <= longest
        may = short[:-1] & short[1:] & ~first[at[1:]]
        if turn:
            # Symbols fall in two halves by name; left joins a right that follows.
            left = (mix(names, np.full(len(names), turn, np.uint64)) & np.uint64(1)).astype(bool)
            joins = np.flatnonzero(may & left[:-1] & ~left[1:])
            names[joins] = mix(names[joins], names[joins + 1])
            keep = np.ones(len(at), bool)
            keep[joins + 1] = False
            at, names = at[keep], names[keep]
        else:
            begin = np.flatnonzero(np.append(True, ~(may & (names[1:] == names[:-1]))))
            times = np.diff(np.append(begin, len(at)))
            at, names = at[begin], names[begin]
            names = np.where(times > 1, mix(names, times.astype(np.uint64)), names)
    return at


def anchors(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of symbols with ``REACH`` words on both sides: their places,
    the name of those words, and the text they lie in."""
    at = borders(names, starts)
    text = text_of(starts, at)
    inside = (at - REACH >= starts[text]) & (at + REACH <= starts[text + 1])
    at, text = at[inside], text[inside]
    return at, window_names(names, 2 * REACH)[at - REACH], text


def _anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            names, starts = word_names([x.split() for x in texts])
            at, name, text = anchors(names, starts)
            # Long runs of one word have windows without a border. Their texts
            # share the name 0, at no place.
            bare = np.unique(text_of(starts, repeatable(at, starts, width)))
            keep = np.diff(starts)[text] >= width
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id").take(pa.array(np.append(text[keep], bare))),
                 "anchor": pa.array(np.append(name[keep], np.zeros(len(bare), np.uint64)).view(np.int64)),
                 "at": pa.array(np.append((at - starts[text])[keep], np.full(len(bare), -1)).astype(np.int32))})
    return run


def text_of(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Number of the text in which each place lies."""
    return np.searchsorted(starts, places, "right") - 1


def repeatable(alone: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Places of all windows without an anchor that is ``alone``, that is, in
    no other text: only these can occur in another text."""
    count = np.zeros(starts[-1] + 1, np.int64)
    count[alone + 1] = 1
    count = np.cumsum(count)
    i = np.arange(max(0, starts[-1] - width + 1))
    i = i[count[i + width - REACH + 1] == count[i + REACH]]
    return i[i + width <= starts[text_of(starts, i) + 1]]


def _windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            names, starts = word_names([x.split() for x in texts])
            known = rows.column("shared")
            offsets = np.asarray(known.offsets)
            places = known.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
            shared = (np.repeat(starts[:-1], np.diff(offsets)) + places)[places >= 0]
            i = repeatable(np.setdiff1d(anchors(names, starts)[0], shared), starts, width)
            if len(i):
                text = text_of(starts, i)
                other = window_names(names ^ (names << np.uint64(7)), width)[i]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows.column("doc_id").take(pa.array(text)),
                     "at": pa.array((i - starts[text]).astype(np.int32)),
                     "a": pa.array(window_names(names, width)[i].view(np.int64)),
                     "b": pa.array(other.astype(np.uint32).view(np.int32))})
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            kept, removed, total = [], [], []
            for text, cuts in zip(texts, rows.column("cuts").to_pylist()):
                words = text.split()
                total.append(len(words))
                if cuts:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, cuts, 1)
                    np.add.at(edge, np.minimum(np.array(cuts) + width, len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "n_words": pa.array(total, pa.int64()),
                 "n_removed": pa.array(removed, pa.int64()),
                 "kept": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from each text every word covered by a run of ``width`` words
    that also begins somewhere in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the remaining
    words joined by single spaces. Windows are judged on the texts as given. A
    null or blank text gives no words and an empty ``kept``; a null id never
    counts as smaller or larger, so its text stays whole; rows that repeat an
    id don't count as earlier than each other, but a cut in one applies to all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    places = known.mapInArrow(_anchors(width), "doc_id long, anchor long, at int")
    common = stored(places.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("anchor"), "anchors")
    shared = places.join(common, "anchor").groupBy("doc_id").agg(F.collect_list("at").alias("shared"))
    windows = stored(known.join(shared, "doc_id").mapInArrow(_windows(width), "doc_id long, at int, a long, b int"),
                     "windows")
    first = stored(windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").drop("last"), "first")
    cuts = (windows.join(first, ["a", "b"]).where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_list("at").alias("cuts")))
    return docs.join(cuts, "doc_id", "left").mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, kept string")
