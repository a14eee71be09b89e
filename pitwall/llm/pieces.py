"""Texts to vocabulary pieces by sampling, and back without loss.

All ways to cut a text into pieces form a lattice. Forward filtering sums the
weights of all ways to reach each place; backward sampling then draws one way in
proportion to its weight. Random numbers come from the row's key and the place in
the text alone, so a rerun cuts every text alike, wherever it runs. No piece
reaches from one word into the next, so words are filtered one by one, and each
distinct word of a task once, as long as they fit.

The vocabulary file holds merge ranks, not frequencies, so every piece is equally
likely: a way through the lattice weighs ``len(vocabulary) ** -smoothing`` for each
piece. Characters that the vocabulary lacks are written as their bytes.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitwall.llm.words import mix, slices

SPACE = 0x2581
#: Stands for the character that the vocabulary uses for a space, in a text.
_OTHER = 0x110000
#: Distinct words whose lattice a task keeps for later texts.
MOST_WORDS = 150_000
#: Bytes of text that a task encodes at a time; the lattice of a text is many times as large.
BATCH = 1_000_000
_WORD = re.compile(" *[^ ]+| +")
_BASE = np.uint64(0x100000001B3)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A vocabulary of pieces with one piece for each byte."""

    def __init__(self, path: str, smoothing: float = 0.3):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self._forget()
        self.cost = smoothing * math.log(len(ids))
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.texts = {i: model.id_to_piece(i) for i in ids
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}

    @cached_property
    def by_length(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: hashes of the pieces, sorted, their ids, and which
        upper bits the hashes have."""
        out = []
        for n in sorted({len(t) for t in self.texts.values()}):
            own = [i for i, t in self.texts.items() if len(t) == n]
            chars = np.array([[ord(c) for c in self.texts[i]] for i in own], np.uint64)
            name = np.zeros(len(own), np.uint64)
            for k in range(n):
                name = name * _BASE + chars[:, k]
            order = np.argsort(name)
            seen = np.zeros(1 << 20, bool)
            seen[name >> np.uint64(44)] = True
            out.append((n, name[order], np.array(own, np.int32)[order], seen))
        return out

    @cached_property
    def written(self) -> list[bytes]:
        """What each id stands for."""
        out = [b""] * (1 + max(max(self.texts), max(self.bytes.values())))
        for i, t in self.texts.items():
            out[i] = t.replace(chr(SPACE), " ").encode()
        for b, i in self.bytes.items():
            out[i] = bytes([b])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.written.__getitem__, ids)).decode()[1:]

    def _steps(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of characters: start, length and id (-1: a
        character to be written as bytes). ``room``: characters from each place
        to the end of its word."""
        at, name, done, alone = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0, None
        starts, lengths, ids = [], [], []
        for n, known, own, seen in self.by_length:
            inside = room[at] >= n
            at, name = at[inside], name[inside]
            while done < n:
                name = name * _BASE + chars[at + done]
                done += 1
            maybe = np.flatnonzero(seen[name >> np.uint64(44)])
            k = np.minimum(np.searchsorted(known, name[maybe]), len(known) - 1)
            hit = known[k] == name[maybe]
            starts.append(at[maybe[hit]])
            ids.append(own[k[hit]])
            if n == 1:
                alone = np.setdiff1d(at, starts[0], assume_unique=True)
                starts.append(alone)
                ids.append(np.full(len(alone), -1, np.int32))
            lengths.append(np.full(sum(map(len, starts)) - sum(map(len, lengths)), n))
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(ids)

    def _filter(self, words: list[str]) -> None:
        """Add distinct words to the lattice: for each place after a character,
        the pieces that end there and their running share of all ways there."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.concatenate([[0], np.cumsum(size)])
        room = np.repeat(begin[1:], size) - np.arange(begin[-1])
        start, length, ids = self._steps(_codes("".join(words)), room)
        depth = np.arange(begin[-1]) - np.repeat(begin[:-1], size)
        last = start + length - 1
        order = np.lexsort((last, depth[last]))
        start, length, ids, last = start[order], length[order], ids[order], last[order]
        steps = np.concatenate([[0], np.cumsum(np.bincount(depth[last]))])
        first = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        total, share = np.zeros(begin[-1]), np.zeros(len(last))
        cost = self.cost * np.where(ids == -1, 4, 1)
        bounds = np.searchsorted(first, steps)
        for k in range(len(steps) - 1):
            e = slice(steps[k], steps[k + 1])
            group = first[bounds[k]:bounds[k + 1]] - steps[k]
            way = np.where(length[e] > k, 0.0, total[start[e] - 1]) - cost[e]
            many = np.diff(np.append(group, len(way)))
            top = np.maximum.reduceat(way, group)
            weight = np.exp(way - np.repeat(top, many))
            summed = np.add.reduceat(weight, group)
            total[last[e][group]] = top + np.log(summed)
            share[e] = weight / np.repeat(summed, many)
        order = np.argsort(last, kind="stable")
        last, share = last[order], np.cumsum(share[order])
        old = self.lattice
        self.lattice = {
            "size": np.append(old["size"], size), "begin": np.append(old["begin"], begin[:-1] + len(old["places"])),
            "places": np.append(old["places"], np.searchsorted(last, np.arange(begin[-1])) + len(old["until"])),
            # Shares add up to 1 at each place, so one sorted row serves all.
            "until": np.append(old["until"], share + len(old["places"])),
            "length": np.append(old["length"], length[order]), "ids": np.append(old["ids"], ids[order])}

    def _forget(self) -> None:
        self.known = {}
        self.lattice = {k: np.zeros(0, t) for k, t in (("size", np.int64), ("begin", np.int64), ("places", np.int64),
                                                       ("until", np.float64), ("length", np.int64), ("ids", np.int32))}

    def encode(self, texts: list[str], keys: np.ndarray) -> pa.ListArray:
        """A sampled cut of each text, drawn by its key."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        known, old = self.known, len(self.known)
        which, counts = [], []
        for t in texts:
            words = _WORD.findall(" " + t) if t else []
            counts.append(len(words))
            which += [known.setdefault(w, len(known)) for w in words]
        word = np.array(which, np.int64)
        if not len(word):
            return pa.array([[] for _ in texts], pa.list_(pa.int32()))
        if len(known) > old:
            self._filter(list(islice(known, old, None)))
        size, first, until, length, ids = (self.lattice[k] for k in ("size", "begin", "until", "length", "ids"))
        places = self.lattice["places"]
        final = np.append(places[1:], len(until)) - 1
        begin = np.concatenate([[0], np.cumsum(size[word])])
        text = begin[np.cumsum([0, *counts])]
        seed = mix(np.repeat(keys, counts), (begin[:-1] - np.repeat(text[:-1], counts)).astype(np.uint64))
        found = np.full(begin[-1], -2, np.int32)
        live, left, place = np.arange(len(word)), size[word], first[word]
        while len(live):
            chance = (mix(seed[live], left.astype(np.uint64)) >> np.uint64(11)) / float(1 << 53)
            end = place + left - 1
            step, aim = places[end], end + chance
            late = np.flatnonzero((until[step] <= aim) & (step < final[end]))
            while len(late):
                step[late] += 1
                late = late[(until[step[late]] <= aim[late]) & (step[late] < final[end[late]])]
            left = left - length[step]
            found[begin[live] + left] = ids[step]
            more = left > 0
            live, left, place = live[more], left[more], place[more]
        at = np.flatnonzero(found != -2)
        out = found[at]
        raw = np.flatnonzero(out == -1)
        ends = np.searchsorted(at, text)
        if len(raw):
            chars = _codes("".join(" " + t for t in texts if t))[at[raw]]
            spelled = {c: [self.bytes[b] for b in chr(SPACE if c == _OTHER else c).encode()]
                       for c in np.unique(chars).tolist()}
            more = np.ones(len(out), np.int64)
            more[raw] = [len(spelled[c]) for c in chars.tolist()]
            start = np.concatenate([[0], np.cumsum(more)])
            out = np.repeat(out, more)
            out[out == -1] = [i for c in chars.tolist() for i in spelled[c]]
            ends = start[ends]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out, pa.int32()))


def _codes(text: str) -> np.ndarray:
    """Code points, with the vocabulary's character for a space."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[codes == SPACE] = _OTHER
    codes[codes == 32] = SPACE
    return codes


def _run(pieces: Pieces, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", BATCH):
            plain = [t.decode() for t in texts]
            keys = np.array([xxh3_64_intdigest(str(i), seed) for i in rows.column("doc_id").to_pylist()], np.uint64)
            ids = pieces.encode(plain, keys)
            flat, ends = ids.values.to_numpy().tolist(), ids.offsets.to_numpy().tolist()
            same = [pieces.decode(flat[a:b]) == t for a, b, t in zip(ends, ends[1:], plain)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "n_pieces": ids.value_lengths().cast(pa.int64()),
                 "lossless": pa.array(same), "pieces": ids})
    return run


def encoded(docs: DataFrame, vocabulary: str | None = None, smoothing: float = 0.3, seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``lossless`` (decoding gave the text back) and
    ``pieces`` of every row of ``docs`` (``doc_id``, ``text``; others ignored).

    A null or empty text has no pieces. Rows with equal ids and texts are cut
    alike. ``vocabulary``: a file of the driver's; tasks get its contents.
    """
    pieces = Pieces(vocabulary or default_vocabulary(), smoothing)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_run(pieces, seed), "doc_id long, n_pieces long, lossless boolean, pieces array<int>"))
