"""Texts to token ids by a byte-pair vocabulary with word ends, and back.

A text is put into normal form and cut into words as the vocabulary file says. Each
word starts as single bytes; then the adjacent pair that the vocabulary ranks lowest
is merged, the leftmost first among equal ones, until no pair has a rank. A segment
tree over the pairs holds the lowest rank of each range, so its root names the next
merge and a merge changes only the few ranges above three pairs: a word of n bytes
takes time in proportion to n log n, however long it is.

No word reaches over a space or line end, so a task cuts and merges each distinct run
between two of them once, as long as the runs it has seen fit, and many side by side.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from pitwall.llm.columns import fresh
from pitwall.llm.words import slices

#: Distinct runs that a task keeps for later texts, and bytes it merges at a time
#: (but for one longer word).
MOST_RUNS, MOST_AT_ONCE = 500_000, 1_000_000
_NO_PAIR = 1 << 32


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Vocabulary:
    """A byte-pair vocabulary, and the ids of the runs that a task has met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, special = spec["model"], {t["content"]: t for t in spec["added_tokens"]}
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"] or any(
                t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in special.values()):
            raise ValueError(f"not a byte-pair vocabulary with word ends and plain special tokens: {path}")
        library, ids, end = Tokenizer.from_file(path), model["vocab"], model["end_of_word_suffix"]
        self.normal, self.cut = library.normalizer, library.pre_tokenizer
        self.special = {text: t["id"] for text, t in special.items()}
        self.texts = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in [*ids.items(), *self.special.items()]:
            self.texts[i] = text
        # Ids of single bytes by their character, inside a word and at its end.
        alphabet = [c for c in ids if len(c) == 1]
        self.single = np.zeros((2, 1 + max(map(ord, alphabet))), np.int64)
        for c in alphabet:
            self.single[:, ord(c)] = ids[c], ids[c + end]
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        names = self._pair(pairs[:, 0], pairs[:, 1])
        self.ranks = np.argsort(names)
        self.pairs, self.merged = names[self.ranks], pairs[:, 2]
        self._forget()

    def _forget(self) -> None:
        """Start with the special tokens alone."""
        self.known = {text: i for i, text in enumerate(self.special)}
        self.size, self.first = np.ones(len(self.special), int), np.arange(len(self.special))
        self.ids = np.array([*self.special.values()], np.int32)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (len(self.texts) + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        name = self._pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, name), len(self.pairs) - 1)
        return np.where(self.pairs[at] == name, self.ranks[at], _NO_PAIR)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols, one word each, all at once; their width is a power of
        two, and ``len(self.texts)`` fills what a word leaves free and what merges
        take away.

        Node 1 of a row's tree is the root, nodes 2 i and 2 i + 1 are below node i, and
        the leaf of place p holds the rank of the symbol there with its next one, and p.
        """
        rows, width = symbols.shape
        bits, none = width.bit_length() - 1, len(self.texts)
        text = np.column_stack([symbols, np.full(rows, none)]).ravel()
        after = np.tile(np.arange(1, width + 2), rows)
        before = np.tile(np.arange(-1, width), rows)
        place = np.arange(width)
        tree = np.full((rows, 2 * width), _NO_PAIR << bits)
        tree[:, width:] = self._rank(symbols, text.reshape(rows, -1)[:, 1:]) << bits | place
        for level in range(bits - 1, -1, -1):
            half = 1 << level
            np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2], out=tree[:, half:2 * half])
        tree, live = tree.ravel(), np.arange(rows)
        while True:
            root = tree[live * 2 * width + 1]
            more = root >> bits < _NO_PAIR
            live, root = live[more], root[more]
            if not len(live):
                return text.reshape(rows, -1)[:, :width]
            row, left = live * (width + 1), root & (width - 1)
            right = after[row + left]
            following = after[row + right]
            text[row + left] = self.merged[root >> bits]
            text[row + right] = none
            after[row + left] = following
            before[row + following] = left
            previous = before[row + left]
            has = previous >= 0
            row, leaf = np.concatenate([row, row[has]]), np.concatenate([left, previous[has]])
            rank = self._rank(text[row + leaf], text[row + after[row + leaf]]) << bits | leaf
            base = np.concatenate([live, live[has], live]) * 2 * width
            node = np.concatenate([leaf, right]) + width
            tree[base + node] = np.concatenate([rank, np.full(len(live), _NO_PAIR << bits)])
            for _ in range(bits):
                node >>= 1
                below = base + 2 * node
                tree[base + node] = np.minimum(tree[below], tree[below + 1])

    def _learn(self, runs: list[str]) -> None:
        """Cut distinct runs into words, merge those and keep the runs' ids. Plain letters
        are one word, without asking the library."""
        words, last = [], []
        for run in runs:
            if run.isascii() and run.isalpha():
                words.append(run.lower())
            else:
                words += [word for word, _ in self.cut.pre_tokenize_str(self.normal.normalize_str(run))]
            last.append(len(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.single[0][chars]
        symbols[ends - 1] = self.single[1][chars[ends - 1]]
        widths = 1 << np.ceil(np.log2(size)).astype(int)
        found, counts = np.full(len(chars), len(self.texts)), np.zeros(1 + len(words), int)
        for width in np.unique(widths).tolist():
            same = np.flatnonzero(widths == width)
            for own in np.array_split(same, 1 + len(same) * width // MOST_AT_ONCE):
                inside = np.arange(width) < size[own, None]
                at = ((ends - size)[own, None] + np.arange(width))[inside]
                block = np.full(inside.shape, len(self.texts))
                block[inside] = symbols[at]
                block = self.merge(block)
                found[at] = block[inside]
                counts[own + 1] = (block != len(self.texts)).sum(1)
        stop = np.cumsum(counts)[last]
        start = np.concatenate([[0], stop[:-1]])
        self.first = np.append(self.first, start + len(self.ids))
        self.size = np.append(self.size, stop - start)
        self.ids = np.append(self.ids, found[found != len(self.texts)].astype(np.int32))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of whole texts. Special tokens written out in a text count as such."""
        if len(self.known) > MOST_RUNS:
            self._forget()
        for token in self.special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        runs = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = runs.flatten().dictionary_encode()
        known, old = self.known, len(self.known)
        which = [known.setdefault(run, len(known)) for run in distinct.dictionary.to_pylist()]
        if len(known) > old:
            self._learn(list(islice(known, old, None)))
        run = np.array(which, np.int64)[distinct.indices.to_numpy()]
        size = self.size[run]
        start = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[run] - start[:-1], size) + np.arange(start[-1])]
        ends = start[np.append(0, np.cumsum(runs.value_lengths().to_numpy()))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: list[int]) -> str:
        """The tokens in writing, word ends included, with a space between them."""
        return " ".join(map(self.texts.__getitem__, ids))


def _encode(vocabulary: Vocabulary, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in slices(batches, text):
            ids = vocabulary.encode(rows.column(text).fill_null(""))
            yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*rows.schema.names, "made"])
    return run


def encoded(texts: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``texts`` with the token ids of the column ``text`` in a last column ``ids``
    (with underscores after it if there is one already).

    A null or empty text has no ids. Rows are taken one by one, so nulls and repeated
    rows stay as they are; a very long text needs memory in proportion to its length.
    ``vocabulary``: a file of the driver's; tasks get its contents.
    """
    return _mapped(texts, text, "ids", ArrayType(IntegerType()), _encode, vocabulary)


def _decode(vocabulary: Vocabulary, ids: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                texts = [vocabulary.decode(i or []) for i in rows.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, "made"])
    return run


def decoded(rows: DataFrame, vocabulary: str | None = None, ids: str = "ids") -> DataFrame:
    """``rows`` with the text of the token ids in the column ``ids`` in a last column
    ``decoded`` (with underscores after it if there is one already); no ids and a null
    give an empty text."""
    return _mapped(rows, ids, "decoded", StringType(), _decode, vocabulary)


def _mapped(rows: DataFrame, source: str, target: str, kind: DataType, run, vocabulary: str | None) -> DataFrame:
    """``rows`` with a last column ``target`` that ``run`` makes from ``source``. Inside,
    columns go by their place, so that no name can clash."""
    names = [f"c{i}" for i in range(len(rows.columns))]
    inner = rows.toDF(*names)
    schema = StructType([*inner.schema.fields, StructField("made", kind)])
    work = run(Vocabulary(vocabulary or default_vocabulary()), names[rows.columns.index(source)])
    return inner.mapInArrow(work, schema).toDF(*rows.columns, fresh(rows, target))
