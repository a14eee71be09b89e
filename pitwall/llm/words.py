"""Words of whole texts as 64-bit names, for use inside Spark tasks.

A word is a run of bytes without ASCII white space. Names depend on the
content alone, so equal words, shingles and passages get equal names in every
task without any exchange between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_K1, _K2, _K3 = (np.uint64(x) for x in
                 (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the pair ``(a, b)``; the order counts."""
    x = a * _K1 + (b ^ (b >> np.uint64(31))) * _K2
    x ^= x >> np.uint64(29)
    x *= _K3
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into pieces of about ``max_bytes`` of text, so that memory
    does not depend on how long the texts of a batch are. Yields each piece
    with its texts as bytes; a null text is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int64,
                                        len(texts) + 1, texts.offset * 8))
        start, size = 0, 0
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start), _bytes(texts, start, i)
                start, size = i, 0
            size += int(n)
        if start < len(texts):
            yield batch.slice(start), _bytes(texts, start, len(texts))


def _bytes(texts: pa.Array, start: int, stop: int) -> list[bytes]:
    return [x or b"" for x in texts.slice(start, stop - start).to_pylist()]


def word_names(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words' names in one array, and where each text starts in it (one
    more entry than texts)."""
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(x) for x in words], out=starts[1:])
    names = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, starts[-1])
    return names, starts


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """Name of the ``width`` symbols from each position on; positions without
    so many symbols after them are left out."""
    if len(names) < width:
        return names[:0]
    power, size, out, at = names, 1, None, 0
    while True:
        if width & size:
            part = power[at:len(names) - width + 1 + at]
            out = part if out is None else mix(out, part)
            at += size
        size *= 2
        if size > width:
            return out
        power = mix(power[:-(size // 2)], power[size // 2:])
