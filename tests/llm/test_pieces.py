import itertools
from collections import Counter

import numpy as np
import sentencepiece

from pitwall.llm.pieces import Pieces, default_vocabulary, encoded

ODD = ["", " ", "  a  b\n\tc ", "a▁b\x00c", "naïve ▁▁ 中文 😀 ͸", "x" * 5000, " " * 40, "the of and", "\n"]


def test_round_trip_and_library_agree():
    pieces, library = Pieces(default_vocabulary()), sentencepiece.SentencePieceProcessor(model_file=default_vocabulary())
    keys = np.arange(len(ODD), dtype=np.uint64)
    ids = pieces.encode(ODD, keys).to_pylist()
    assert [pieces.decode(i) for i in ids] == ODD and ids == pieces.encode(ODD, keys).to_pylist()
    assert ids[7:] == pieces.encode(ODD[7:], keys[7:]).to_pylist()
    assert library.decode(ids[7]) == ODD[7]


def test_samples_in_proportion_to_weight():
    pieces = Pieces(default_vocabulary(), 0.1)
    known, word = {t: i for i, t in pieces.texts.items()}, "▁then"
    ways = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in known for p in parts):
            ways[tuple(known[p] for p in parts)] = np.exp(-pieces.cost * len(parts))
    n = 40_000
    got = Counter(map(tuple, pieces.encode(["then"] * n, np.arange(n, dtype=np.uint64)).to_pylist()))
    total = sum(ways.values())
    assert set(got) <= set(ways) and len(ways) > 4
    for way, weight in ways.items():
        assert abs(got[way] / n - weight / total) < 0.015


def test_rows(spark, data_root):
    rows = [(i, t) for i, t in enumerate([None, *ODD])] + [(None, "a b"), (3, ODD[2])]
    got = encoded(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and all(r.lossless for r in got)
    assert [r.n_pieces for r in got if r.doc_id in (0, 1)] == [0, 0]
    assert encoded(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert encoded(docs).where("lossless").count() == docs.count()
