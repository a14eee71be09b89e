import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import queries, ranked_search
from pitwall.llm.ranked_search import Items, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(items, documents, k):
    """Every document scored for every item."""
    found = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in documents]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    total, length = len(found), sum(n for _, _, n in found)
    holding = Counter(t for _, c, _ in found for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(TERM.findall((t or "").translate(UPPER)))
    out = set()
    for item, own in wanted.items():
        rarity = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in own}
        scores = []
        for i, c, n in found:
            m = 50 + 50 * n * total // length
            s = sum(rarity[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if s > 0:
                scores.append((-s, i is None, i))
        out |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)}
    return out


def made_up(seed, items=30, documents=400):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "中文", "The", "the"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(words[:rng.randint(1, len(words))]) for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(documents)]
    rows = [(i, rng.choice(texts[:50]) if rng.random() < 0.2 else t) for i, t in enumerate(texts)]
    return ([(i, text(rng.randint(1, 12))) for i in range(items)] + [(0, "w1 other"), (None, "the"), (900, None), (901, "...")],
            [*rows, (3, rows[3][1]), (None, "the w1"), (None, "w1 the"), (5000, None), (5001, ""), (5002, "w2 " * 20000)])


@pytest.mark.parametrize("seed", range(2))
def test_equals_brute_force(spark, monkeypatch, seed):
    items, documents = made_up(seed)
    rows = (spark.createDataFrame(items, "item_id long, text string"),
            spark.createDataFrame(documents, "doc_id long, text string").withColumnRenamed("nothing", "rank"))
    for most in (ranked_search.BLOCK_ITEMS, 12):
        monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", most)
        got = [tuple(r) for r in best_documents(*rows, k=7).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(items, documents, 7)
    assert best_documents(rows[0].limit(0), rows[1]).count() == 0
    assert best_documents(rows[0], rows[1].limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    read = lambda name: [(r[0], r.text) for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()]
    got = [tuple(r) for r in queries.best_documents(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(read("benchmark"), read("documents"), 50)


def test_trees_leave_out_what_cannot_win():
    rng = np.random.default_rng(0)
    weights = np.zeros((64, 640), np.int64)
    for i in range(64):
        weights[i, i * 10:i * 10 + 10] = rng.integers(1, 100, 10)
    values = np.zeros((4096, 640))
    for i in range(4096):
        values[i, i // 64 * 10 + rng.integers(0, 10, 4)] = rng.integers(1, 100, 4)
    items, ids = Items(weights, 5), np.arange(4096)
    for part in np.array_split(ids, 5):
        items.search(values[part], part)
    scores = (weights @ values.T.astype(np.int64))
    for place, (best, found) in zip(items.order, items.best):
        first = np.lexsort((ids, -scores[place]))[:5]
        assert found.tolist() == first.tolist() and best.tolist() == scores[place][first].tolist()
    assert items.scored < scores.size / 7
