import os

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import near_duplicates as nd
from pitwall.session import checkpoint_dir
from tests.llm.texts import corpus


def brute_force(rows, width, percent):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    ids = sorted(sets)
    for a, i in enumerate(ids):
        for j in ids[a + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                x, y = sorted((top(i), top(j)))
                label[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def found(df, **kw):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df, **kw).collect()}


def test_equals_comparing_all_pairs(spark):
    rows = corpus(2, 90)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("x"))
    assert found(df, width=4, percent=85) == brute_force(rows, 4, 85)
    assert found(df) == brute_force(rows, 5, 80)


def test_large_group_of_near_copies_in_several_blocks(spark):
    rng = np.random.default_rng(3)
    base = [f"b{i}" for i in range(90)]
    rows = []
    for i in range(150):
        words = list(base)
        for at in rng.integers(0, 90, rng.integers(0, 5)):
            words[at] = f"n{rng.integers(0, 40)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df, width=4, percent=85) == brute_force(rows, 4, 85)
    sets = [np.unique(rng.integers(0, 60, 40)).astype(np.uint64) for _ in range(40)]
    one = nd.linked(sets, np.zeros(40), 38)
    halves = np.arange(40) % 2
    parts = [nd.linked([sets[i] for i in np.flatnonzero(halves == h)], np.zeros(20), 38) for h in (0, 1)]
    across = nd.linked(sets, halves, 38)

    def groups(links):
        label = list(range(40))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i in range(40) if label[i] == k) for k in set(label)}
    split = [(int(np.flatnonzero(halves == h)[a]), int(np.flatnonzero(halves == h)[b]))
             for h in (0, 1) for a, b in parts[h]]
    assert groups(one) == groups(split + across) and len(groups(one)) < 40


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(docs, width=4, percent=85) == brute_force(rows, 4, 85)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert found(spark.createDataFrame([], schema)) == {}
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "A b c"), (4, "a  b\nc")], schema)
    assert found(df) == {None: (1, None), 3: (1, 3), 4: (1, 3)}


def test_prefixes_never_rule_out_a_near_pair():
    rng = np.random.default_rng(3)
    pool = np.sort(rng.choice(1 << 32, 4000, replace=False).astype(np.uint32))
    sets = []
    for size in (1, 2, 7, 40, 41, 300, 330):
        base = rng.choice(pool, size, replace=False)
        for swapped in (0, size // 12, size // 8, size // 2):
            sets.append(np.unique(np.append(base[swapped:], rng.choice(pool, swapped))))
    sizes = np.array([len(x) for x in sets])
    for percent in (80, 85):
        prefixes = [x[:len(x) - nd.least_overlap(len(x), percent) + 3] for x in sets]
        near = np.array([any(a is not b and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
                             for b in sets) for a in sets])
        found = nd.promising(prefixes, sizes, np.zeros(len(sets)), percent)
        assert near.any() and found[near].all() and not found.all()


def test_only_names_that_classes_share_are_shuffled(spark):
    rows = [(1, 1, 9, [10, 20, 30]), (2, 2, 9, [20, 40]), (3, 3, 9, [50, 20, 30])]
    names, shared = nd._shared_names(spark.createDataFrame(rows, "class long, doc_id long, n long, names array<long>"))
    assert sorted((r["class"], r["name"]) for r in names.collect()) == [(1, 20), (1, 30), (2, 20), (3, 20), (3, 30)]
    assert sorted(map(tuple, shared.collect())) == [(20, 3, 1), (30, 2, 1)]


def test_leaves_one_small_table_behind(spark):
    folder = f"{checkpoint_dir(spark)}/pitwall"
    df = spark.createDataFrame(corpus(2, 30), "doc_id long, text string")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    nd.near_duplicates(df)
    left = set(os.listdir(folder)) - before
    assert len(left) == 1 and set(spark.read.parquet(f"{folder}/{left.pop()}").columns) == {"class", "component_id"}
