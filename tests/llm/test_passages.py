from pyspark.sql import functions as F

from pitwall.llm.repeated_passages import without_repeats
from tests.llm.texts import corpus


def brute_force(rows, width):
    first = {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for j in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][j:j + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for j in range(len(w) - width + 1):
            if first[tuple(w[j:j + width])] < i:
                gone.update(range(j, j + width))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_removes_what_an_earlier_document_has(spark):
    rows = corpus(1, 80)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shared", F.lit(1))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(df, 50).collect()}
    want = brute_force(rows, 50)
    assert got == want and sum(x[1] for x in want.values()) > 500


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()}
    assert got == want


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"v{i}" for i in range(60))
    got = without_repeats(spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], schema))
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
