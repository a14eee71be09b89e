import hashlib
import random

import pyarrow as pa
from tokenizers import Tokenizer

from pitwall.llm.merges import Vocabulary, decoded, default_vocabulary, encoded
from pitwall.llm.queries import token_ids

#: Made up: letters that change length or form in lower case, marks, and special tokens.
PARTS = [*"aA bB'sS\n\t\x85\x1ćé中ΣσςİıſK<|>0१½😀각", "👍🏽", "<|endoftext|>", "<|startoftext|>", "there's", "  "]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)]
    return [*texts, "", " ", "x" * 3000, "ab" * 700 + " ", "the cat " * 9000]


def test_library_agrees():
    library, own, texts = Tokenizer.from_file(default_vocabulary()), Vocabulary(default_vocabulary()), odd_texts(4000)
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.encode(pa.array(texts)).to_pylist() == wanted
    assert own.encode(pa.array(texts[::-1])).to_pylist() == wanted[::-1]
    assert [own.decode(i) for i in wanted] == [library.decode(i, skip_special_tokens=False) for i in wanted]


def test_pairs_merge_by_rank_then_from_the_left():
    own = Vocabulary(default_vocabulary())
    for word in ["aaaaaaa", "banana", "thethethe", "inininin"]:
        symbols = [own.single[0][ord(c)] for c in word[:-1]] + [own.single[1][ord(word[-1])]]
        ranks = {(own.texts[n // (len(own.texts) + 1)], own.texts[n % (len(own.texts) + 1)]): r
                 for n, r in zip(own.pairs.tolist(), own.ranks.tolist())}
        left = [own.texts[s] for s in symbols]
        while found := [(ranks[p], i) for i, p in enumerate(zip(left, left[1:])) if p in ranks]:
            i = min(found)[1]
            left[i:i + 2] = [left[i] + left[i + 1]]
        assert [own.texts[i] for i in own.encode(pa.array([word])).to_pylist()[0]] == left


def test_rows(spark):
    rows = [(i, t, "other") for i, t in enumerate([None, "", "One two", "One two"])] + [(None, "x", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    both = decoded(encoded(frame), ids="ids_")
    assert both.columns == ["doc_id", "text", "ids", "ids_", "decoded"]
    got = sorted((r.doc_id is None, r.doc_id, r.ids_, r.decoded) for r in both.collect())
    assert [g[3] for g in got] == ["", "", "one</w> two</w>", "one</w> two</w>", "x</w>"] and got[0][2] == []
    assert decoded(encoded(frame.limit(0)), ids="ids_").count() == 0


def test_whole_table(spark, data_root):
    library = Tokenizer.from_file(default_vocabulary())
    for folder in ("sf0.001", "odd"):
        docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        got = token_ids(spark, f"{data_root}/{folder}").collect()
        assert len(got) == len(docs)
        for r in got:
            ids = library.encode(docs[r.doc_id], add_special_tokens=False).ids
            assert r.n_tokens == len(ids)
            assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
            text = library.decode(ids, skip_special_tokens=False)
            assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
