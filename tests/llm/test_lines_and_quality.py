import random
import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm.line_dedup import repeated_lines, without_repeated_lines
from pitwall.llm.quality_rules import good_documents, judge
from tests.llm.texts import corpus


def measured(text):
    words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_equal_plain_python(spark):
    rows = corpus(4, 60) + [(900, "a\nb\n\na\n \n \nb"), (901, "é😀 ## " * 30), (902, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit(None), "source": F.when(F.col("doc_id") % 3 == 0, "s"), "kept": F.lit(0)})
    got = {r.doc_id: r for r in judge(df).collect()}
    for i, text in rows:
        assert tuple(got[i])[1:7] == measured(text), text
        assert not (got[i].kept and got[i].base_failed)
    assert good_documents(df).columns == df.columns
    assert judge(df.limit(0)).count() == 0


def test_texts_far_from_their_group_go(spark):
    # Made-up texts: one of a source is full of symbols.
    rows = [(i, " ".join(f"w{(i * j) % 997}" for j in range(3, 60)), "en", "s") for i in range(1, 40)]
    rows.append((99, " ".join(f"w{j}***" for j in range(60)), "en", "s"))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge(df).where("not kept").collect()] == [99]


def test_bad_texts_go_where_they_fill_half_a_group(spark):
    # Made-up texts: half of source "t" is full of symbols or of single words said again.
    rows = [(i, " ".join(f"w{(i * j) % 997}" for j in range(3, 60)), "en", "s" if i < 40 else "t") for i in range(1, 50)]
    rows += [(100 + i, " ".join(f"w{i}x{j}***" for j in range(60)), "en", "t") for i in range(5)]
    rows += [(200 + i, " ".join(f"w{i}x{j // 6}" for j in range(60)), "en", "t") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge(df).where("not kept").collect()} == {100 + i for i in range(5)} | {200 + i for i in range(5)}


LONG = "one two three four, five six seven eight, nine ten eleven twelve, red green blue black, cat dog cow hen, up down."


@pytest.mark.parametrize("rows, want", [
    ([(1, "a b\nc"), (2, "c\nd"), (3, None), (4, "")], {1: "a b\nc", 2: "d", 3: None, 4: ""}),
    ([(1, "x\nx\n\n\ny"), (2, " y \nz")], {1: "x\n\n\ny", 2: "z"}),
    ([(5, LONG), (6, LONG.replace("cat", "fox")), (7, LONG.replace(" up down.", "")), (8, "cat dog cow hen,")],
     {5: LONG, 6: "", 7: "", 8: "cat dog cow hen,"}),
    ([(5, LONG), (6, LONG.replace("cat", "fox").replace("five", "six"))],
     {5: LONG, 6: LONG.replace("cat", "fox").replace("five", "six")}),
    ([(5, LONG), (6, "Note, " + LONG)], {5: LONG, 6: ""}),
    ([(5, "Note , " + LONG), (6, LONG)], {5: "Note , " + LONG, 6: ""}),
    ([], {}),
])
def test_lines(spark, rows, want):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit(1))
    out = without_repeated_lines(df)
    assert out.columns == df.columns and {r.doc_id: r.text for r in out.collect()} == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def nearly_equal(a, b):
    def minor(parts, other, line):
        at = next((i for i, (x, y) in enumerate(zip(parts, other)) if x != y), min(len(parts), len(other)))
        return len(parts) < len(other) or len(parts) > 1 and len(parts[at]) * 5 <= len(line)

    for split in (str.split, lambda x: [c.strip() for c in re.split("[.,;:!?|]", x) if c.strip()]):
        x, y = split(a), split(b)
        if x and y and (x == y or distance(x, y) == 1 and minor(x, y, a) and minor(y, x, b)):
            return True
    return False


def test_lines_near_an_earlier_one_that_stays_are_repeats(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choice(["a", "bc", "def", "ghij,", "k.", "lm"]) for _ in range(rng.randint(1, 14)))
             for _ in range(150)]
    for _ in range(250):
        words = rng.choice(lines).split()
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = rng.choice([["new"], ["new,"], []])
        lines.append(" ".join(words) or "a")
    stay, want = [], set()
    for i, line in enumerate(lines):
        if line in stay or any(nearly_equal(line, x) for x in stay):
            want.add(i)
        else:
            stay.append(line)
    df = spark.createDataFrame([(i // 7, "\n".join(lines[i:i + 7])) for i in range(0, 400, 7)], "doc_id long, text string")
    got = {r.doc_id * 7 + at for r in repeated_lines(df).collect() for at in r.lines}
    assert got == want and 100 < len(want) < 390


def test_very_long_lines(spark):
    words = [f"w{i * i % 9973}" for i in range(64_000)]
    other = words[:30_000] + ["new"] + words[30_001:]
    far = words[:20_000] + ["new"] + words[20_001:50_000] + ["new"] + words[50_001:]
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate([words, other, far])], "doc_id long, text string")
    assert [(r.doc_id, r.lines) for r in repeated_lines(df).collect()] == [(1, [0])]
