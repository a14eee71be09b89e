"""Removal of lines that an earlier line equals or nearly equals.

A line is read as a list of parts, once of words and once of clauses. Two lines are
nearly equal when the edit distance of either list is at most one: one part is put in,
taken out or replaced, and makes up at most a fifth of its line. Lines are judged in the
order of documents and lines, each against the earlier ones that stay.

A line's deletion neighbourhood has a hashed key for each part that can go, so nearly
equal lines have a key in common. The texts of lines with a common key are compared
before either is judged. Most lines resemble no other. Nearly equal lines begin or end
with the same half, so only lines that share a half with a different line get a
neighbourhood, and of equal lines only the first. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import among, fresh, let, word_list
from pitwall.session import discarding, stored

#: Marks between clauses. They don't count when clauses are compared.
CLAUSE_END = "[.,;:!?|]"
#: The part of a line that may differ, as one in so many.
PART = 5
#: Sums of hashes stay below 2 to the 60th.
_MASK = (1 << 60) - 1
#: Running sums are taken over so many parts at a time.
_BLOCK = 128


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def _clauses(line: Column) -> Column:
    return F.array_remove(F.transform(F.split(line, CLAUSE_END), _trimmed), "")


def _halves(parts: Column) -> Column:
    """Hashes of which two lists with an edit distance of one share at least one.

    A list of n parts can be near one of as many, of one more or of one less. For
    either pair of lengths, cut the shorter list in halves: the part that differs lies
    in one, and both lists begin or end with the other.
    """
    def both(parts: Column, n: Column) -> list[Column]:
        half = F.floor(n / 2).cast("int")
        end = F.greatest(n - half, F.lit(1))
        return [F.xxhash64(F.lit("begins"), n, F.slice(parts, 1, F.greatest(half, F.lit(1)))),
                F.xxhash64(F.lit("ends"), n, F.slice(parts, F.size(parts) - end + 1, end))]

    return let(parts, lambda p: F.when(F.size(p) > 1, F.array(*both(p, F.size(p)), *both(p, F.size(p) - 1)))
               .when(F.size(p) == 1, F.array(*both(p, F.size(p)))).otherwise(F.array().cast("array<bigint>")))


def _of_words(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-2))


def _of_clauses(hashed: Column) -> Column:
    return hashed.bitwiseOR(F.lit(1))


def marks(line: Column) -> Column:
    """Hashes of which nearly equal lines share one. Those of words are even, those of
    clauses odd."""
    return F.array_distinct(F.concat(F.transform(_halves(word_list(line)), _of_words),
                                     F.transform(_halves(_clauses(line)), _of_clauses)))


def _sums_before(values: Column) -> Column:
    """For each value the sum of those before it, and at last the sum of all. Blocks are
    summed alone and then moved by what comes before them, as each step of a sum copies
    the list that it extends."""
    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(
            sums, F.array((F.element_at(sums, -1) + x).bitwiseAND(F.lit(_MASK)))))

    def blocks(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK)),
                           lambda at: running(F.slice(values, at, _BLOCK)))

    return let(let(values, blocks), lambda b: let(running(F.transform(b, lambda x: F.element_at(x, -1))), lambda before: F.concat(
        F.flatten(F.transform(b, lambda x, i: F.transform(
            F.slice(x, 1, F.size(x) - 1), lambda s: (s + F.get(before, i)).bitwiseAND(F.lit(_MASK))))),
        F.array(F.element_at(before, -1)))))


def _variants(parts: Column, size: Column) -> Column:
    """Keys of the list without each minor part, and of the list itself for each place
    where a part could be put in. The place is part of the key.

    A part's hash depends on its place. Without part i, those before it keep their
    places and those after it move up by one: ``here`` and ``up`` are the hashes for
    both. Sums of ``here`` before a part and of ``up`` behind it give all variants.
    """
    hashed = let(size, lambda size: F.transform(parts, lambda w, i: F.struct(
        F.xxhash64(w, i).bitwiseAND(F.lit(_MASK)).alias("here"), F.xxhash64(w, i - 1).bitwiseAND(F.lit(_MASK)).alias("up"),
        (F.length(w) * PART <= size).alias("minor"))))
    sums = let(hashed, lambda h: F.struct(
        h.alias("parts"), _sums_before(F.transform(h, lambda p: p["here"])).alias("here"),
        _sums_before(F.transform(h, lambda p: p["up"])).alias("up")))
    return let(sums, lambda s: F.when(F.size(s["parts"]) == 0, F.array().cast("array<bigint>")).otherwise(F.concat(
        F.filter(F.transform(s["parts"], lambda p, i: F.when(p["minor"] & (F.size(s["parts"]) > 1), F.xxhash64(
            (F.get(s["here"], i) + F.element_at(s["up"], -1) - F.get(s["up"], i + 1)).bitwiseAND(F.lit(_MASK)), i))),
            lambda key: key.isNotNull()),
        F.transform(F.sequence(F.lit(0), F.size(s["parts"])), lambda i: F.xxhash64(F.element_at(s["here"], -1), i)))))


def within_one(a: Column, b: Column) -> Column:
    """Whether two lists have an edit distance of at most one."""
    def alike(a: Column, b: Column) -> Column:
        at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(at == 0, F.size(a)).otherwise(at - 1)

    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return longer - F.least(alike(a, b) + alike(F.reverse(a), F.reverse(b)), shorter) <= 1


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``content`` of every line that isn't blank."""
    return (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"),
                    F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "content"))
            .select("doc_id", "line", _trimmed(F.col("content")).alias("content")).where("content <> ''"))


def _earliest(keys: DataFrame, *by: str) -> DataFrame:
    """The place (``first``, ``at``) of the earliest line of each key that several
    rows have."""
    place = (F.col("doc_id").cast("decimal(20,0)") * F.lit(10 ** 10).cast("decimal(11,0)") + F.col("line")
             ).cast("decimal(32,0)")
    return (keys.groupBy(*by).agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(*by, F.floor(F.col("place") / 10 ** 10).cast("long").alias("first"), "place")
            .select(*by, "first", (F.col("place") - F.col("first").cast("decimal(20,0)") * 10 ** 10)
                    .cast("int").alias("at")))


def _with_earliest(keys: DataFrame, label: str, *by: str) -> DataFrame:
    """Rows whose key another line has too, with the place of the earliest."""
    return keys.join(stored(_earliest(keys, *by), label).hint("shuffle_hash"), list(by))


_LEADS = "(doc_id = `first` and line = `at`)"


def _copies_and_alike(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that equal an earlier one, and those of the others that share a mark with
    another line, with the kinds of such marks: 1 for words, 2 for clauses, 3 for both."""
    with discarding(docs.sparkSession) as keep:
        marked = stored(_lines(docs).select("doc_id", "line", F.xxhash64("content").alias("a"), F.hash("content").alias("b"),
                                            marks(F.col("content")).alias("marks")), "marks")
        copies = keep(_with_earliest(marked.select("doc_id", "line", "a", "b"), "copied", "a", "b")
                      .where(f"not {_LEADS}").select("doc_id", "line"), "copies")
        single = (marked.select("doc_id", "line", "marks").join(copies, ["doc_id", "line"], "left_anti")
                  .select("doc_id", "line", F.explode("marks").alias("mark")))
        shared = stored(single.groupBy("mark").count().where("count > 1").select("mark"), "shared")
        alike = keep(single.join(shared.hint("shuffle_hash"), "mark", "left_semi").groupBy("doc_id", "line")
                     .agg(F.bit_or(F.col("mark").bitwiseAND(F.lit(1)).cast("int") + 1).alias("kinds")), "alike")
    return copies, alike


def _nearly_equal(docs: DataFrame, alike: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``line`` of lines that are nearly equal to all others with
    the key."""
    with discarding(docs.sparkSession) as keep:
        texts = stored(among(_lines(docs), alike, "doc_id", "line").join(alike, ["doc_id", "line"]), "texts")
        none, content = F.array().cast("array<bigint>"), F.col("content")
        keys = stored(texts.select("doc_id", "line", F.explode(F.concat(
            F.when(F.col("kinds") != 2, F.transform(_variants(word_list(content), F.length(content)), _of_words)).otherwise(none),
            F.when(F.col("kinds") != 1, F.transform(_variants(_clauses(content), F.length(content)), _of_clauses)).otherwise(none)
        )).alias("key")), "variants")
        met = stored(_with_earliest(keys, "first", "key"), "met")
        # Lines with a key in common are equal but for the part at its place, so each need
        # only be compared with the first.
        pairs = (met.where(f"not {_LEADS}").select("doc_id", "line", "first", "at", F.col("key").bitwiseAND(F.lit(1)).alias("kind"))
                 .distinct().join(texts.drop("kinds"), ["doc_id", "line"])
                 .join(texts.select(F.col("doc_id").alias("first"), F.col("line").alias("at"), F.col("content").alias("other")),
                       ["first", "at"]))
        near = pairs.where(F.when(F.col("kind") == 0, within_one(word_list(content), word_list(F.col("other"))))
                           .otherwise(within_one(_clauses(content), _clauses(F.col("other")))))
        true = met.withColumn("kind", F.col("key").bitwiseAND(F.lit(1))).join(
            near.select("doc_id", "line", "first", "at", "kind"), ["doc_id", "line", "first", "at", "kind"], "left_semi")
        return keep(true.select("key", "doc_id", "line").union(met.where(_LEADS).select("key", "doc_id", "line")), "near")


def _near_kept(near: DataFrame) -> list[DataFrame]:
    """Lines that are nearly equal to an earlier one that stays.

    A line that is the first of all its keys stays, and the others with these keys go.
    What is left is judged again, until every line is; a round more is needed only where
    a line resembles one that went and none that stayed.
    """
    gone: list[DataFrame] = []
    while not near.isEmpty():
        met = stored(_with_earliest(near, "first", "key"), "met")
        stays = met.groupBy("doc_id", "line").agg(F.bool_and(F.expr(_LEADS)).alias("stays")).where("stays")
        goes = met.where(f"not {_LEADS}").join(stays.select(F.col("doc_id").alias("first"), F.col("line").alias("at")),
                                       ["first", "at"], "left_semi")
        gone.append(stored(goes.select("doc_id", "line").distinct(), "gone"))
        near = stored(met.join(stays, ["doc_id", "line"], "left_anti").join(gone[-1], ["doc_id", "line"], "left_anti")
                      .select("key", "doc_id", "line"), "open")
    return gone


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers, from 0, of a document's lines
    that repeat an earlier line, in order of ``doc_id`` and line. Blank lines
    and rows without an id never count. Lines can be of any length."""
    with discarding(docs.sparkSession) as keep:
        gone, alike = _copies_and_alike(docs)
        for more in _near_kept(_nearly_equal(docs, alike)):
            gone = gone.union(more)
        return keep(gone.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rid of lines that repeat an earlier one. Other
    columns stay. A null text stays null; a text whose lines all repeat becomes
    empty. Rows that share an id lose the same line numbers."""
    id_, cut = fresh(docs, "_id"), fresh(docs, "_cut")
    gone = repeated_lines(docs).select(F.col("doc_id").alias(id_), F.col("lines").alias(cut))
    left = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut)), lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(gone, docs["doc_id"] == gone[id_], "left")
    return joined.select(*[F.when(F.col(cut).isNull(), F.col("text")).otherwise(left).alias("text")
                           if c == "text" else docs[c] for c in docs.columns])
