"""Quality rules whose thresholds follow the data.

A few fixed rules reject texts that are bad anywhere. For the rest, what is
usual differs between languages and sources: each (language, source) group gets
quantile sketches of its measures, and a document is rejected when a measure
lies far outside its own group or its language: where much of a group is bad, the
group alone would call that usual. Sketches merge, so a language's come from its
groups, and those of new data can be added to those of old. All measures are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import SPACE, fresh, let, word_list
from pitwall.session import stored

#: Measures compared within a group and a language, each with the distance above
#: the upper quartile that is always allowed.
MEASURES = {"symbols_per_word": 0.3, "words_again": 0.2, "repeated_lines": 0.5,
            "capitals_share": 0.3, "word_length": 6.0}
#: Quartile distances above the upper quartile that are allowed as well.
SPREAD = 6.0
WINDOW = 8


def _covered(names: Column) -> Column:
    """Words covered by windows whose names occur more than once."""
    order = F.array_sort(F.transform(names, lambda x, i: F.struct(x.alias("name"), i.alias("at"))))
    again = let(order, lambda s: F.transform(
        F.filter(F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["name"] == x["name"]) | (F.get(s, i + 1)["name"] == x["name"]), x["at"])),
            lambda at: at.isNotNull()), lambda at: at))
    return let(F.array_sort(again), lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x))


def _repeat_words(words: Column) -> Column:
    names = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return (F.when(F.size(words) <= WINDOW, F.lit(0).cast("long"))
            .otherwise(let(names, lambda n: F.when(F.size(F.array_distinct(n)) == F.size(n), F.lit(0).cast("long"))
                           .otherwise(_covered(n)))))


def measures(text: Column) -> Column:
    """Counts of a text as one struct; all 0 for a null or blank text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return let(word_list(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_again"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines")))


def _shares(row: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return row.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "words_again": F.col("n_again") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / words})


def sketches(measured: DataFrame) -> DataFrame:
    """One row of mergeable quantile sketches for each language and source."""
    return measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])


def limits(groups: DataFrame) -> DataFrame:
    """The highest allowed value of each measure: the lower of the limits from a
    group's sketches and from those of its language."""
    def limit(name: str, slack: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return high + F.lit(SPREAD) * (high - low) + F.lit(slack)

    languages = (groups.groupBy(F.col("lang").alias("_of")).agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
                 .select("_of", *[limit(m, slack).alias(f"_{m}") for m, slack in MEASURES.items()]))
    return (groups.join(languages, F.col("lang").eqNullSafe(F.col("_of")))
            .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                    *[F.least(limit(m, slack), f"_{m}").alias(f"most_{m}") for m, slack in MEASURES.items()]))


def text_name(docs: DataFrame) -> Column:
    """Tells texts with the same id, or without one, from each other."""
    return F.xxhash64(docs["text"].cast("string"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text``,
    ``lang``, ``source``; others are ignored).

    ``base_failed``: under 20 words, or over 30 % of them in repeated 8-word
    windows. ``kept``: neither that nor far outside the document's group or language. Null
    languages and sources form groups of their own; a null text has no words
    and fails. Repeated rows are judged alike.
    """
    return _judged(docs).drop("text_name")


def _judged(docs: DataFrame) -> DataFrame:
    counts = docs.select("doc_id", text_name(docs).alias("text_name"), F.col("lang").cast("string").alias("lang"),
                         F.col("source").cast("string").alias("source"),
                         measures(F.col("text").cast("string")).alias("m")).select("doc_id", "text_name", "lang", "source", "m.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = _shares(stored(counts.withColumn("base_failed", failed), "measures"))
    usual = limits(stored(sketches(measured.where("not base_failed")), "sketches"))
    fits = F.lit(True)
    for m in MEASURES:
        fits &= F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    return (measured.join(usual, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & fits)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "text_name"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns. Of rows that
    share an id and a text all stay if one is good."""
    key, name = fresh(docs, "_id"), fresh(docs, "_text_name")
    good = (_judged(docs).where("kept")
            .select(F.col("doc_id").alias(key), F.col("text_name").alias(name)).distinct())
    return docs.join(good, docs["doc_id"].eqNullSafe(good[key]) & (text_name(docs) == good[name]), "left_semi")
