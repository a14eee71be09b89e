"""Importance resampling: choosing the texts that look most like good ones.

Two generative models count hashed words and word pairs: one over all texts, one
over texts labelled good. A text's importance is the ratio of its likelihoods
under the two. Gumbel noise on the logarithm turns
the choice of the highest values into sampling without replacement in proportion to
importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.mixing import cuts
from pitwall.llm.words import mix, slices, word_names
from pitwall.session import stored

#: Hashed n-grams that the models tell apart.
FEATURES = 1 << 16


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts in a row, and the text that each is from. A word
    counts by itself and with the word before it."""
    names, starts = word_names([x.split() for x in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    same = np.flatnonzero(text[1:] == text[:-1])
    grams = np.append(names, mix(names[same], names[same + 1]))
    return (grams & np.uint64(FEATURES - 1)).astype(np.int64), np.append(text, text[same])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, good = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for rows, texts in slices(batches, "text"):
        grams, text = _grams(texts)
        every += np.bincount(grams, minlength=FEATURES)
        chosen = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
        good += np.bincount(grams[chosen[text]], minlength=FEATURES)
    some = np.flatnonzero(every)
    yield pa.RecordBatch.from_pydict({"feature": some, "every": every[some], "good": good[some]})


def _score(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            grams, text = _grams(texts)
            n = np.bincount(text, minlength=len(texts))
            total = np.bincount(text, ratio[grams], minlength=len(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_grams": pa.array(n, pa.int64()),
                                              "log_ratio": pa.array(total, pa.float64())})
    return run


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, examples: int = 20_000,
             seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_grams``, ``log_ratio``, ``value`` (with noise) and ``kept``
    of every row of ``docs`` (``doc_id``, ``text``).

    The good texts are those that ``labels`` (``doc_id``, ``quality``, ``toxic``)
    calls good and not toxic, at most ``examples`` of them, chosen by a hash. All
    texts count for the other model. ``share`` of all rows are kept, by default
    the share of labelled rows that are good and not toxic, or all without labels.
    A text without words has the ratio 0 and is never kept; nor is a row without
    an id. Rows that repeat an id draw the same noise.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = F.expr("coalesce(quality = 1 and coalesce(toxic, 0) = 0, false)")
    good = (labels.where(wanted).where("doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).withColumn("good", F.lit(True)))
    if share is None:
        share = labels.agg(F.avg(wanted.cast("double"))).first()[0]
        share = 1.0 if share is None else share
    counts = (docs.join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_count, "feature long, every long, good long")
              .groupBy("feature").agg(F.sum("every"), F.sum("good")))
    model = np.ones((FEATURES, 2))
    for feature, every, chosen in counts.collect():  # at most FEATURES rows
        model[feature] += every, chosen
    ratio = np.log(model[:, 1] / model[:, 1].sum()) - np.log(model[:, 0] / model[:, 0].sum())
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    scored = stored(docs.mapInArrow(_score(ratio), "doc_id long, n_grams long, log_ratio double")
                    .withColumn("value", F.col("log_ratio") - F.log(-F.log(uniform))), "scores")
    order = 0.5 - F.atan(F.col("value") / 100) / float(np.pi)
    fit = (F.col("n_grams") > 0) & F.col("doc_id").isNotNull()
    rows = scored.where(fit).select(F.lit(0).alias("part"), order.alias("draw"), "doc_id", F.lit(1).alias("size"))
    n = scored.count()
    last = cuts(rows, docs.sparkSession.range(1).select(F.lit(0).alias("part"), F.lit(share * n).alias("budget"))).first()
    chosen = F.lit(False) if last is None else fit & (
        (order < last["last_draw"]) | ((order == last["last_draw"]) & (F.col("doc_id") <= last["last_id"])))
    return scored.withColumn("kept", F.coalesce(chosen, F.lit(False)))
