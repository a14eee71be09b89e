"""Column helpers that the DataFrame-only operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than these.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Places in the filter of :func:`among`; it has a row for 64 of them.
FILTER_BITS = 1 << 26


def among(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, so that a join
    with ``wanted`` needn't shuffle them. The filter has at most ``FILTER_BITS / 64``
    rows, however many keys there are; the more there are, the more rows pass."""
    word, bits = fresh(rows, "_word"), fresh(rows, "_bits")
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    bit = (place % 64).cast("int")
    known = (wanted.select(F.floor(place / 64).alias(word),
                           F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias(bits))
             .groupBy(word).agg(F.bit_or(bits).alias(bits)))
    return (rows.withColumn(word, F.floor(place / 64)).join(F.broadcast(known), word)
            .where(F.getbit(bits, bit) == 1).select(*rows.columns))
