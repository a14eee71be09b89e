"""Chat logs to training texts.

A chat that was logged after every turn appears many times, each time a little
longer. Each conversation gets a rolling hash of its turns; one whose last hash
is also an inner hash of another is a snapshot of that other and goes. Of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest

from pitwall.session import stored


@F.pandas_udf(ArrayType(LongType()))
def rolling(turns: pd.Series) -> pd.Series:
    """Hashes of every beginning of a row of turn hashes, shortest first."""
    def roll(hashes: Sequence[int]) -> list[int]:
        out, last = [], b""
        for h in hashes:
            name = xxh3_64_intdigest(last + int(h).to_bytes(8, "little", signed=True))
            last = name.to_bytes(8, "little")
            out.append(name - (1 << 63))
        return out
    return turns.map(roll)


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``messages`` (``role``, ``text``) and
    ``n_snapshots`` of each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``) that is no beginning of another.

    ``n_snapshots``: how many equal conversations it stands for. Turns are in
    order of ``turn``, nulls first; a turn logged twice counts once. A null role
    or text is kept as null and differs from an empty one. Turns without a
    ``conv_id`` are left out.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    chats = (said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .withColumn("names", rolling(F.transform("turns", lambda t: F.xxhash64(
                 t["role"], t["role"].isNull(), t["text"], t["text"].isNull())))))
    chats = stored(chats.withColumn("name", F.element_at("names", -1)), "chats")
    kept = chats.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots"))
    inner = chats.select(F.explode(F.slice("names", F.lit(1), F.size("names") - 1)).alias("name")).distinct()
    return (chats.join(kept.join(inner, "name", "left_anti").drop("name"), "conv_id")
            .select("conv_id", F.size("turns").alias("n_turns"), "n_snapshots",
                    F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("messages")))


def rendered(chats: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``chats`` with ``text``: each message between ``start`` with its role
    and ``end``. The two marks are broken up where they occur in a message, so
    that no message can pose as another turn. A null role is ``unknown``, a null
    text is empty."""
    def safe(text):
        for mark in (start, end):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return text

    def one(message):
        return F.concat(F.lit(start), safe(F.coalesce(message["role"], F.lit("unknown"))), F.lit("\n"),
                        safe(F.coalesce(message["text"], F.lit(""))), F.lit(f"{end}\n"))
    return chats.withColumn("text", F.array_join(F.transform("messages", one), ""))
