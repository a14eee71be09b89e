"""Broadcasts behind a checked size.

A relation is broadcast only when its row count has a proven bound (for
example one row per circuit, bounded by the circuits table) and that bound
is under ``max_rows``. Beyond it the plan keeps Spark's own choice: a
shuffled join, which adaptive execution may still turn into a broadcast
from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, bound_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when ``bound_rows`` (an upper bound of its
    rows) is at most ``max_rows``; otherwise ``df`` unchanged."""
    return F.broadcast(df) if bound_rows <= max_rows else df
