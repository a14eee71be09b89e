"""Iterative graph computations as repeated joins and aggregations.

Each iteration is a bounded join plus a partial aggregation. Every round's
state is written to the shared checkpoint folder, so the plan of the next
round starts from stored data: the lineage stays one round deep and a lost
executor costs at most one round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from pitwall.operators.bounded import broadcast_bounded


def components(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every node of ``edges`` (columns ``src``, ``dst``):
    ``label`` is the smallest id reachable from ``id``.

    Alternating star contraction: first every neighbour above a node, then
    every neighbour below it, is linked to the smallest neighbour instead.
    Paths shorten by a constant factor each time, so a long chain takes a few
    rounds, and no round holds more edges than the one before. Runs until a
    round changes nothing. Self-loops and repeated edges do no harm; nodes
    without an edge to another node are not returned.
    """
    src, dst = F.col("src"), F.col("dst")
    links = (edges.where(src != dst)
             .select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
             .distinct().checkpoint(eager=True))
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(dst.alias("src"), src.alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("_m"))
        up = (both.join(lowest, "src").where(dst > src)
              .select(dst.alias("src"), F.least("src", "_m").alias("dst")).distinct())
        lowest = up.groupBy("src").agg(F.min("dst").alias("_m"))
        down = (up.join(lowest, "src")
                .select(F.explode(F.array(F.struct(src.alias("src"), F.col("_m").alias("dst")),
                                          F.struct(dst.alias("src"), F.col("_m").alias("dst"))))
                        .alias("e")).select("e.src", "e.dst").where(src != dst).distinct())
        links = down.checkpoint(eager=True)
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(src.alias("id"), dst.alias("label")).unionByName(
        links.select(dst.alias("id"), dst.alias("label")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table without repeats."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.sum(F.xxhash64("dst", "src") % 1_000_003)).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``id``) with the smallest id of its component;
    a node without edges is its own component."""
    return (nodes.select("id").join(components(edges), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


#: Earlier rounds that the scores of the next one are mixed from.
MIXED_ROUNDS = 4


def _mix(products: np.ndarray, along: np.ndarray) -> np.ndarray:
    """How far to go towards each earlier round, so that the remaining change is smallest:
    least squares by the ``products`` of differences and their products ``along`` the last change."""
    scale = 1.0 / np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    return np.linalg.lstsq(products * np.outer(scale, scale), along * scale, rcond=1e-12)[0] * scale


def beat_rank(entries: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-12, max_rounds: int = 300) -> DataFrame:
    """PageRank over the graph "finished behind" of every race, computed
    without materialising a single pair of entrants.

    ``entries``: ``race_id``, ``node``, ``order`` (lower is better). Within
    a race each entrant points at every entrant ahead of it with weight 1.
    An entrant's inflow from a race is the sum of ``score / out_weight``
    over the entrants behind it: a running sum from the last place up. The
    rows are stored in that order once. Dangling mass and teleport are spread
    evenly; scores sum to 1.

    Each round starts from a mix of the rounds before that leaves the least change
    (Anderson acceleration), which takes about a third of the rounds of plain
    repetition. A round that moves more than the one before forgets them.
    """
    race = Window.partitionBy("race_id")
    from_last = race.orderBy(F.desc("order"))
    e = (entries.select("race_id", "node", "order").repartition("race_id")
         .withColumn("_ahead", F.count(F.lit(1)).over(race.orderBy("order")
                                                      .rangeBetween(Window.unboundedPreceding, -1)))
         .sortWithinPartitions("race_id", F.desc("order"))
         .persist(StorageLevel.MEMORY_AND_DISK))
    out_w = (e.groupBy("node").agg(F.sum("_ahead").cast("double").alias("_w"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    n = out_w.count()
    behind = from_last.rangeBetween(Window.unboundedPreceding, -1)
    # Scores are _t plus one shared shift, so twice the change of _t bounds their change.
    state, shift = out_w.select("node", "_w", F.lit(0.0).alias("_t")), 1.0 / max(n, 1)
    past: list[int] = []
    totals: dict[int, float] = {}
    moved = float("inf")
    for k in range(max_rounds):
        x = broadcast_bounded(
            state.select("node", F.when(F.col("_w") > 0, (F.col("_t") + F.lit(shift)) / F.col("_w"))
                         .otherwise(F.lit(0.0)).alias("_x")), n)
        inflow = (e.join(x, "node")
                  .withColumn("_in", F.coalesce(F.sum("_x").over(behind), F.lit(0.0)))
                  .groupBy("node").agg(F.sum("_in").alias("_in")))
        new = F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        state = (state.join(inflow, "node", "left")
                 .select("node", "_w", new.alias(f"_t{k}"), (new - F.col("_t")).alias(f"_step{k}"),
                         *[f"{c}{i}" for i in past for c in ("_t", "_step")])
                 .checkpoint(eager=True))
        step, before = F.col(f"_step{k}"), moved
        away = [step - F.col(f"_step{i}") for i in past]
        totals[k], moved, *sums = [v or 0.0 for v in state.agg(
            F.sum(f"_t{k}"), F.sum(F.abs(step)), *[F.sum(a * b) for a in away for b in [step, *away]]).first()]
        if 2.0 * moved < tolerance:
            break
        if moved > before:
            past, sums = [], []
        mixed, total = F.col(f"_t{k}"), totals[k]
        if past:
            products = np.array(sums).reshape(len(past), -1)
            for i, share in zip(past, _mix(products[:, 1:], products[:, 0]).tolist()):
                mixed = mixed - F.lit(share) * (F.col(f"_t{k}") - F.col(f"_t{i}"))
                total -= share * (totals[k] - totals[i])
        past = [*past, k][-MIXED_ROUNDS:]
        state = state.select("node", "_w", mixed.alias("_t"), *[f"{c}{i}" for i in past for c in ("_t", "_step")])
        shift = (1.0 - total) / n
    else:
        raise RuntimeError(f"scores still move by {moved} after {max_rounds} rounds")
    e.unpersist()
    out_w.unpersist()
    return state.select("node", (F.col(f"_t{k}") + F.lit((1.0 - totals[k]) / max(n, 1))).alias("score"))
