"""Groups of near-equal documents: an exact Jaccard join on word shingles.

Each document is a set of shingles, named by 64-bit hashes and ordered by
name. Two sets of sufficient similarity share at least ``l`` of the shingles
in their prefixes of ``n - overlap + l`` names, for every ``l``. A document
whose prefix holds names that many documents share, which would bring many
candidates, takes a longer prefix and a higher ``l``: large enough that at
least one of the ``l`` matches must be a rare name. So frequent lines and
passages bring no candidates, and no pair is lost. Only documents made almost
wholly of frequent shingles, such as large groups of near copies, are compared
through frequent names, and among themselves.

Equal sets are one class, compared once. Candidates that share a name are
gathered under one label and compared in blocks of bounded size: first their
prefixes, which tell how much two sets can share at most, then the whole sets of
those that may have a partner. A block returns links that connect what it found,
never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import among
from pitwall.llm.words import mix, slices, window_names, word_names
from pitwall.operators.graph import components
from pitwall.session import discarding, stored

#: Most shared prefix names that a document can ask for.
MOST_MATCHES = 16
#: A name is frequent when more classes than this have it in their prefixes.
FREQUENT = 20
#: Sets compared in one task at most, twice over.
BLOCK = 512
#: Steps of size between sets that are just similar enough.
STEPS = 4


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle names of each text; a text with fewer words
    than ``width`` is one shingle, one without words is the empty set."""
    names, starts = word_names([x.lower().split() for x in texts])
    grams = window_names(names, width)
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole, names[i:i + 1])
            yield whole


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any set similar enough."""
    return -(-percent * n // 100)


def _digest(shingles: np.ndarray) -> int:
    """Name of a whole set."""
    x = mix(shingles, shingles[::-1])
    return int(np.bitwise_xor.reduce(mix(shingles, np.roll(x, 1)))
               ^ np.uint64(len(shingles))) - (1 << 63)


def _signatures(width: int, percent: int, prefixes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            sets = list(shingle_sets(texts, width))
            out = {"doc_id": rows.column("doc_id"), "n": pa.array(map(len, sets), pa.int64()),
                   "class": pa.array([_digest(x) if len(x) else None for x in sets], pa.int64())}
            if prefixes:
                out["names"] = pa.array(
                    [x[:len(x) - least_overlap(len(x), percent) + MOST_MATCHES].view(np.int64)
                     for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(out)
    return run


def _labels(percent: int):
    """The labels under which each class is compared, from its prefix names
    that other classes have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, label, hot = [], [], []
            n_of = batch.column("n").to_numpy()
            hits = batch.column("hits")
            starts = np.asarray(hits.offsets)
            flat = hits.values
            at, df, lowest = (flat.field(k).to_numpy(zero_copy_only=False)
                              for k in ("at", "df", "lowest"))
            for i, n in enumerate(n_of):
                own = slice(starts[i], starts[i + 1])
                pos, frequent, low = at[own], df[own] > FREQUENT, lowest[own]
                overlap = least_overlap(int(n), percent)
                needed = np.arange(1, min(MOST_MATCHES, overlap) + 1)
                held = np.searchsorted(np.sort(pos[frequent]), n - overlap + needed)
                enough = np.flatnonzero(held < needed)
                if len(enough):
                    rare = np.unique(low[~frequent & (pos < n - overlap + needed[enough[0]])])
                    among = low[:0]
                else:
                    rare = np.unique(low[~frequent])
                    among = np.unique(low[frequent & (pos <= n - overlap)])
                row.append(np.full(len(rare) + len(among), i))
                label += [rare, among]
                hot += [np.zeros(len(rare), bool), np.ones(len(among), bool)]
            if row:
                take = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_pydict(
                    {"class": batch.column("class").take(take), "n": batch.column("n").take(take),
                     "doc_id": batch.column("doc_id").take(take),
                     "label": pa.array(np.concatenate(label), pa.int64()),
                     "hot": pa.array(np.concatenate(hot))})
    return run


def _members(width: int):
    """Each document's set, once for every block in which it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text", 1_000_000):
            ids, wanted = rows.column("doc_id").to_pylist(), rows.column("groups").to_pylist()
            out: dict[str, list] = {k: [] for k in _MEMBER.names}
            size = 0
            for doc, groups, shingles in zip(ids, wanted, shingle_sets(texts, width)):
                if not len(shingles):
                    continue
                # 32 bits tell the shingles of two documents apart.
                name, data = _digest(shingles), np.unique(shingles.astype(np.uint32)).tobytes()
                for g in groups:
                    if g["class"] != name:  # another row under the same id
                        continue
                    own = name % g["blocks"]
                    for other in range(g["blocks"]):
                        for k, v in (("label", g["label"]), ("hot", g["hot"]), ("i", min(own, other)),
                                     ("j", max(own, other)), ("doc_id", doc), ("block", own),
                                     ("shingles", data)):
                            out[k].append(v)
                    size += len(data) * g["blocks"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pydict(out, schema=_MEMBER)
                        out, size = {k: [] for k in out}, 0
            if out["i"]:
                yield pa.RecordBatch.from_pydict(out, schema=_MEMBER)
    return run


_MEMBER = pa.schema([("label", pa.int64()), ("hot", pa.bool_()), ("i", pa.int64()), ("j", pa.int64()),
                     ("doc_id", pa.int64()), ("block", pa.int64()), ("shingles", pa.binary())])


def promising(prefixes: list[np.ndarray], sizes: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar enough to another one, judged by the smallest
    names of each. Names below both sets' last known one are known in full; of
    the others two sets share no more than the smaller has. ``apart``: as for
    :func:`linked`."""
    order = np.argsort(sizes, kind="stable")
    sizes, prefixes, apart = sizes[order], [prefixes[i] for i in order], apart[order]
    last = np.array([x[-1] for x in prefixes])
    starts = np.concatenate([[0], np.cumsum([len(x) for x in prefixes])])
    flat = np.concatenate(prefixes)
    _, name = np.unique(flat, return_inverse=True)
    mark, found = np.zeros(name.max() + 1, np.int32), np.zeros(len(sizes), bool)
    cross = len(np.unique(apart)) > 1
    for i in range(len(sizes) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        rest = slice(i + 1, end)
        if end <= i + 1 or (found[i] and found[rest].all()):
            continue
        others, each = slice(starts[i + 1], starts[end]), starts[rest] - starts[i + 1]
        own = name[starts[i]:starts[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[name[others]], each)
        mark[own] = 0
        unknown = np.minimum(sizes[i] - np.searchsorted(prefixes[i], np.minimum(last[i], last[rest])),
                             sizes[rest] - np.add.reduceat((flat[others] < last[i]).astype(np.int64), each))
        most = shared + unknown
        near = (100 * most >= percent * (sizes[i] + sizes[rest] - most)) & ~(cross & (apart[rest] == apart[i]))
        found[i] |= near.any()
        found[rest] |= near
    out = np.zeros(len(sizes), bool)
    out[order] = found
    return out


def _promising(percent: int):
    def run(group: pa.Table) -> pa.Table:
        members = group.select(["class", "doc_id", "label", "hot"])
        if len(group) < 2:
            return members.slice(0, 0)
        prefixes = [np.array(x, np.int32).view(np.uint32) for x in group.column("prefix").to_pylist()]
        return members.filter(pa.array(promising(prefixes, group.column("n").to_numpy(),
                                                 group.column("block").to_numpy(), percent)))
    return run


def _blocks(labels: DataFrame) -> DataFrame:
    """The number of blocks for each label that several classes have."""
    return (labels.groupBy("label", "hot").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
            .withColumn("blocks", F.ceil(F.col("size") / BLOCK)))


def _needed(labels: DataFrame) -> DataFrame:
    """``class``, ``doc_id`` and ``group`` (``size``, ``hot``, ``label``, ``blocks``)
    of each comparison to make. A label whose classes all have one larger label as
    their largest is left out: they meet there."""
    groups = (labels.join(_blocks(labels), ["label", "hot"]).groupBy("class", "doc_id")
              .agg(F.collect_list(F.struct("size", "hot", "label", "blocks")).alias("groups"))
              .select("class", "doc_id", F.array_max("groups").alias("largest"), F.explode("groups").alias("group")))
    needed = (groups.groupBy("group").agg(F.min("largest").alias("a"), F.max("largest").alias("b"))
              .where("a <> b or a = group").select("group"))
    return groups.join(needed, "group")


def linked(sets: list[np.ndarray], apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that are similar enough, as many as are needed to
    connect what all links connect. ``apart``: numbers; when there are two,
    only sets with different ones are compared."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets, apart = sizes[order], [sets[i] for i in order], apart[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(flat.max() + 1, np.int32)
    group, found, cross = np.arange(len(sets)), [], len(np.unique(apart)) > 1
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        if last <= i + 1:
            continue
        rest = np.arange(i + 1, last)
        if not ((group[rest] != group[i]) & ~(cross & (apart[rest] == apart[i]))).any():
            continue
        own = flat[starts[i]:starts[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[flat[starts[i + 1]:starts[last]]], starts[i + 1:last] - starts[i + 1])
        mark[own] = 0
        near = 100 * shared.astype(np.int64) >= percent * (sizes[i] + sizes[rest] - shared)
        for j in rest[near & ~(cross & (apart[rest] == apart[i]))]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_pylist()
        found = [] if len(ids) < 2 else linked(
            [np.frombuffer(x, np.uint32) for x in group.column("shingles").to_pylist()],
            group.column("block").to_numpy(), percent)
        return pa.table({"src": pa.array([ids[a] for a, _ in found], pa.int64()),
                         "dst": pa.array([ids[b] for _, b in found], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``
    (columns ``doc_id`` and ``text``; others are ignored).

    Two documents link when their sets of ``width``-word shingles, ASCII
    letters in lower case, have a Jaccard similarity of at least ``percent``
    percent. ``component_id`` is the smallest id reachable by links. A null or
    blank text has no shingles and links with nothing; a null id as well. Of
    rows that repeat an id each gets its own component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Only the class and component of each set outlive the comparison.
    with discarding(docs.sparkSession) as keep:
        joined = keep(_components(docs, width, percent), "components")
    return (docs.mapInArrow(_signatures(width, percent, False), "doc_id long, n long, class long")
            .join(joined, "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def _shared_names(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prefix names that several classes have: one row for each class and name, and one for
    each name (``df`` classes, ``lowest`` of them). Most names occur once. Their short hashes
    tell most of these, so that few whole rows are shuffled."""
    names = (classes.select("class", "doc_id", "n", F.posexplode("names").alias("at", "name"))
             .withColumn("short", F.hash("name")))
    again = stored(names.groupBy("short").count().where("count > 1").select("short"), "again")
    names = among(names, again, "short").drop("short")
    return names, stored(names.groupBy("name").agg(F.count(F.lit(1)).alias("df"), F.min("class").alias("lowest"))
                         .where("df > 1"), "names")


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``component_id`` of every ``class`` of equal sets."""
    classes = stored(
        docs.mapInArrow(_signatures(width, percent, True),
                        "doc_id long, n long, class long, names array<long>")
        .where("class is not null and doc_id is not null").groupBy("class")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("names").alias("names")),
        "classes")
    names, shared = _shared_names(classes)
    labels = stored(
        names.join(shared, "name").groupBy("class", "doc_id", "n")
        .agg(F.collect_list(F.struct("at", "df", "lowest")).alias("hits"))
        .mapInArrow(_labels(percent), "class long, n long, doc_id long, label long, hot boolean"), "labels")
    # Sets that can be similar enough differ by at most ``STEPS`` steps in size. Who
    # has no partner of such a size under a label needn't be compared there.
    step = F.floor(F.log(F.col("n")) / (1.0001 * math.log(100 / percent) / STEPS))
    sized = labels.withColumn("step", F.explode(F.sequence(step, step + STEPS)))
    paired = sized.groupBy("label", "hot", "step").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    labels = stored(sized.join(paired, ["label", "hot", "step"]).drop("n", "step").distinct(), "labels")
    # The upper halves of names have the order of the names.
    prefixes = classes.select("class", "n", F.transform("names", lambda x: F.shiftright(x, 32).cast("int")).alias("prefix"))
    met = (labels.join(_blocks(labels), ["label", "hot"]).join(prefixes, "class")
           .withColumn("block", F.pmod("class", "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    labels = stored(met.groupBy("label", "hot", "i", "j").applyInArrow(
        _promising(percent), "class long, doc_id long, label long, hot boolean").distinct(), "labels")
    wanted = (_needed(labels).groupBy("doc_id")
              .agg(F.collect_list(F.struct("class", "group.label", "group.hot", "group.blocks")).alias("groups")))
    links = (among(docs, labels, "doc_id").join(wanted, "doc_id")
             .mapInArrow(_members(width), "label long, hot boolean, i long, j long, doc_id long, "
                                          "block long, shingles binary")
             .groupBy("label", "hot", "i", "j").applyInArrow(_compare(percent), "src long, dst long"))
    # Stored first: the sets that were shuffled for it needn't lie on disk any longer.
    found = components(stored(links, "links"))
    return (classes.select("class", F.col("doc_id").alias("id")).join(found, "id", "left")
            .select("class", F.coalesce("label", "id").alias("component_id")))
