"""Groups of documents that share most of their word shingles, found with an LSH forest of MinHash signatures.

Each distinct set of shingles has a signature of minima under many hash
functions; two sets agree on a minimum as often as they share shingles.  Every
order of the forest sorts the signatures by other minima first, so similar sets
stand side by side in most orders.  A region is what shares the first
``DEPTH`` minima of an order.

How deep a region is searched depends on how crowded it is.  One that fits in a
task is opened at its least depth, and its members are compared.  In a larger one,
neighbours in sorted order come first, which share the longest beginnings; this
links most of a crowd of near copies at a cost per document, and only where
several groups remain are members of different groups compared.  Links count
only when confirmed on the full sets.  Two sets at the least similarity share no region with a
chance under one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.grouped import slices_by_key
from quarry.llm.text import spaced_words, texts
from quarry.operators import connected_components
from quarry.session import checkpointed

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
ORDERS = 16
DEPTH = 3
MINIMA = ORDERS * DEPTH
NEIGHBOUR_ORDERS = 4
SPREAD = 5.0  # standard deviations by which a signature may underrate a pair
BLOCK_SETS = 2_000  # sets of a region compared at once with as many others
BLOCK_SHINGLES = 2_000_000

_BYTES = 4  # of each minimum
_PLACES = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * 2 + 1
_FACTORS = np.random.default_rng(6).integers(0, 1 << 63, MINIMA, np.uint64) * 2 + 1


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    words = spaced_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    runs = np.zeros(count, np.uint64)
    for place in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * _PLACES[place % SHINGLE_WORDS] + hashes[place : place + count]
    runs = (runs ^ (runs >> np.uint64(32))) * _PLACES[0]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(found: np.ndarray) -> bytes:
    """The set's minima, most telling bytes first."""
    least = np.full(MINIMA, ~np.uint64(0))
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096]
        for i, factor in enumerate(_FACTORS):
            least[i] = min(least[i], (part * factor).min())
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _marked(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``row_hash``, ``n_shingles``, ``node`` (the set's digest, null if it is empty) and its ``minima``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, minima = [], [], []
            for text in texts(batch):
                found = shingles(text, width)
                sizes.append(len(found))
                nodes.append(xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
                minima.append(signature(found) if len(found) else None)
            columns = [batch.column("doc_id"), batch.column("row_hash"), pa.array(sizes, pa.int64())]
            columns += [pa.array(nodes, pa.int64()), pa.array(minima, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_hash", "n_shingles", "node", "minima"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row_hash long, n_shingles long, node long, minima binary"
    return _rows(docs).mapInArrow(hashed, schema)


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))


def _region(order: int) -> Column:
    return F.xxhash64(F.lit(order), F.substring("minima", order * DEPTH * _BYTES + 1, DEPTH * _BYTES))


def _turned(order: int) -> Column:
    """The minima beginning with those of ``order``."""
    start = order * DEPTH * _BYTES
    return F.concat(F.substring("minima", start + 1, MINIMA * _BYTES), F.substring("minima", 1, start))


def least_agreement(percent: int) -> int:
    """Minima on which two sets of that similarity agree at least, but for ``SPREAD`` standard deviations."""
    share = percent / 100
    return int(MINIMA * share - SPREAD * (MINIMA * share * (1 - share)) ** 0.5)


def similar_groups(docs: DataFrame, percent: int = LEAST_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Rows link when at least ``percent`` of all their distinct shingles of
    ``width`` words are shared.  A row with fewer words has one shingle; one with
    none, or with a null text, links with nothing.  Null ids are no smallest id.
    """
    marked = checkpointed(_marked(docs, width))
    nodes = checkpointed(
        marked.where("node IS NOT NULL").groupBy("node", "minima", "n_shingles").agg(
            F.min("doc_id").alias("first_id"), F.min("row_hash").alias("row_hash")
        )
    )
    regions = nodes.select("node", F.posexplode(F.array(*map(_region, range(ORDERS)))).alias("order", "region"))
    crowded = regions.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    shared = checkpointed(regions.join(crowded, "region"))

    known = None
    crowd = shared.where(F.col("members") > BLOCK_SETS)
    if not crowd.isEmpty():
        known = checkpointed(_crowd_groups(docs, nodes.join(crowd.select("node").distinct(), "node"), percent, width))
        shared = _still_open(shared.join(known, "node", "left"))
    members = shared.join(nodes.select("node", "minima", "n_shingles"), "node")
    members = members if known else members.withColumn("root", F.col("node"))
    promising = checkpointed(_promising(_dealt(members), least_agreement(percent)))
    links = _confirmed(promising, _sets(docs, nodes, promising, width), percent)
    if known:
        links = links.unionByName(known.select(F.col("node").alias("a"), F.col("root").alias("b")))
    final = connected_components(links)

    rooted = nodes.join(final, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(first, "root").select("node", "component_id")
    linked = marked.where("node IS NOT NULL").join(found, "node").select("doc_id", "n_shingles", "component_id")
    alone = marked.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def _crowd_groups(docs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """``(node, root)`` for the ``nodes`` that links between neighbours in sorted order join."""
    pairs = _neighbours(nodes, least_agreement(percent))
    both = pairs.select(F.xxhash64("a", "b").alias("region"), F.explode(F.array("a", "b")).alias("node"))
    tried = checkpointed(both.select("*", F.col("node").alias("root"), F.lit(0).alias("first"), F.lit(0).alias("second")))
    return connected_components(_confirmed(tried, _sets(docs, nodes, tried, width), percent))


def _still_open(members: DataFrame) -> DataFrame:
    """The members of regions that hold more than one group; without a ``root``, a node is its own."""
    grouped = members.withColumn("root", F.coalesce("root", "node"))
    several = grouped.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return grouped.join(several.select("region"), "region")


def _sets(docs: DataFrame, nodes: DataFrame, used: DataFrame, width: int) -> DataFrame:
    """The full set of each node in ``used`` as ``shingles``, 8 bytes each, made again from one of its texts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = pa.array([shingles(text, width).tobytes() for text in texts(part)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("node"), found], ["node", "shingles"])

    own = nodes.select("row_hash", "node").join(used.select("node").distinct(), "node")
    rows = _rows(docs).select("row_hash", "text").join(own, "row_hash")
    return rows.select("node", "text").mapInArrow(listed, "node long, shingles binary")


def _neighbours(nodes: DataFrame, agreement: int) -> DataFrame:
    """``(a, b)`` for nodes side by side in one of the first orders whose minima agree often enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_node, last = np.zeros(0, np.int64), np.zeros((0, MINIMA), ">u4")
        for batch in batches:
            if not batch.num_rows:
                continue
            node = np.concatenate((last_node, batch.column("node").to_numpy(zero_copy_only=False)))
            minima = np.concatenate((last, _matrix(batch.column("minima"))))
            near = np.flatnonzero((minima[1:] == minima[:-1]).sum(axis=1) >= agreement)
            ends = np.sort(np.stack((node[near], node[near + 1])), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])
            last_node, last = node[-1:], minima[-1:]

    turned = F.array(*[F.struct(F.lit(order).alias("order"), _turned(order).alias("minima")) for order in range(NEIGHBOUR_ORDERS)])
    rows = nodes.select("node", F.inline(turned))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "order", "minima").sortWithinPartitions("order", "minima")
    # the last row of one order and the first of the next agree on nothing
    return ordered.select("node", "minima").mapInArrow(compared, "a long, b long").where("a != b").distinct()


def _matrix(minima: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(minima.to_pylist()), ">u4").reshape(-1, MINIMA)


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` once for every two blocks of their region that are to be compared, their own being one of them.

    Members are dealt evenly to as many blocks as keep each small.
    """
    weight = members.groupBy("region").agg(F.sum("n_shingles").alias("total"))
    count = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES))
    rows = members.join(weight, "region").withColumn("blocks", count.cast("int"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    with_others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("first"), F.greatest(own, other).alias("second")),
    )
    return rows.select("region", "order", "node", "root", "minima", F.inline(with_others))


def _in_groups(rows: DataFrame) -> DataFrame:
    """``rows`` sorted so that those to be compared come together, with their ``group`` first."""
    group = F.xxhash64("region", "first", "second").alias("group")
    return rows.select(group, "*").repartition("group").sortWithinPartitions("group", "node")


def _promising(dealt: DataFrame, agreement: int) -> DataFrame:
    """The rows of ``dealt`` whose minima agree often enough with a member of another group.

    Two nodes that meet in several orders count in the first of these only.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices_by_key(batches):
            if table.num_rows < 2:
                continue
            minima, root = _matrix(table.column("minima")), table.column("root").to_numpy()
            near, order = np.zeros(len(root), bool), table.column("order")[0].as_py()
            for start in range(0, len(root), 64):
                same = minima[start : start + 64, None] == minima[None]
                alike = (same.sum(axis=2) >= agreement) & (root[start : start + 64, None] != root)
                own, other = np.nonzero(alike)
                met = same[own, other, : order * DEPTH].reshape(len(own), order, DEPTH).all(axis=2).any(axis=1)
                near[start + own[~met]] = True
            if near.any():
                yield from table.select(["region", "node", "root", "first", "second"]).filter(pa.array(near)).to_batches()

    return _in_groups(dealt).mapInArrow(kept, "region long, node long, root long, first int, second int")


def _confirmed(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar members of ``rows`` that are in different groups, enough to join these."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices_by_key(batches):
            node, root = (table.column(name).to_pylist() for name in ("node", "root"))
            found = [np.frombuffer(own, np.uint64) for own in table.column("shingles").to_pylist()]
            links = [(node[i], node[j]) for i, j in joining_links(found, root, percent)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])

    with_sets = rows.join(sets, "node").select("region", "node", "root", "first", "second", "shingles")
    return _in_groups(with_sets).mapInArrow(linked, "a long, b long")


def joining_links(found: list[np.ndarray], groups: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join different groups; a pair that earlier ones have joined is left out."""
    above = {group: group for group in groups}

    def top(group: int) -> int:
        while above[group] != group:
            above[group] = group = above[above[group]]
        return group

    sizes = np.array([len(own) for own in found])
    owners = np.repeat(np.arange(len(found)), sizes)
    values = np.concatenate(found)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    for i, own in enumerate(found):
        low = np.searchsorted(values, own, side="left")
        count = np.searchsorted(values, own, side="right") - low
        ahead = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(owners[ahead], minlength=len(found))
        for j in np.flatnonzero(100 * common[:i] >= percent * (sizes[:i] + sizes[i] - common[:i])).tolist():
            one, other = top(groups[i]), top(groups[j])
            if one != other:
                above[one] = other
                yield i, j
