"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when their fingerprints differ in
at most ``max_distance`` of them.  Comparing all pairs is out of the question,
so the bits are dealt to a few partitions and partition ``i`` gets a threshold
``t_i`` such that any linked pair differs in at most ``t_i`` bits of at least
one partition: the thresholds plus one must sum to ``max_distance + 1``.
Correlated bits share a partition, which keeps the others selective.  How many
partitions there are and which threshold each gets is settled by dynamic
programming over the comparisons expected from the bits of all fingerprints,
so a larger corpus moves to wider keys by itself.

Documents with equal fingerprints are one node of the link graph, so a group
of a million copies costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import spaced_words, texts
from quarry.operators import connected_components
from quarry.session import checkpointed

BITS = 64
SEED = 42
PROBE_COST = 20.0  # a probe row travels through a shuffle, a comparison does not


def simhash(text: bytes, shingle: int) -> int:
    """Majority bits of the hashes of all word runs of length ``shingle``, as a signed integer.

    A text with fewer words is hashed as a whole; one with no words gives 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(joined[start:end], SEED)
            for start, end in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=False)
        ],
        dtype=">u8",
    )
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long) of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(text, shingle) for text in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), values],
                ["doc_id", "text_hash", "fingerprint"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, text_hash long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash``, ``fingerprint`` and its group.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included; ``root`` identifies the group also where ids are null or
    repeated.  Null and empty texts have fingerprint 0 and link like others.
    """
    marked = checkpointed(fingerprints(docs, shingle))
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(links(nodes.select("fingerprint"), max_distance))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "root"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Where ids tie, the smaller text hash wins; exact repeats of the winning row go.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    kept = groups.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash"), _nulls_last()).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    found = marked.join(kept, marked.own_id.eqNullSafe(kept.kept_id) & (marked.own_hash == kept.kept_hash), "left_semi")
    return found.dropDuplicates(["own_id", "own_hash"]).select("row.*")


def _nulls_last():
    return F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))


def links(nodes: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(a, b)`` for every two fingerprints of ``nodes`` at most ``max_distance`` bits apart.

    ``nodes`` holds each fingerprint once.  A pair may be listed more than once.
    """
    count, ones, together = bit_statistics(nodes)
    if count < 2:
        return nodes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    plan = probe_plan(count, ones, together, max_distance)
    stored = F.array(*[_key(i, F.col("fingerprint"), bits) for i, (bits, _) in enumerate(plan)])
    probes = F.array(
        *[
            _key(i, F.col("fingerprint").bitwiseXOR(F.lit(_mask(flipped))), bits)
            for i, (bits, threshold) in enumerate(plan)
            for size in range(threshold + 1)
            for flipped in combinations(bits, size)
        ]
    )
    left = nodes.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("key"))
    right = nodes.select(F.col("fingerprint").alias("b"), F.explode(stored).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, (left.key == right.key) & near).select("a", "b")


def _mask(bits) -> int:
    """The bits, numbered from the highest, as a signed 64-bit integer."""
    value = sum(1 << (BITS - 1 - bit) for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _key(partition: int, fingerprint, bits):
    return F.struct(F.lit(partition).alias("part"), fingerprint.bitwiseAND(F.lit(_mask(bits))).alias("bits"))


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, how often each bit is 1, and how often each two are 1 together.

    Tasks send one 64 x 64 table each, and these are summed by cell before
    anything reaches the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            seen += len(bits)
        cells = np.append(total.ravel(), seen).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = nodes.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():
        cells[cell] = n
    together = cells[:-1].reshape(BITS, BITS)
    return int(cells[-1]), together.diagonal(), together


def probe_plan(
    count: int, ones: np.ndarray, together: np.ndarray, max_distance: int
) -> list[tuple[list[int], int]]:
    """Bit partitions with their thresholds, at the least expected cost; unused partitions are left out."""
    options = []
    for parts in range(1, max_distance + 2):
        groups = _grouped_bits(count, ones, together, parts)
        options.append(_thresholds(count, ones, groups, max_distance))
    return min(options, key=lambda option: option[0])[1]


def _grouped_bits(count: int, ones: np.ndarray, together: np.ndarray, parts: int) -> list[list[int]]:
    """Equal groups of bits, each grown from a free bit by the bits most correlated with it."""
    share = ones / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / count - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        group = [min(free)]
        free.discard(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda bit: related[bit, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _thresholds(
    count: int, ones: np.ndarray, groups: list[list[int]], max_distance: int
) -> tuple[float, list[tuple[list[int], int]]]:
    """Cost and thresholds that minimise probes plus comparisons; their sum plus one each is fixed."""
    differ = 2 * (ones / count) * (1 - ones / count)
    best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
    for bits in groups:
        within = np.zeros(max_distance + 2)
        within[0] = 1.0
        for bit in bits:
            within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
            within[0] *= 1 - differ[bit]
        following: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
        for used, (cost, chosen) in best.items():
            for share in range(max_distance + 2 - used):
                probes = sum(comb(len(bits), flips) for flips in range(share))
                added = PROBE_COST * count * (probes + (share > 0)) + count**2 / 2 * within[:share].sum()
                total = cost + added
                if total < following.get(used + share, (inf, []))[0]:
                    probed = [(bits, share - 1)] if share else []
                    following[used + share] = total, chosen + probed
        best = following
    return best[max_distance + 1]
