"""The tree of beginnings that conversations share.

A node stands for a sequence of first turns; conversations that begin with it
are its members.  Conversations are first grouped by blocks of several turns: a
running digest after each block tells which of them agree so far, so shared
beginnings are counted once per block, not turn by turn.  Where all members go
on with the same block, its turns are nodes with the same members.  Only where
they go on with different blocks are these taken apart to find the turn at which
they part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.grouped import groups, in_batches
from quarry.session import checkpointed

BLOCK_TURNS = 4
ROOT = md5(b"").digest()
_BLOCK = "`before` binary, last binary, depth long, turns array<struct<key: binary, before_chars: bigint>>, ends boolean, chars long"


def blocks(turns: DataFrame, conversations: DataFrame, size: int = BLOCK_TURNS) -> DataFrame:
    """Every conversation cut into blocks of ``size`` turns, the textless root being its first turn.

    A turn's ``key`` is the digest of all turns up to it, ``before_chars`` the
    characters before it; ``before`` and ``last`` are the keys around the block,
    and ``chars`` counts the characters up to its end.
    """
    named = F.concat_ws(":", F.length("role"), "role", "text")
    own = turns.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    ).select("conv_id", F.lit(1).alias("part"), "turn", F.unhex(F.md5(named)).alias("digest"), F.length("text").cast("long").alias("chars"))
    heads = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("chars"),
    )
    rows = heads.unionByName(own).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")
    kind = rows.schema["conv_id"].dataType.simpleString()
    empty = rows.sparkSession.createDataFrame([], f"conv_id {kind}, {_BLOCK}")
    fields = to_arrow_schema(empty.schema)
    return rows.mapInArrow(lambda batches: in_batches(_cut(batches, size), fields), empty.schema)


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    for conversation, rows in groups(batches):
        before, key, chars, depth, held = None, ROOT, 0, 0, []
        for _, part, _, digest, own_chars in rows:
            if len(held) == size:
                yield conversation, before, key, depth, held, False, chars
                before, depth, held = key, depth + size, []
            if part:
                key = md5(key + digest).digest()
            held.append({"key": key, "before_chars": chars})
            chars += own_chars
        yield conversation, before, key, depth, held, True, chars


def _by_node(cut: DataFrame, **sums: Column) -> DataFrame:
    """Aggregates over the members of every node: counts of blocks first, turns only where blocks differ."""
    kinds = {name: F.min if name == "conv_id" else F.sum for name in sums}
    variants = cut.groupBy("before", "last", "depth", "turns").agg(*[kinds[n](c).alias(n) for n, c in sums.items()])
    # a block without siblings; found by its own key, so that a much-shared beginning is no hot join key
    alone = variants.groupBy("before").agg(F.count("*").alias("siblings"), F.min("last").alias("last"))
    alone = alone.where("siblings = 1").select("last", F.lit(True).alias("alone"))
    marked = variants.join(alone, "last", "left")
    opened = marked.select("alone", "before", "depth", *sums, F.col("turns").alias("block"), F.posexplode("turns").alias("at", "turn"))
    turns = opened.select(
        "alone",
        F.col("turn.key").alias("key"),
        F.when(F.col("at") == 0, F.col("before")).otherwise(F.get("block", F.col("at") - 1)["key"]).alias("parent"),
        (F.col("depth") + F.col("at")).alias("depth"),
        F.col("turn.before_chars").alias("before_chars"),
        *sums,
    )
    node = ["key", "parent", "depth", "before_chars"]
    parted = turns.where("alone IS NULL").groupBy(*node).agg(*[kinds[n](n).alias(n) for n in sums])
    return turns.where("alone").select(*node, *sums).unionByName(parted)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of ``turns(conv_id, turn, role, text)``, and the node at which each conversation ends.

    A node has its ``key``, its ``parent``'s, its ``depth`` (0 for the root) and
    the smallest member as ``conv_id``, the parent's as ``parent_conv_id``;
    ``n_convs`` members, ``n_children``, ``n_leaves`` (childless nodes below or
    at it), and ``saved_chars``: the characters that need not be stored again if
    each node below or at it is kept once.  The second table has ``conv_id`` and ``key``.

    Turns are taken by ``turn``, nulls first, ties by digest; a null role or text is
    empty.  ``conversations`` names conversations that may have no turns; these
    end at the root.  Without any conversation there is no node.
    """
    cut = checkpointed(blocks(turns, turns.select("conv_id") if conversations is None else conversations))
    nodes = checkpointed(_by_node(cut, n_convs=F.lit(1).cast("long"), conv_id=F.col("conv_id")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, "n_children")

    # A conversation is the smallest member of the nodes from some depth on.  The characters before
    # them are those that it shares with smaller conversations; a copy shares all.
    firsts = nodes.groupBy("conv_id").agg(
        F.min("before_chars").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    ends = cut.where("ends").select("conv_id", F.col("last").alias("key"), "chars")
    own = checkpointed(ends.join(firsts, "conv_id", "left").select(
        "conv_id", "key", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    ))
    below = _by_node(cut.join(own.drop("key"), "conv_id"), shared=F.col("shared"), n_leaves=F.col("leaf"))
    first = own.select("conv_id", F.col("shared").alias("first_shared"))
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("before_chars")
    found = nodes.join(below.select("key", "shared", "n_leaves"), "key").join(first, "conv_id")
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = found.join(above, "parent", "left").select(
        "key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_chars")
    )
    return found, own.select("conv_id", "key")
