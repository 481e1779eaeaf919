"""Fingerprints that tell which paragraphs differ between two versions of a text.

A paragraph is a line, cut every ``RUN`` words if it is longer.  A fingerprint
is an invertible Bloom lookup table over the digests of a text's distinct
paragraphs: each digest is XORed into one cell of each of three rows, together
with a check hash.  XORing two fingerprints cancels what the texts share.  A
cell left with a single digest shows it by its check, and taking that digest
out of its other cells uncovers more, until the table is empty and all
differing digests are known.  A fingerprint is small, so this fails when the
texts differ a lot; then the digests are dealt to groups with a larger table
each, and a group that still fails gets one four times as wide with new hashes.

Everything is one row's business and made of built-in functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 16
ROWS = 3
FINGERPRINT_CELLS = 4  # in each row
GROUP = 12  # digests of both texts in a group, on average
RETRY_CELLS = (8, 32, 128)
POSITIONS = 1 << 16  # slots of the id range by which neighbours are brought together

_PARAGRAPH = rf"\S+(?:[^\S\n]+\S+){{0,{RUN - 1}}}"
_LONG = "bigint"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's paragraphs; white space around them does not count."""
    paragraphs = F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast(_LONG), lambda total, value: total.bitwiseXOR(value))


def _entries(keys: Column, width: int, seed: int) -> Column:
    """Each digest with its check hash and its cell in every row; each row takes other bits of the hash."""

    def spot(check: Column, row: int) -> Column:
        return F.shiftright(check, 16 * row).bitwiseAND(F.lit(width - 1)) + row * width

    return F.transform(
        F.transform(keys, lambda key: F.struct(key.alias("key"), F.xxhash64(key, F.lit(seed)).alias("check"))),
        lambda entry: F.struct(
            entry["key"].alias("key"),
            entry["check"].alias("check"),
            F.array(*[spot(entry["check"], row) for row in range(ROWS)]).alias("spots"),
        ),
    )


def _toggle(cells: Column, entries: Column) -> Column:
    """The table with the entries put in, or taken out if they are in already."""

    def toggled(cell: Column, i: Column) -> Column:
        own = F.filter(entries, lambda entry: F.array_contains(entry["spots"], i.cast(_LONG)))
        return _let(
            own,
            lambda mine: F.when(F.size(mine) == 0, cell).otherwise(
                F.struct(
                    cell["key"].bitwiseXOR(_xor(mine["key"])).alias("key"),
                    cell["check"].bitwiseXOR(_xor(mine["check"])).alias("check"),
                )
            ),
        )

    return F.transform(cells, toggled)


def table(keys: Column, width: int, seed: int) -> Column:
    """Cells ``(key, check)`` of the digests, row by row; ``width`` is a power of two."""
    zero = F.lit(0).cast(_LONG)
    empty = F.array_repeat(F.struct(zero.alias("key"), zero.alias("check")), ROWS * width)
    return _let(_entries(keys, width, seed), lambda entries: _toggle(empty, entries))


def peel(cells: Column, width: int, seed: int) -> Column:
    """Number of digests in the table, or null if some cannot be told apart."""
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    turns = F.sequence(F.lit(0), F.lit(3 + width.bit_length()))

    def turn(state: Column, _: Column) -> Column:
        alone = F.filter(
            state["cells"], lambda c: (c["check"] != 0) & (F.xxhash64(c["key"], F.lit(seed)) == c["check"])
        )

        def take_out(entries: Column) -> Column:
            rest = _toggle(state["cells"], entries).alias("cells")
            return F.when(F.size(entries) == 0, state).otherwise(
                F.struct(rest, (state["found"] + F.size(entries)).alias("found"))
            )

        # a digest may be alone in several rows
        return _let(_entries(F.array_distinct(alone["key"]), width, seed), take_out)

    def finish(state: Column) -> Column:
        return F.when(~F.exists(state["cells"], lambda c: (c["key"] != 0) | (c["check"] != 0)), state["found"])

    return F.aggregate(turns, start, turn, finish)


def fingerprint(keys: Column) -> Column:
    """The table of a whole text."""
    return table(keys, FINGERPRINT_CELLS, 0)


def as_text(cells: Column) -> Column:
    """A fingerprint in hexadecimal."""
    digits = F.transform(cells, lambda c: F.concat(*[F.lpad(F.hex(c[part]), 16, "0") for part in ("key", "check")]))
    return F.lower(F.array_join(digits, ""))


def differing(keys: Column, other_keys: Column, cells: Column, other_cells: Column) -> Column:
    """How many digests only one of the two texts has, by peeling the difference of their tables."""
    left = F.zip_with(
        cells,
        other_cells,
        lambda a, b: F.struct(
            a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
        ),
    )

    def in_groups(both: Column, groups: Column) -> Column:
        """``both`` is sorted, so each group, a range of digests, is one slice of it."""

        def group(key: Column) -> Column:
            return F.shiftright((F.shiftright(key, 32) + (1 << 31)) * groups, 32)

        def starts_group(i: Column) -> Column:
            return (i == 0) | (group(F.get(both, i)) != group(F.get(both, i - 1)))

        def apart(mine: Column) -> Column:
            # a table of both texts' digests is the difference of their tables
            return F.coalesce(
                *[peel(table(mine, width, seed), width, seed) for seed, width in enumerate(RETRY_CELLS, 1)],
                # those that occur once
                2 * F.size(F.array_distinct(mine)) - F.size(mine),
            )

        def counts(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, k: _let(
                    F.slice(both, start + 1, F.coalesce(F.get(starts, k + 1), F.size(both)) - start), apart
                ),
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(both) - 1), starts_group)
        return F.aggregate(_let(starts, counts), F.lit(0), lambda total, count: total + count)

    few = peel(left, FINGERPRINT_CELLS, 0)
    groups = F.ceil((F.size(keys) + F.size(other_keys)) / GROUP)
    return F.coalesce(few, _let(F.sort_array(F.concat(keys, other_keys)), lambda both: _let(groups, lambda n: in_groups(both, n))))


def likeness(keys: Column, other_keys: Column, cells: Column, other_cells: Column) -> Column:
    """Shared paragraphs as a part of all paragraphs of both texts; 1 if neither has any."""
    both = F.size(keys) + F.size(other_keys)
    apart = differing(keys, other_keys, cells, other_cells)
    return F.when(both == 0, 1.0).otherwise(_let(apart, lambda d: (both - d) / (both + d)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with struct ``next``: the ``columns`` of the next row by descending ``doc_id``, after the last the first.

    Null ids come last, and rows with equal ids are in order of their texts'
    hashes.  Neighbouring ids are dealt to partitions of about equal size, each
    of which also gets the first row of the following one; so texts move once.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    if not rows:
        return docs.withColumn("next", F.struct(*columns))
    width = (high - low) // POSITIONS + 1 if high is not None else 1
    # slot 0 is for the highest ids, the last one for nulls
    slot = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / width), F.lit(POSITIONS)).cast("int")
    sizes = docs.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.max("doc_id").alias("first")).collect()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    part_of, firsts, seen = [0] * (POSITIONS + 1), {}, 0
    for size in sorted(sizes, key=lambda size: size.slot):
        part_of[size.slot] = seen * parts // rows
        firsts.setdefault(part_of[size.slot], size["first"])
        seen += size.n
    before = dict(zip([*firsts][1:] + [*firsts][:1], firsts, strict=True))
    own = F.element_at(_numbers(part_of), slot + 1).cast("int")
    first = F.element_at(_numbers([firsts.get(part) for part in range(parts)]), own + 1)
    previous = F.element_at(_numbers([before.get(part) for part in range(parts)]), own + 1)
    home = F.struct(own.cast(_LONG).alias("part"), F.lit(False).alias("guest"))
    visit = F.struct(previous.alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").eqNullSafe(first), F.array(home, visit)).otherwise(F.array(home))
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    placed = docs.select("*", F.inline(places)).withColumn("next", F.lead(F.struct(*columns)).over(order))
    return placed.where("NOT guest").drop("part", "guest")


def _numbers(values: list[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{_LONG}>")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited version and with the next document.

    The edit replaces the last third of the characters by the beginning of the
    next document (see ``with_next``), or by all of it if that is shorter.
    ``near_edited`` and ``near_next`` are likenesses from 0 to 1.  A null text
    is an empty one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("keys", digests(F.col("text"))).withColumn("cells", fingerprint(F.col("keys")))
    pairs = with_next(marked, ["text", "keys", "cells"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    edits = pairs.select("doc_id", size.cast(_LONG).alias("n_chars"), "keys", "cells", "next.keys", "next.cells", edited)
    edits = edits.toDF("doc_id", "n_chars", "keys", "cells", "next_keys", "next_cells", "edited")
    edits = edits.withColumn("edited_keys", digests(F.col("edited")))
    edits = edits.withColumn("edited_cells", fingerprint(F.col("edited_keys")))

    others = F.array(*[
        F.struct(F.col(f"{other}_keys").alias("keys"), F.col(f"{other}_cells").alias("cells")) for other in ("edited", "next")
    ])
    near = F.transform(others, lambda other: likeness(F.col("keys"), other["keys"], F.col("cells"), other["cells"]))
    edits = edits.withColumn("near", near)
    return edits.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("cells")).alias("fingerprint"),
        as_text(F.col("edited_cells")).alias("edited_fingerprint"),
        F.col("near")[0].alias("near_edited"),
        F.col("near")[1].alias("near_next"),
    )
