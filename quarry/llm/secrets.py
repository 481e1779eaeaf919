"""Find credentials in documents, and mask them.

Strong patterns are reported wherever they occur.  Weak ones (a login name, a
40-character key, a server address) are everywhere in ordinary text, so they
are reported only as parts of one credential: each needs its complements within
``REACH`` characters, from the end of one part to the start of the next.  Parts
meet in running windows over their positions, so no pair of parts is ever
written out.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REACH = 200  # characters between the parts of one credential
SHORTEST_VALUE = 6
MASK = "[SECRET]"
BLOCK = 1000  # characters

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Kind(NamedTuple):
    name: str
    role: str  # identifier, secret or endpoint
    pattern: str
    needs: tuple[str, ...] = ()  # roles that must be near; none for a strong pattern
    has_value: bool = False  # the pattern's group is a value of SHORTEST_VALUE characters or more


KINDS = (
    Kind("assign", "secret", r"(?i:password|passwd|secret|token|api_?key)" + _ASSIGNED, has_value=True),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", "secret", r"[0-9a-f]{24,}"),
    Kind("login", "identifier", r"(?i:username|user|login|client_id)" + _ASSIGNED, ("secret",)),
    Kind(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[a-f0-9]{0,39}[A-Zg-z+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        ("identifier",),
    ),
    Kind("endpoint", "endpoint", r"(?:https?://|@)[A-Za-z0-9.:-]+", ("identifier", "secret")),
)
BASE = 3  # the first kinds, which stand on their own

# noncharacters: one marks where a match begins and ends, the other stands in for it if a text holds it
_EDGE, _STAND_IN = "\uffff", "\ufffe"


def pieces(text: Column, kind: Kind) -> Column:
    """The text cut before and after each match of the kind, leftmost first: every piece's ``size`` in code points, and
    whether it ``is_match``."""
    marked = F.regexp_replace(F.replace(text, F.lit(_EDGE), F.lit(_STAND_IN)), kind.pattern, f"{_EDGE}$0{_EDGE}")
    # every second piece is a match
    return F.transform(
        F.split(marked, _EDGE),
        lambda piece, i: F.struct(
            F.length(piece).alias("size"),
            (
                (i % 2 == 1)
                & (F.length(F.regexp_extract(piece, kind.pattern, 1)) >= SHORTEST_VALUE if kind.has_value else F.lit(True))
            ).alias("is_match"),
        ),
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, rank, kind, start, end`` of every match in every distinct row of ``docs``.

    Places are sums of piece sizes over a window, so the time does not grow
    faster than the number of matches, however many a text holds.
    """
    kinds = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), pieces(F.col("text"), kind).alias("pieces"))
        for rank, kind in enumerate(KINDS)
    ])
    by_kind = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(kinds))
    # repeated rows are reduced to one here
    distinct = by_kind.where(F.size("pieces") > 1).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("rank", "kind", "pieces")).alias("kinds")
    )
    cut = distinct.select("doc_id", "text_hash", F.inline("kinds"))
    cut = cut.select("doc_id", "text_hash", "rank", "kind", F.posexplode("pieces").alias("place", "piece"))
    so_far = Window.partitionBy("doc_id", "text_hash", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = cut.withColumn("end", F.sum("piece.size").over(so_far)).where("piece.is_match")
    return ends.select("doc_id", "text_hash", "rank", "kind", (F.col("end") - F.col("piece.size")).alias("start"), "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of every distinct row of ``docs`` that holds a secret.

    ``spans`` are structs of ``start``, ``rank`` (of the kind), ``kind`` and
    ``end``, in that order.  Null and empty texts hold none.
    """
    text = Window.partitionBy("doc_id", "text_hash")
    # two running windows: one that looks ahead would be computed anew for every part
    before = text.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def is_near(role: str) -> Column:
        plays = F.col("kind").isin([kind.name for kind in KINDS if kind.role == role])
        last_end, next_start = F.max(F.when(plays, F.col("end"))).over(before), F.min(F.when(plays, F.col("start"))).over(after)
        return (last_end >= F.col("start") - REACH) | (next_start <= F.col("end") + REACH)

    roles = find_matches(docs).withColumns({role: is_near(role) for role in ("identifier", "secret")})
    linked = F.lit(False)
    for rank, kind in enumerate(KINDS):
        complete = F.lit(True)
        for role in kind.needs:
            complete = complete & F.col(role)
        linked = F.when(F.col("rank") == rank, complete).otherwise(linked)
    return roles.where(linked).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans")
    )


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; a row without secrets has an empty array."""
    found = find_secrets(docs).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows.doc_id.eqNullSafe(found.found_id) & (rows.text_hash == found.found_hash)
    none = F.array().cast(found.schema["spans"].dataType)
    return rows.join(found, same, "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``, and ``n_chars`` to match if there is one.

    Overlapping secrets share one mask.
    """
    spans = find_secrets(docs).select("doc_id", "text_hash", F.inline("spans"))
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    # what stays in front of each mask, and where the last secret ends
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to"))))).alias("kept"),
        F.max("end").alias("last"),
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("found_id")) & (F.col("own_hash") == F.col("found_hash"))
    masked = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(_masked(F.col("row.text"), F.col("kept"), F.col("last")))
    joined = rows.join(found, same, "left").select("row", masked.alias("masked"))
    new = {"text": F.col("masked")} | ({"n_chars": F.length("masked").cast("bigint")} if "n_chars" in docs.columns else {})
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _masked(text: Column, kept: Column, last: Column) -> Column:
    """The ``kept`` stretches of the text with a mask behind each, and what follows ``last``.

    The text is cut into blocks once, so that no stretch is searched for from the text's start.
    """

    def joined(blocks: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            around = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(around, ""), (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))

        parts = F.transform(kept, lambda part: F.concat(stretch(part["from"], part["to"]), F.lit(MASK)))
        return F.concat(F.array_join(parts, ""), stretch(last, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.transform(F.array(blocks), joined)[0]
