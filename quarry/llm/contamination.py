"""Find benchmark passages in training documents, and drop the documents that hold them.

Training text is indexed in shards.  A shard's words become numbers, its
suffixes are sorted into a suffix array, and every benchmark suffix is looked
up there by binary search.  Suffixes that begin among words no benchmark uses
cannot match and are left out of the array, which keeps it small and loses
nothing.  A benchmark larger than ``block_words`` is searched in blocks, each
small enough to send to every executor.

Words are lower-cased runs of ASCII letters and digits and of any non-ASCII
characters.  A match is ``window`` consecutive words of an item; an item with
fewer words must occur whole, and one with no words never matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import plain_words, slices, texts

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_BYTES = 8 << 20

FOUND = "contamination"
FOUND_TYPE = (
    "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>,"
    " matches: array<struct<item_id: string, start: bigint, words: bigint>>>"
)


@dataclass
class Queries:
    """The distinct word windows of a block of benchmark items, sorted, with the items they come from."""

    numbers: dict[bytes, int]
    lengths: np.ndarray  # words in each window
    low: np.ndarray  # the window as big-endian numbers, padded with zeros
    high: np.ndarray  # the same, padded with the largest byte
    item_from: np.ndarray  # window i belongs to entries item_from[i]:item_from[i + 1] of:
    items: np.ndarray
    before: np.ndarray  # the entry of the item's window one word earlier, or -1
    names: list[str]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``contamination``: what of ``benchmark`` each row holds.

    ``n_words`` counts the row's words, ``hits`` are the word ranges covered by
    matches, and ``matches`` has each item's longest verbatim match and where it
    starts.  A null or empty text has no words and no match.  An existing column
    of that name is replaced.
    """
    empty = F.lit(None).cast(FOUND_TYPE)
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() != FOUND]
    found = docs.select(*kept, empty.alias(FOUND))
    for queries in _blocks(benchmark, window, block_words):
        found = found.mapInArrow(_search(queries, window, shard_bytes), found.schema)
    return found


def hit_words(found: Column | str = FOUND) -> Column:
    """Number of words inside any match."""
    hits = (F.col(found) if isinstance(found, str) else found)["hits"]
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with the columns they came with."""
    clean = find_passages(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    return clean.where(F.size(f"{FOUND}.hits") == 0).select("row.*")


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Queries]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = int(size // (2 * block_words)) + 1  # a word and its space take two characters at least
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield _queries([(row.item_id or "", (row.text or "").encode()) for row in rows], window)


def _queries(items: list[tuple[str, bytes]], window: int) -> Queries:
    numbers: dict[bytes, int] = {}
    places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
    items = sorted(set(items))
    for item, (_, text) in enumerate(items):
        words = [numbers.setdefault(word, len(numbers) + 1) for word in plain_words(text)]
        width = min(window, len(words))
        for start in range(len(words) - width + 1) if words else ():
            places[tuple(words[start : start + width])].append((item, start))
    windows = list(places)
    ends = np.array([[0] * window, [0xFFFFFFFF] * window], dtype=">u4")
    padded = [np.tile(end, (len(windows), 1)) for end in ends]
    for row, words in enumerate(windows):
        for side in padded:
            side[row, : len(words)] = words
    owners = [place for words in windows for place in places[words]]
    entries = {place: entry for entry, place in enumerate(owners)}
    return Queries(
        numbers,
        np.array([len(words) for words in windows], dtype=np.int64),
        *(_as_keys(side, window) for side in padded),
        np.cumsum([0, *(len(places[words]) for words in windows)]),
        np.array([item for item, _ in owners], dtype=np.int64),
        np.array([entries.get((item, start - 1), -1) for item, start in owners], dtype=np.int64),
        [name for name, _ in items],
    )


def _as_keys(words: np.ndarray, window: int) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort like the rows do."""
    return np.ascontiguousarray(words, dtype=">u4").view(f"S{4 * window}").ravel()


def _search(queries: Queries, window: int, shard_bytes: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(FOUND)
            for shard in slices(batch, shard_bytes):
                earlier = shard.column(place).to_pylist()
                found = _search_shard(texts(shard), earlier, queries, window)
                column = pa.array(found, batch.schema.field(place).type)
                yield shard.set_column(place, batch.schema.field(place), column)

    return searched


def _search_shard(shard: list[bytes], earlier: list[dict | None], queries: Queries, window: int) -> list[dict]:
    words = [plain_words(text) for text in shard]
    starts = np.cumsum([0, *map(len, words)])
    get = queries.numbers.get
    numbers = np.fromiter((get(word, 0) for own in words for word in own), np.int64, starts[-1])
    begin, which = _occurrences(numbers, starts, queries, window)
    end = begin + queries.lengths[which]

    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    for doc, before in enumerate(earlier):
        for hit in before["hits"] if before else ():
            edges[starts[doc] + hit["start"]] += 1
            edges[starts[doc] + hit["end"]] -= 1
    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    # a range of hits also ends where its document does
    changes = np.union1d(np.flatnonzero(covered[1:] != covered[:-1]), starts)
    ranges = [(a, b) for a, b in zip(changes[:-1].tolist(), changes[1:].tolist(), strict=True) if covered[a + 1]]

    results = [
        {"n_words": len(own), "hits": [], "matches": list(before["matches"]) if before else []}
        for own, before in zip(words, earlier, strict=True)
    ]
    for (a, b), doc in zip(ranges, _document_of(np.array([a for a, _ in ranges]), starts), strict=True):
        results[doc]["hits"].append({"start": a - int(starts[doc]), "end": b - int(starts[doc])})
    for doc, item, start, length in _longest_matches(begin, which, starts, queries):
        results[doc]["matches"].append({"item_id": queries.names[item], "start": start, "words": length})
    return results


def _document_of(positions: np.ndarray, starts: np.ndarray) -> list[int]:
    return (np.searchsorted(starts, positions, side="right") - 1).tolist()


def _occurrences(
    numbers: np.ndarray, starts: np.ndarray, queries: Queries, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a window occurs, and which window it is."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(queries.lengths):
        return nothing
    # stretches of known words, cut at document ends; each is followed by a zero
    limits = np.union1d(np.flatnonzero(numbers == 0), starts)
    first = np.where(np.isin(limits, starts) & (np.append(numbers, 0)[limits] > 0), limits, limits + 1)
    size = np.append(limits[1:], len(numbers)) - first
    long_enough = size >= queries.lengths.min()
    first, size = first[long_enough], size[long_enough]
    if not len(first):
        return nothing
    origin = _ranges(first, size + 1)
    last = np.cumsum(size + 1) - 1
    known = numbers[np.minimum(origin, len(numbers) - 1)]
    known[last] = 0

    order = suffix_array(known, int(size.max()))
    ahead = np.lib.stride_tricks.sliding_window_view(np.append(known, np.zeros(window, np.int64)), window)
    keys = _as_keys(ahead[order], window)
    low = np.searchsorted(keys, queries.low, side="left")
    count = np.searchsorted(keys, queries.high, side="right") - low
    return origin[order[_ranges(low, count)]], np.repeat(np.arange(len(count)), count)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...`` for ``size[0]`` numbers, then the same for the next."""
    shift = np.repeat(first - np.cumsum(size) + size, size)
    return shift + np.arange(len(shift))


def suffix_array(numbers: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes of ``numbers`` in order of their first ``longest`` entries.

    Ranks by 1, 2, 4, ... entries, each from two ranks of the step before.
    """
    rank, step = np.unique(numbers, return_inverse=True)[1] + 1, 1
    while step < longest and rank.max() < len(rank):
        following = np.zeros_like(rank)
        following[:-step] = rank[step:]
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1] + 1
        step *= 2
    return np.argsort(rank, kind="stable")


def _longest_matches(
    begin: np.ndarray, which: np.ndarray, starts: np.ndarray, queries: Queries
) -> Iterator[tuple[int, int, int, int]]:
    """``(document, item, first word, words)`` of each item's longest match in each document, of equal ones the first.

    Goes through the windows in the order of the text.  One that follows another
    in both texts makes that match a word longer, so however often a passage
    repeats in both, only one length per place in the items is kept.
    """
    if not len(begin):
        return
    order = np.argsort(begin, kind="stable")
    docs = _document_of(begin[order], starts)
    # one more entry, never reached, for windows with none before them
    reached, words = np.full(len(queries.items) + 1, -1), np.zeros(len(queries.items) + 1, np.int64)
    longest, first = np.zeros((2, len(queries.names)), np.int64)
    for i, (start, window, doc) in enumerate(zip(begin[order].tolist(), which[order].tolist(), docs, strict=True)):
        own = slice(queries.item_from[window], queries.item_from[window + 1])
        before, items, width = queries.before[own], queries.items[own], int(queries.lengths[window])
        follows = (before >= 0) & (reached[before] == start - 1) & (start > starts[doc])
        length = np.where(follows, words[before] + 1, width)
        reached[own], words[own] = start, length
        longer = length > longest[items]
        np.maximum.at(longest, items[longer], length[longer])
        longer &= length == longest[items]
        first[items[longer]] = start + width - length[longer]
        if i + 1 == len(docs) or docs[i + 1] != doc:
            for item in np.flatnonzero(longest).tolist():
                yield doc, item, int(first[item] - starts[doc]), int(longest[item])
            longest[:] = 0
