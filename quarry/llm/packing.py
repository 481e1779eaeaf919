"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows; what is left
of them, and all shorter documents, is packed best fit decreasing: longest
piece first, each into the open window with the least room that still holds
it.  Only piece lengths take part; each piece's token ids are stored once and
join their place at the end.  Pieces are dealt evenly to groups that are packed on their
own; a group leaves a handful of windows unfilled, which is nothing beside the
tens of thousands it fills.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import texts
from quarry.session import checkpointed

SEQUENCE = 1024
END_OF_DOCUMENT = 0
GROUP_PIECES = 200_000
LONG_SPACE = 50_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
ADDED_FILE = "byte_bpe_50k.json"  # the same vocabulary, with the tokens added to it
# how the byte-level vocabulary splits text before merging
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """Lines of base64 tokens and their ids, and the added tokens, which are never split, with theirs."""

    ranks: bytes
    added: tuple[tuple[str, int], ...]


@lru_cache(maxsize=2)
def encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The vocabulary's tokenizer."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    added = dict(vocabulary.added)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=added)


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids; an added token's name is that token.

    White space too long for the split pattern is cut out as the one piece it would be.
    """
    if len(text) < LONG_SPACE:
        return tokenizer.encode(text, allowed_special="all")
    ids, at, added = [], 0, tuple(tokenizer.special_tokens_set)
    for space in re.finditer(rf"[^\S\x1c-\x1f]{{{LONG_SPACE},}}", text):
        last = space.end() == len(text) or text.startswith(added, space.end())
        end = space.end() - (not last)  # the last one goes with the word after it
        ids += tokenizer.encode(text[at : space.start()], allowed_special="all")
        ids += tokenizer._encode_single_piece(text[space.start() : end])
        at = end
    return ids + tokenizer.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's token ids, an end id after them, cut into pieces of ``sequence`` ids and a rest.

    A piece has its ``ids``, their checksum, its ``start`` in the document and its
    ``length``.  A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(vocabulary)
        for batch in batches:
            rows, owners, every = [], [], [np.empty(0, "<u4")]
            for row, text in enumerate(texts(batch)):
                ids = np.array([*token_ids(tokenizer, text.decode()), END_OF_DOCUMENT], "<u4")
                every.append(ids)
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    rows.append((start, len(piece), crc32(piece.tobytes()), len(ids)))
                    owners.append(row)
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            ends = np.cumsum([0, *numbers[:, 1]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(every).astype(np.int32)))
            columns = [batch.column("doc_id").take(pa.array(owners, pa.int64())), *map(pa.array, numbers.T), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenWindows:
    """Windows with room left, in a segment tree over the room: which room is in use at or above a size."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._mark(room, True)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of ``size`` or more, and that room."""
        node = size + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room, False)
        return window, room

    def _mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node >>= 1
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no window holds more than ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, count = OpenWindows(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = open_windows.take_tightest(size) if size < capacity else None
        if found is None:
            found, count = (count, capacity), count + 1
        window[piece], offset[piece] = found[0], capacity - found[1]
        if found[1] > size:
            open_windows.add(found[0], found[1] - size)
    return window, offset


def pack(
    docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Every piece of ``docs`` and its ``ids``, with the ``sequence_id`` that holds it and its ``offset`` there."""
    return placed(token_pieces(docs, vocabulary, sequence), sequence, group_pieces)


def placed(pieces: DataFrame, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces``, which need a ``length``, with the ``sequence_id`` that holds each and its ``offset`` there."""
    pieces = checkpointed(pieces.withColumn("piece", F.monotonically_increasing_id()))
    groups = pieces.count() // group_pieces + 1

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            window, offset = best_fit_decreasing(rows["length"].to_numpy(), sequence)
            rows["sequence_id"] = rows.pop("part").astype("int64") * 2**32 + window
            yield rows.assign(offset=offset)[["piece", "sequence_id", "offset"]]

    dealt = pieces.select("piece", "length").repartition(groups).withColumn("part", F.spark_partition_id())
    places = dealt.mapInPandas(packed, "piece long, sequence_id long, offset long")
    return pieces.join(places, "piece").drop("piece")


def read_ranks(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, ADDED_FILE), "rb") as added:
        return Vocabulary(ranks.read(), tuple((token["content"], token["id"]) for token in json.load(added)["added_tokens"]))
