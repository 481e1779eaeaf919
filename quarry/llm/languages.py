"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  The vectors of an n-gram's
letters, each rotated by its place, are multiplied into one; a text's profile
is the sum over its n-grams, and a language's prototype is the sum of its
training texts' profiles, each scaled to length one.  A text gets the language
whose prototype has the largest cosine with its profile.  The letter vectors
come from a fixed seed, so profiles made anywhere can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import texts

DIMENSIONS = 1024
LETTERS = 1536  # Latin, Greek, Cyrillic and Hebrew letters have vectors of their own, others share
TRAINING_ROWS = 5_000  # per language
UNKNOWN = "und"
_SCALE = 1 << 30  # profiles are summed as integers, so the order of tasks cannot change a prototype


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """Each code point's letter number (0 for what is no letter), and the vectors for each place in an n-gram."""
    number = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if chr(point).isalpha():
            number[point] = point % LETTERS + 1
    vectors = np.random.default_rng(7).integers(0, 2, (LETTERS + 1, DIMENSIONS), np.int8) * 2 - 1
    return number, [np.roll(vectors, place, axis=1).astype(np.int8) for place in (2, 1, 0)]


def profile(text: bytes) -> np.ndarray | None:
    """The text's vector, scaled to length one; None if it has no letter.

    Runs of anything but letters count as one gap, also before and after the text.
    """
    number, vectors = _letters()
    points = np.frombuffer(text.decode().lower().encode("utf-32-le"), np.uint32)
    letters = np.concatenate(([0], number[points], [0])).astype(np.int64)
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
    if len(letters) < 3:
        return None
    base = LETTERS + 1
    grams, counts = np.unique((letters[:-2] * base + letters[1:-1]) * base + letters[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(grams), 4096):
        own = grams[start : start + 4096]
        bound = vectors[0][own // base**2] * vectors[1][own // base % base] * vectors[2][own % base]
        total += counts[start : start + 4096].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


def prototypes(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Each language's prototype, learned from the ``text`` and ``lang`` of ``labelled``.

    Rows with a null language are left out.  A language with more than
    ``rows_per_language`` rows is learned from about that many, chosen by the
    hash of their ids.
    """
    known = labelled.where("lang IS NOT NULL")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    every = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, -(-n // rows_per_language))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), every[F.col("lang")]) == 0).select("lang", "text")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                own = profile(text)
                if own is not None:
                    total = totals.setdefault(lang, np.zeros(DIMENSIONS, np.int64))
                    total += np.rint(own * _SCALE).astype(np.int64)
        for lang, total in totals.items():
            columns = [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "value"])

    sums = chosen.mapInArrow(summed, "lang string, place long, value long")
    learned = {lang: np.zeros(DIMENSIONS) for lang in sorted(counts)}
    for lang, place, value in sums.groupBy("lang", "place").agg(F.sum("value")).collect():
        learned[lang][place] = value
    return {lang: v / np.linalg.norm(v) for lang, v in learned.items() if v.any()}


def identify(docs: DataFrame, learned: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language, 0 at least.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if no language was learned; of tied languages the first by name wins.
    Existing columns of those names are replaced.
    """
    names = list(learned)
    table = np.array([learned[name] for name in names], np.float32)

    def guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guesses, scores = [], []
            for text in texts(batch):
                own = profile(text) if names else None
                likeness = np.zeros(1) if own is None else table @ own
                guesses.append(UNKNOWN if own is None else names[int(likeness.argmax())])
                scores.append(float(np.clip(likeness.max(), 0, 1)))
            batch = batch.append_column("lang_pred", pa.array(guesses))
            yield batch.append_column("score", pa.array(scores))

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(guessed, schema)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, the same ones that ``identify`` can name a language for."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(map(str.isalpha, text.decode())) for text in texts(batch)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def held_out(every: int, remainder: int) -> Column:
    """Whether the row is kept from learning: the checksum of its id leaves ``remainder``; a null id is not."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(every)) == remainder, F.lit(False))
