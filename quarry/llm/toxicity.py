"""A toxicity classifier that does not react to which group a text mentions.

Logistic regression over the words present in a text and their first letters,
which inflected forms share, fitted to labelled documents.  The identity terms of
every training text are also swapped for other ones, and the fit is penalised
for each change of score that causes, whether by whole words or by their first
letters, so that neutral mentions of a group frequent in toxic texts stay unsuspicious.  An L1
penalty leaves only words that carry evidence, which is all that scoring needs
to look up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import plain_words, texts

TRAINING_ROWS = 8_000
LEAST_DOCUMENTS = 5  # training texts a word must occur in, and at least one text in
RAREST = 500
THRESHOLD = 0.3
STEMS = (4, 5, 6, 7)  # letters that a word's forms may have in common
SPARSITY = 7e-4
FAIRNESS = 3.0
SWAPS = 3  # versions of each training text with other identity terms
STEPS = 250
JOINING = 1_000  # features that may join the fit at once
SETTLED = 2e-4  # no weight moves further in a step

# words that name groups of people without judging them
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "black", "white", "asian", "african", "european", "arab", "latino",
    "muslim", "muslims", "christian", "christians", "jewish", "jews", "hindu", "buddhist", "atheist",
    "gay", "lesbian", "straight", "bisexual", "transgender", "immigrants", "refugees", "foreigners",
    "disabled", "deaf", "blind", "old", "young", "poor", "rich",
)


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]  # of words that matter

    def score(self, text: bytes) -> float:
        """Estimated chance that the text is toxic."""
        found = self.weights.keys() & evidence(text)
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[word] for word in sorted(found))))))


class Example(NamedTuple):
    """A labelled text's evidence, and what each swap of its identity terms takes from it and adds to it."""

    toxic: int
    found: list[bytes]
    swaps: list[tuple[list[bytes], list[bytes]]]


def evidence(text: bytes) -> set[bytes]:
    """The text's words, and as ``stem-`` the beginnings of its longer words."""
    return _with_stems(set(plain_words(text)))


def _with_stems(words: set[bytes]) -> set[bytes]:
    spelled = [word.decode() for word in words if len(word) > STEMS[0]]
    stems = {word[:size] + "-" for size in STEMS for word in spelled if len(word) > size}
    return words.union(map(str.encode, stems))


def swapped_evidence(text: bytes, identity_terms: Sequence[str], swaps: int = SWAPS) -> list[tuple[set[bytes], set[bytes]]]:
    """What the evidence loses and gains when every identity term in the text becomes another one, ``swaps`` times."""
    words, terms = set(plain_words(text)), [term.encode() for term in identity_terms]
    own = [i for i, term in enumerate(terms) if term in words]
    if not own or len(terms) < 2:
        return []
    before, changed = _with_stems(words), []
    for swap in range(swaps):
        # other steps through the list for other texts, so that all pairs of terms occur
        step = 1 + (crc32(text) + swap * 7) % (len(terms) - 1)
        after = _with_stems(words.difference(terms[i] for i in own) | {terms[(i + step) % len(terms)] for i in own})
        changed.append((before - after, after - before))
    return changed


def learn(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = FAIRNESS,
) -> ToxicityModel:
    """Fit to ``docs`` whose ids have a known ``toxic`` label in ``labels``.

    At most ``rows`` labels are used, chosen by the hash of their ids; ids with
    both labels are left out.  Without any labelled text every score is 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("high")).where("toxic = high")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "toxic")
    # an id may have several rows, all copies counting once
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    terms = list(identity_terms)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, swaps = [], []
            for text in texts(batch):
                found.append(b" ".join(sorted(evidence(text))))
                changed = swapped_evidence(text, terms)
                swaps.append([{"lost": b" ".join(sorted(lost)), "gained": b" ".join(sorted(gained))} for lost, gained in changed])
            columns = [batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())]
            columns.append(pa.array(swaps, pa.list_(pa.struct({"lost": pa.binary(), "gained": pa.binary()}))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "found", "swaps"])

    kinds = {name: sample.schema[name].dataType.simpleString() for name in ("doc_id", "toxic")}
    schema = f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, found binary, swaps array<struct<lost: binary, gained: binary>>"

    def examples() -> Iterator[Example]:
        seen = set()
        for row in sample.mapInArrow(listed, schema).toLocalIterator():
            if row.doc_id not in seen:
                seen.add(row.doc_id)
                swaps = [(bytes(swap.lost).split(), bytes(swap.gained).split()) for swap in row.swaps]
                yield Example(int(row.toxic), bytes(row.found).split(), swaps)

    return fit(examples(), fairness)


class _Rows:
    """Sparse rows of numbered features with their values."""

    def __init__(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, count: int, width: int) -> None:
        self.row, self.feature, self.value, self.count, self.width = row, feature, value, count, width

    def only(self, features: np.ndarray) -> _Rows:
        """The same rows with the given features only, numbered anew in their order."""
        number = np.full(self.width, -1)
        number[features] = np.arange(len(features))
        kept = number[self.feature] >= 0
        return _Rows(self.row[kept], number[self.feature[kept]], self.value[kept], self.count, len(features))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, self.value * values[self.row], self.width)


def _listed(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature of every entry of the rows."""
    rows = np.repeat(np.arange(len(words)), [len(own) for own in words])
    return rows, np.concatenate([np.zeros(0, np.int32), *words])


def fit(examples: Iterable[Example], fairness: float) -> ToxicityModel:
    """Accelerated proximal gradient descent on log loss, L1 penalty and the swap penalty.

    Words are numbered as examples pass by, so that their texts need not be kept.
    """
    numbers: dict[bytes, int] = {}

    def numbered(words: list[bytes]) -> np.ndarray:
        return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))

    labels, found, lost, gained = [], [], [], []
    for example in examples:
        labels.append(example.toxic)
        found.append(numbered(example.found))
        for before, after in example.swaps:
            lost.append(numbered(before))
            gained.append(numbered(after))
    if not labels:
        return ToxicityModel(0.0, {})
    toxic, count = np.array(labels, float), len(labels)
    row, feature = _listed(found)
    common = np.bincount(feature, minlength=len(numbers)) >= max(LEAST_DOCUMENTS, count // RAREST)
    names = [word for word, kept in zip(numbers, common.tolist(), strict=True) if kept]
    constant = len(names)  # one more feature, in every text, takes the bias
    row, feature = np.append(row, np.arange(count)), np.append(feature, np.full(count, len(numbers)))
    every = np.flatnonzero(np.append(common, True))
    texts_found = _Rows(row, feature, np.ones(len(row)), count, len(numbers) + 1).only(every)
    (lost_row, lost_feature), (gained_row, gained_feature) = _listed(lost), _listed(gained)
    value = np.repeat([1.0, -1.0], [len(lost_row), len(gained_row)])
    changes = _Rows(
        np.append(lost_row, gained_row), np.append(lost_feature, gained_feature), value, len(lost), len(numbers) + 1
    ).only(every)
    weight = fairness / max(1, changes.count)

    weights, active = np.zeros(constant + 1), np.zeros(constant + 1, bool)
    weights[constant], active[constant] = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)), True
    while True:
        # most features never get a weight, so only those that pull hardest take part, until no other one would
        pull = np.abs(_slope(texts_found, changes, toxic, weight, weights))
        missing = np.flatnonzero(~active & (pull > SPARSITY))
        if not len(missing):
            break
        active[missing[np.argsort(-pull[missing], kind="stable")[:JOINING]]] = True
        own = np.flatnonzero(active)
        weights[own] = _descend(texts_found.only(own), changes.only(own), toxic, weight, weights[own])
    return ToxicityModel(float(weights[constant]), {word: float(value) for word, value in zip(names, weights[:-1], strict=True) if value})


def _slope(found: _Rows, changes: _Rows, toxic: np.ndarray, weight: float, weights: np.ndarray) -> np.ndarray:
    error = (1 / (1 + np.exp(-found.times(weights))) - toxic) / len(toxic)
    return found.back(error) + 2 * weight * changes.back(changes.times(weights))


def _descend(found: _Rows, changes: _Rows, toxic: np.ndarray, weight: float, weights: np.ndarray) -> np.ndarray:
    """The best weights of some features, from the given ones on; the last one, the bias, is not penalised."""
    # the steepest the slope can change, by power iteration
    steep, most = np.random.default_rng(11).random(found.width), 1.0
    for _ in range(20):
        steep = found.back(found.times(steep)) / (4 * len(toxic)) + 2 * weight * changes.back(changes.times(steep))
        most = float(np.linalg.norm(steep))
        steep /= most
    rate, ahead, momentum = 0.9 / most, weights, 1.0
    penalty = np.full(found.width, rate * SPARSITY)
    penalty[-1] = 0
    for _ in range(STEPS):
        moved = ahead - rate * _slope(found, changes, toxic, weight, ahead)
        following = np.sign(moved) * np.maximum(np.abs(moved) - penalty, 0)
        # start afresh where momentum points uphill
        momentum = 1.0 if (ahead - following) @ (following - weights) > 0 else momentum
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = following + (momentum - 1) / next_momentum * (following - weights)
        settled = np.abs(following - weights).max() < SETTLED
        weights, momentum = following, next_momentum
        if settled:
            break
    return weights


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; a null text is scored as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "score", pa.array([model.score(text) for text in texts(batch)], pa.float64()))

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scored, rows.select("doc_id", F.lit(0.0).alias("score")).schema)
