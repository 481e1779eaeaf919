"""Log-likelihood of documents under a subword lattice.

A word can be spelled in many ways from the pieces of a public subword
vocabulary.  Its probability is the sum over all of them, each the product of
its pieces' probabilities, found by one forward pass in log space.  Piece
probabilities are estimated from the training words, since the vocabulary ranks
its pieces but has no probabilities for them.

Words are lower-cased (A-Z) runs of anything but ASCII white space, and every
text ends with one end token, written here as the empty word and a piece of its
own.  Each distinct word is scored once.  The few hundred thousand most frequent
words are looked up where texts are read; only the others are joined by a
shuffle.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import spaced_words, texts
from quarry.session import checkpointed

FREQUENT_WORDS = 200_000  # at most so many words can make up one in that many tokens each
COUNTED_WORDS = 500_000  # distinct words a task holds before it passes their counts on
PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
END = b""
END_PIECE = -1


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Lattice:
    """Log10-probabilities of the pieces, of a byte that is in none and of a text's end, and those of words."""

    def __init__(self, pieces: dict[str, float], unseen: float, end: float = 0.0) -> None:
        self.pieces, self.unseen, self.end = pieces, unseen, end
        self.longest = max(map(len, pieces), default=1)

    def log_probability(self, word: str) -> float:
        """Log10 of the summed probability of all spellings; a character that is no piece is spelled by its bytes."""
        text = WORD_START + word
        get, reached = self.pieces.get, [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                reached[start] + weight
                for start in range(max(0, end - self.longest), end)
                if (weight := get(text[start:end])) is not None
            ]
            if not ways or text[end - 1] not in self.pieces:
                ways.append(reached[end - 1] + self.unseen * len(text[end - 1].encode()))
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + log10(sum(10 ** (way - best) for way in ways)))
        return reached[-1]


def score(docs: DataFrame, training: Column, model: bytes) -> DataFrame:
    """Token counts and log10-likelihoods of every row of ``docs``, learned from rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``
    (the lattice).  A null text is an empty one; equal rows are scored alike.
    """
    words = checkpointed(word_counts(docs, training))
    known = words.where("n > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lattice = learn_pieces(known, model)
    rates = tokens, distinct
    often = F.col("n") * FREQUENT_WORDS > tokens
    frequent = {bytes(row.word): _rates(bytes(row.word), row.n, rates, lattice) for row in words.where(often).collect()}

    parts = _document_parts(docs, frequent)
    rare = words.where(~often).mapInArrow(_score_words(rates, lattice), "key long, known int, base double, lattice double")
    joined = parts.join(rare, "key", "left")
    copies = F.sum("n_tokens_start")
    sums = joined.groupBy("doc_id", "text_hash").agg(
        copies.alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.coalesce(F.col("known") * F.col("n"), F.lit(0))).alias("n_known"),
        F.sum(F.col("base_sum") + F.coalesce(F.col("base") * F.col("n"), F.lit(0.0))).alias("base_score"),
        F.sum(F.col("lattice_sum") + F.coalesce(F.col("lattice") * F.col("n"), F.lit(0.0))).alias("score"),
    )
    # equal rows were summed together: share the sums out again
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select(
        "doc_id",
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Each distinct ``word`` of ``docs`` with ``n``, its count in training rows (0 if only others have it)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, learned in zip(texts(batch), batch.column("training").to_pylist(), strict=True):
                words = spaced_words(text)
                counts.update([*words, END] if learned else dict.fromkeys([*words, END], 0))
                if len(counts) > COUNTED_WORDS:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(counts: Counter[bytes]) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def learn_pieces(words: DataFrame, model: bytes) -> Lattice:
    """Piece probabilities from the usual spelling of every training word, weighted by its count."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, counts = _processor(model), Counter()
        for batch in batches:
            words = texts(batch, "word")
            spellings = processor.encode([word.decode() for word in words], num_threads=1)
            for word, pieces, n in zip(words, spellings, batch.column("n").to_pylist(), strict=True):
                for piece in [END_PIECE] if word == END else pieces:
                    counts[piece] += n
        columns = [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "n"])

    counts = words.mapInArrow(spelled, "piece int, n long").groupBy("piece")
    seen = dict(counts.agg(F.sum("n")).collect())
    processor = _processor(model)
    size = processor.get_piece_size()
    total = sum(seen.values()) + size + 1
    plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    pieces = {processor.id_to_piece(i): log10((seen.get(i, 0) + 1) / total) for i in plain}
    return Lattice(pieces, -log10(total), log10((seen.get(END_PIECE, 0) + 1) / total))


def _rates(word: bytes, n: int, rates: tuple[int, int], lattice: Lattice) -> tuple[int, float, float]:
    """Whether the word is known, its smoothed log10-frequency, and its lattice log10-probability."""
    tokens, distinct = rates
    base = log10((n + 1) / (tokens + distinct + 1))
    return int(n > 0), base, lattice.end if word == END else lattice.log_probability(word.decode())


def _key(word: bytes) -> int:
    """64 bits stand for a word in the join: among 100 million words a clash has a chance under 1 in 3,000."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _score_words(rates: tuple[int, int], lattice: Lattice):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = texts(batch, "word")
            found = [_rates(word, n, rates, lattice) for word, n in zip(words, batch.column("n").to_pylist(), strict=True)]
            known, base, marginal = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(map(_key, words), pa.int64()), pa.array(known, pa.int32())]
            columns += [pa.array(base, pa.float64()), pa.array(marginal, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "known", "base", "lattice"])

    return scored


def _document_parts(docs: DataFrame, frequent: dict[bytes, tuple[int, float, float]]) -> DataFrame:
    """For each document one row with the sums over its frequent words, and one row for each other word."""
    zero = 0, 0.0, 0.0

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys, counts, sums = [], [], [], []
            for row, text in enumerate(texts(batch)):
                words = Counter(spaced_words(text))
                words[END] = 1
                rare = [(word, n) for word, n in words.items() if word not in frequent]
                known = base = marginal = 0.0
                for word, n in words.items():
                    rate = frequent.get(word, zero)
                    known, base, marginal = known + n * rate[0], base + n * rate[1], marginal + n * rate[2]
                owners += [row] * (1 + len(rare))
                keys += [None, *(_key(word) for word, _ in rare)]
                counts += [0, *(n for _, n in rare)]
                sums += [(1, words.total(), int(known), base, marginal), *[(0, 0, 0, 0.0, 0.0)] * len(rare)]
            rows = batch.select(["doc_id", "text_hash"]).take(pa.array(owners, pa.int64()))
            columns = [*rows.columns, pa.array(keys, pa.int64()), pa.array(counts, pa.int64())]
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            columns += [pa.array([own[i] for own in sums], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "text_hash", "key", "n", "n_tokens_start", "n_tokens", "n_known", "base_sum", "lattice_sum"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, text_hash long, key long, n long, n_tokens_start long, n_tokens long, n_known long,"
        " base_sum double, lattice_sum double"
    )
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(parted, schema)


def read_pieces(folder: str | None = None) -> bytes:
    """The subword vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()
