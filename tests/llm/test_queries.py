"""The jobs over a folder of tables, compared with plain Python on small tables made up for the tests."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from tempfile import mkdtemp

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import fingerprints, packing, queries

WORDS = "river stone lantern market window copper garden winter island thread signal meadow harbour candle".split()
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
OTHER_PASSAGE = "only four words here"


def _text(seed: int, size: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


# made-up documents, passages and credentials
DOCS = {
    **{i: _text(i) for i in range(1, 31)},
    31: _text(1),  # a copy
    32: f"{_text(32)} {PASSAGE.upper()} and {OTHER_PASSAGE}!",
    33: f'{_text(33)} Password: "hunter22" AKIA{"Q" * 16} {"0af" * 8} token=abc {_text(34)}',
    35: None,
    36: "",
    37: "123 456",
    38: "Two words",
}


@pytest.fixture(scope="module")
def folder(spark):
    root = mkdtemp(prefix="tables-", dir="/tmp")
    rows = [(i, text, "en" if i % 3 else None, "made up", len(text or "")) for i, text in DOCS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    items = [("b", PASSAGE), ("a", OTHER_PASSAGE), ("c", "never found anywhere"), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i % 5 == 0)) for i in DOCS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def _rows(df):
    return {row.doc_id: row for row in df.collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _held_out(doc_id, every, remainder):
    return zlib.crc32(str(doc_id).encode()) % every == remainder


def _digest(text):
    return sha256(text.encode()).hexdigest()


def test_benchmark_passages(spark, folder):
    got = _rows(queries.benchmark_passages(spark, folder))
    assert set(got) == set(DOCS)
    for doc_id, row in got.items():
        hit = doc_id == 32
        n_words = len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(DOCS[doc_id])))
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, 15 * hit, 2 * hit)
        assert (row.contaminated, row.items_sha256) == (hit, _digest("a,b" if hit else ""))


def test_document_fingerprints(spark, folder):
    got = _rows(queries.document_fingerprints(spark, folder))
    order = sorted(DOCS, reverse=True)
    for place, doc_id in enumerate(order):
        text, following = DOCS[doc_id] or "", DOCS[order[(place + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), _digest(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == row.edited_fingerprint) == (text.split() == edited.split())
    assert got[1].fingerprint == got[31].fingerprint != got[2].fingerprint


def test_likeness_counts_shared_paragraphs(spark):
    rng = np.random.default_rng(0)
    rows = []
    for size in (0, 1, 3, 40, 700, 5_000):
        own = rng.choice(10_000, size, replace=False).tolist()
        rows += [(own, rng.choice(10_000, other, replace=False).tolist()) for other in (0, size, 2 * size)] + [(own, own[: size // 2 * 2])]
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>")
    hashed = pairs.select("a", "b", *[F.transform(c, lambda x: F.xxhash64(x)).alias(f"{c}_keys") for c in "ab"])
    tables = hashed.select("*", *[fingerprints.fingerprint(F.col(f"{c}_keys")).alias(f"{c}_cells") for c in "ab"])
    likeness = fingerprints.likeness(*map(F.col, ("a_keys", "b_keys", "a_cells", "b_cells")))
    for row in tables.select("a", "b", likeness.alias("near")).collect():
        a, b = set(row.a), set(row.b)
        assert abs(row.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12


def test_document_secrets(spark, folder):
    assigned = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {"assign": assigned, "access": "(AKIA[A-Z0-9]{16,})", "hex": "([0-9a-f]{24,})"}
    for doc_id, row in _rows(queries.document_secrets(spark, folder)).items():
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, DOCS[doc_id] or "")
            if len(m[1]) >= 6
        ]
        base = [name for *_, name in sorted(found)]
        counts = Counter(name.split(":")[0] for name in base)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in patterns)
        assert row.base_sha256 == _digest(",".join(base)) and set(base) <= set(row.spans.split(",")) | {""}
        assert bool(base) == (doc_id == 33)


def test_learned_jobs_keep_rows_apart(spark, folder):
    toxic = _rows(queries.document_toxicity(spark, folder))
    likely = _rows(queries.document_likelihood(spark, folder))
    spoken = _rows(queries.document_languages(spark, folder))
    assert set(toxic) == set(likely) == set(spoken) == set(DOCS)
    for doc_id, text in DOCS.items():
        assert toxic[doc_id].held_out == _held_out(doc_id, 4, 2)
        assert 0 <= toxic[doc_id].score <= 1 and toxic[doc_id].predicted == (toxic[doc_id].score >= 0.3)
        assert likely[doc_id].held_out == _held_out(doc_id, 7, 2)
        assert likely[doc_id].n_tokens == len((text or "").split()) + 1
        assert spoken[doc_id].held_out == _held_out(doc_id, 5, 0)
        assert spoken[doc_id].lang_pred == ("en" if re.search("[a-zA-Z]", text or "") else "und")


def test_near_duplicate_documents(spark, folder):
    def plain_fingerprint(text):
        words = _lower(text).split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))

    expected = {doc_id: plain_fingerprint(text) for doc_id, text in DOCS.items()}
    group = {doc_id: doc_id for doc_id in DOCS}
    for _ in DOCS:
        for a in DOCS:
            group[a] = min(group[b] for b in DOCS if (expected[a] ^ expected[b]).bit_count() <= 3)
    for doc_id, row in _rows(queries.near_duplicate_documents(spark, folder)).items():
        assert (row.fingerprint, row.component_id) == (f"{expected[doc_id]:016x}", group[doc_id])


def test_similar_documents(spark, folder):
    for doc_id, row in _rows(queries.similar_documents(spark, folder)).items():
        words = _lower(DOCS[doc_id]).split()
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        first = 1 if doc_id == 31 else doc_id
        assert (row.n_shingles, row.component_id, row.kept) == (len(shingles), first, doc_id == first)


def test_whole_pipeline(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near duplicates", "benchmarks", "secrets", "packing"]
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {piece.doc_id for piece in pieces}
    assert len(kept & {1, 31}) == 1  # one of two copies
    # without those that have no letter or hold a passage
    assert kept - {1, 31} == set(DOCS) - {1, 31, 32, 35, 36, 37}
    masked = DOCS[33].replace('Password: "hunter22', "[SECRET]").replace("AKIA" + "Q" * 16, "[SECRET]").replace("0af" * 8, "[SECRET]")
    expected = packing.pack(spark.createDataFrame([(33, masked)], "doc_id long, text string"), packing.read_ranks()).collect()
    assert {piece.doc_tokens for piece in pieces if piece.doc_id == 33} == {expected[0].doc_tokens}
    ids = [token for piece in sorted(pieces, key=lambda p: p.start) if piece.doc_id == 33 for token in piece.ids]
    assert packing.encoding(packing.read_ranks()).decode(ids[:-1]) == masked
    places = sorted((piece.sequence_id, piece.offset, piece.length) for piece in pieces)
    for (sequence, offset, length), (following, start, _) in zip(places, places[1:]):
        assert start == (offset + length if sequence == following else 0)


def test_pipeline_over_an_empty_table(spark, folder):
    root = mkdtemp(prefix="tables-", dir="/tmp")
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
