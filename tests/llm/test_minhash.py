"""Similar documents against all pairs."""

import random

from quarry.llm import minhash


def plain_groups(docs, percent):
    """Each id's smallest linked id, from all pairs of full shingle sets."""
    sets = {}
    for name, text in docs:
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets[name] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    root = {name: name for name in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {name: low if own == high else own for name, own in root.items()}
    return sorted((name, len(sets[name]), root[name]) for name in sets)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    return words


def documents():
    """Crowds of near copies with few to many edits, chains of small edits, copies, short and empty texts."""
    rng = random.Random(4)
    docs = []
    for crowd in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((30, 120, 400)))]
        docs += [" ".join(edited(rng, base, rng.randrange(1 + len(base) // 12))) for _ in range(25)]
        step = base
        for _ in range(8):
            step = edited(rng, step, max(1, len(base) // 70))
            docs.append(" ".join(step))
    docs += [docs[0]] * 5 + ["a b", "A  b", "a b c", "", None, "", " \n", "word " * 3000, "word " * 10]
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_groups_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 7)
    docs = documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS region")
    assert sorted(map(tuple, minhash.similar_groups(frame).collect())) == plain_groups(docs, 85)


def test_odd_tables_have_groups_too(spark):
    kind = "doc_id long, text string"
    assert minhash.similar_groups(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, "one two three"), (None, "one two three"), (4, "one two three"), (4, "other"), (4, "other"), (None, None)]
    got = minhash.similar_groups(spark.createDataFrame(rows, kind)).collect()
    assert sorted((row.doc_id or 0, row.n_shingles, row.component_id or 0) for row in got) == [
        (0, 0, 0), (0, 1, 4), (0, 1, 4), (4, 1, 4), (4, 1, 4), (4, 1, 4),
    ]
