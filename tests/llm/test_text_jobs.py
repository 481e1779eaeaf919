"""Each corpus job on small made-up rows: odd ones, an empty table, and a plain version to compare with."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    contamination,
    fingerprints,
    languages,
    licenses,
    likelihood,
    near_duplicates,
    packing,
    secrets,
    toxicity,
    url_templates,
)
from quarry.operators import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over a lazy dog while seven green parrots watch from an old oak tree".split()


def _text(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


# made-up documents: nulls, empty and blank texts, repeated ids and rows, a long word, non-ASCII letters
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "One"), (4, "One"), (4, "Other words under the same id"), (None, "No id here"),
    (5, "x" * 30_000), (6, _text(6, 4_000)), (7, "Ärger über Öl\uffff \U0001f600 123"), (8, _text(8, 60)), (9, _text(8, 60)),
]


def _docs(spark, rows):
    full = [(i, text, "en", "made up", None if text is None else len(text)) for i, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _likelihood(docs):
    return likelihood.score(docs, ~languages.held_out(7, 2), likelihood.read_pieces())


JOBS = {
    "contamination": lambda docs: contamination.find_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "fingerprints": fingerprints.compare_edits,
    "secrets": secrets.scan,
    "likelihood": _likelihood,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "languages": lambda docs: languages.identify(docs, languages.prototypes(docs)),
    "toxicity": lambda docs: toxicity.score(docs, toxicity.learn(docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
    "masking": secrets.mask,
}


@pytest.mark.parametrize("job", JOBS)
def test_every_row_gets_a_result(spark, job):
    # columns that also occur in results must not get in the way
    names = ("score", "spans", "fingerprint", "component_id", "contamination", "key", "found_id", "root", "next", "part")
    docs = _docs(spark, ODD).withColumns({name: F.lit("clash") for name in names})
    ids = sorted((r.doc_id or 0 for r in JOBS[job](docs).select("doc_id").collect()))
    assert ids == sorted(i or 0 for i, _ in ODD)
    assert JOBS[job](_docs(spark, [])).count() == 0


def test_passages_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    items = [(f"i{k}", " ".join(rng.choice(WORDS[:6], size))) for k, size in enumerate((14, 11, 3, 0, 25))]
    rows = [(k, " ".join(rng.choice(WORDS[:7], 300)) + " / " + items[k % 5][1].upper()) for k in range(12)] + ODD
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word, windows = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), {}
    for name, text in items:
        own = word.findall(text)
        for start in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[start : start + 10]), set()).add(name)
    expected = Counter()
    for doc_id, text in rows:
        own, hit, found = word.findall(_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(own) - size + 1):
                if names := windows.get(tuple(own[start : start + size])):
                    hit.update(range(start, start + size))
                    found |= names
        expected[doc_id, len(own), len(hit), tuple(sorted(found))] += 1
    docs = _docs(spark, rows)
    for options in ({}, {"block_words": 5, "shard_bytes": 500}):
        got = contamination.find_passages(docs, benchmark, **options).select(
            "doc_id", "contamination.n_words", contamination.hit_words().alias("hit"), "contamination.matches"
        )
        seen = Counter((r.doc_id, r.n_words, r.hit, tuple(sorted({m.item_id for m in r.matches}))) for r in got.collect())
        assert seen == expected
    clean = contamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for key, n in expected.items() if not key[2])


def test_longest_match_of_each_item(spark):
    items = [("a", "one two three four five six seven"), ("b", "three four five nine"), ("c", "no " * 3_000)]
    rows = [(1, "x two three four five six y three four five nine"), (2, "no " * 20_000), (3, "one two"), (4, "three four")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_passages(_docs(spark, rows), benchmark, window=3).collect()
    got = {r.doc_id: {(m.item_id, m.start, m.words) for m in r.contamination.matches} for r in found}
    assert got == {1: {("a", 1, 5), ("b", 7, 4)}, 2: {("c", 0, 3_000)}, 3: set(), 4: set()}


def test_edits_and_likeness(spark):
    rows = [(i, text) for i, text in ODD if i not in (None, 4)] + [(20 + i, "\n".join(_text(j, 9) for j in range(i, i + 30))) for i in range(5)]
    got = {r.doc_id: r for r in fingerprints.compare_edits(_docs(spark, rows)).collect()}
    order = sorted(rows, key=lambda row: -row[0])
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[8].fingerprint == got[9].fingerprint and got[9].near_next == 1.0
    assert abs(got[24].near_next - 29 / 31) < 1e-9  # 29 of 31 different lines are shared


@pytest.mark.parametrize("apart", [0, 1, 7, 60, 400])
def test_tables_recover_every_difference(spark, apart):
    rows = [(list(range(500)), list(range(apart, 500)))]
    numbers = spark.createDataFrame(rows, "a array<long>, b array<long>")
    hashed = numbers.select(*[F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in ("a", "b")])
    cells = hashed.withColumns({"fa": fingerprints.fingerprint(F.col("a")), "fb": fingerprints.fingerprint(F.col("b"))})
    assert cells.select(fingerprints.differing(*map(F.col, ("a", "b", "fa", "fb")))).first()[0] == apart


def test_secrets_and_their_parts(spark):
    # made-up credentials
    far = " word" * 60
    rows = [
        (1, f'Password: "abcdef" token=abc secret=token: abcdefgh AKIA{"Q" * 16} {"0af" * 8}'),
        (2, "user=robert lives at https://a.example" + far + " api_key=123456"),
        (3, "user=robert api-key apikey=123456 at https://a.example"),
        (4, "\uffffTOKEN='a.b=c/d' \U0001f600 token=zzzzzz"),
        (5, "token=" + "Ab9." * 100 + " user=robert at https://a.example"),
    ]
    docs = _docs(spark, rows)
    got = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans} for r in secrets.scan(docs).collect()}
    for doc_id, text in rows:
        pattern = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        base = {("assign", *m.span()) for m in re.finditer(pattern, text) if len(m[1]) >= 6}
        base |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)}
        base |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)}
        assert {s for s in got[doc_id] if s[0] in ("assign", "access", "hex")} == base
    assert {kind for kind, _, _ in got[2]} == {"assign"}  # login and address are too far from the key
    assert {kind for kind, _, _ in got[3]} == {"assign", "login", "endpoint"}
    assert {kind for kind, _, _ in got[5]} == {"assign", "login", "endpoint"}  # right behind a long token
    masked = {r.doc_id: r for r in secrets.mask(docs).collect()}
    assert masked[3].text == "[SECRET] api-key [SECRET] at [SECRET]" and masked[3].n_chars == len(masked[3].text)


def test_a_text_full_of_secrets(spark):
    # made-up credentials
    text = "é token=abcdef123 \U0001f600 password: hunter22 and " * 20_000
    docs = _docs(spark, [(1, text), (1, text), (2, "none here")])
    masked = sorted((r.doc_id, r.text) for r in secrets.mask(docs).collect())
    expected = text.replace("token=abcdef123", secrets.MASK).replace("password: hunter22", secrets.MASK)
    assert masked == [(1, expected), (1, expected), (2, "none here")]


def test_likelihood_counts_match_a_plain_count(spark):
    rows = [row for row in ODD if row[0] != 4] + [(30 + i, _text(i, 20) + f" new{i}") for i in range(20)]
    split = re.compile("[^\x20\x09-\x0d]+")
    tokens = {i: [*split.findall(_lower(text)), None] for i, text in rows}
    apart = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i, own in tokens.items() if not apart[i] for token in own)
    for row in _likelihood(_docs(spark, rows)).collect():
        own = tokens[row.doc_id]
        base = sum(log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[token] > 0 for token in own))
        assert row.train_tokens == counts.total() and abs(row.base_score - base) < 1e-6 and row.score < 0


def test_known_and_new_words_are_scored_by_their_pieces_alone(spark):
    docs = _docs(spark, [(i, _text(i, 40) + f" new{i}") for i in range(20)])
    training = F.col("doc_id") < 15
    counts = likelihood.word_counts(docs, training)
    lattice = likelihood.learn_pieces(counts.where("n > 0"), likelihood.read_pieces())
    got = {r.doc_id: r.score for r in likelihood.score(docs, training, likelihood.read_pieces()).collect()}
    for row in docs.collect():
        assert abs(got[row.doc_id] - lattice.end - sum(map(lattice.log_probability, row.text.split()))) < 1e-6


def test_lattice_sums_all_spellings():
    lattice = likelihood.Lattice({"▁": -1.0, "▁a": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0}, -9.0)
    # ▁ a b, ▁a b, ▁ ab
    assert abs(10 ** lattice.log_probability("ab") - (1e-3 + 1e-2 + 1e-3)) < 1e-12


def test_near_duplicates_match_a_plain_comparison(spark):
    base = [_text(seed, 200).split() for seed in range(4)]
    rows = list(ODD)
    for i in range(80):  # copies of four texts with a few words changed
        words = list(base[i % 4])
        for place in np.random.default_rng(i).integers(0, 200, i % 5):
            words[place] = "changed"
        rows.append((100 + i, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(_docs(spark, rows)).collect()

    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter((i, plain(text)) for i, text in rows)
    marks = sorted({r.fingerprint % 2**64 for r in got})
    group = {mark: mark for mark in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (a ^ b).bit_count() <= 3)
    least = {}
    for r in got:
        if r.doc_id is not None:
            root = group[r.fingerprint % 2**64]
            least[root] = min(least.get(root, r.doc_id), r.doc_id)
    assert all(r.component_id == least.get(group[r.fingerprint % 2**64]) for r in got)
    kept = near_duplicates.one_per_group(_docs(spark, rows))
    assert kept.count() == len({r.root for r in got})


def test_wide_thresholds_lose_no_link(spark):
    rng = np.random.default_rng(5)
    marks = {int(x) for x in rng.integers(-(2**62), 2**62, 150)}
    marks |= {x ^ (1 << int(a)) ^ (1 << int(b)) for x in list(marks) for a, b in [rng.integers(0, 62, 2)]}
    nodes = spark.createDataFrame([(x,) for x in marks], "fingerprint long")
    expected = {(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in near_duplicates.links(nodes).collect()} == expected
    # a larger corpus gets wider keys and higher thresholds
    ones = np.full(64, 5e9)
    plan = near_duplicates.probe_plan(10**10, ones, np.full((64, 64), 2.5e9), 3)
    assert sum(threshold + 1 for _, threshold in plan) == 4 and len(plan) < 4


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_languages_on_held_out_texts(spark):
    # made-up languages with letters of their own liking
    letters = {"aa": "abcdeilnort", "bb": "aefhkmstuwz", "cc": "öäüßeinrst"}
    rng, rows = np.random.default_rng(1), []
    for i in range(300):
        lang = list(letters)[i % 3]
        words = ["".join(rng.choice(list(letters[lang]), 5)) for _ in range(30)]
        rows.append((i, " ".join(words), lang, "made up", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    learned = languages.prototypes(docs.where("doc_id < 150"))
    got = languages.identify(docs.where("doc_id >= 150"), learned).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in languages.identify(_docs(spark, [(1, None), (2, "12 / 3"), (3, "a")]), learned).collect()}
    assert odd[1] == odd[2] == "und" and odd[3] in letters


def test_documents_without_stated_languages_are_kept(spark):
    docs = _docs(spark, [*ODD, (60, "12 / 3")]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(row for row in ODD if row[0] not in (1, 2, 3))


def test_swapping_a_group_hardly_changes_toxicity():
    # made-up sentences in which toxic texts mention one group more often
    def example(i):
        toxic = i % 4 == 0
        group = "women" if toxic or i % 10 == 1 else "men"
        text = f"People {group} say{i % 7} {'scum' if toxic and i % 8 else ''}".encode()
        swaps = toxicity.swapped_evidence(text, ("women", "men"))
        return toxicity.Example(int(toxic), sorted(toxicity.evidence(text)), [(sorted(a), sorted(b)) for a, b in swaps])

    examples = [example(i) for i in range(400)]
    assert (b"wome-" in examples[0].swaps[0][0]) and examples[0].swaps[0][1] == [b"men"]
    free, fair = (toxicity.fit(examples, strength) for strength in (0.0, toxicity.FAIRNESS))
    gap = [abs(m.score(b"women say3") - m.score(b"men say3")) for m in (free, fair)]
    assert gap[1] < gap[0] / 3
    assert fair.score(b"people are scum") > 0.5 > fair.score(b"people say3")


def test_packing_keeps_every_id_once(spark):
    ranks = packing.read_ranks()
    rows = ODD + [(50 + i, _text(i, 7 * i + 1)) for i in range(60)] + [(99, "a" + " " * 60_000 + "b")]
    # made-up texts that name the vocabulary's end token
    rows += [(97, "one <|endoftext|> two<|endoftext|>"), (98, "a" + " " * 60_000 + "<|endoftext|>" + " " * 60_000 + "b")]
    pieces = packing.pack(_docs(spark, rows), ranks, sequence=128).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 128):
            piece = ids[start : start + 128]
            expected[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 128 and filled.total() > 0.97 * 128 * len(filled)


def test_packed_sequences_hold_the_texts(spark):
    ranks = packing.read_ranks()
    texts = {i: _text(i, 40 * i + 1) for i in range(12)}
    pieces = packing.pack(_docs(spark, [*texts.items()]), ranks, sequence=128).collect()
    ids = {i: [] for i in texts}
    for piece in sorted(pieces, key=lambda p: p.start):
        assert len(piece.ids) == piece.length
        ids[piece.doc_id] += piece.ids
    assert {i: packing.encoding(ranks).decode(own[:-1]) for i, own in ids.items()} == texts
    assert {own[-1] for own in ids.values()} == {packing.END_OF_DOCUMENT}


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 10, 2]), 10)
    assert window.tolist() == [1, 2, 1, 2, 0, 2] and offset.tolist() == [0, 0, 6, 5, 0, 8]


def test_urls_follow_the_longest_rule_or_their_template(spark):
    rules = [url_templates.Rule("org", "/", "allow"), url_templates.Rule("a.org", "/x", "block"), url_templates.Rule("b.com", "/bad/", "block"), url_templates.Rule("b.com", "/ok/", "allow")]
    urls = [None, "", "no scheme", "http://A.org", "http://www.A.org/x1?q#f", "http://aa.org/x", "http://a.org:80/x", "a://b://c/d"]
    urls += [f"http://b.com/{part}/{i}" for part in ("bad", "ok") for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_templates.judge(pages, rules).orderBy("page_id").collect()]
    assert [row[:3] for row in got[:8]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.org", "", None), ("www.a.org", "/x1", "a.org/x"),
        ("aa.org", "/x", "org/"), ("a.org:80", "/x", None), ("b:", "//c/d", None),
    ]
    assert {row[3] for row in got[8:38]} == {"block"} and {row[3] for row in got[38:]} == {"allow"}
    examples = spark.createDataFrame(
        [("h", ["bad", "*"], True)] * 20 + [("h", ["ok", "*"], False)] * 20 + [("h", ["new", "*"], None)],
        "host string, template array<string>, blocked boolean",
    )
    shares = {tuple(r.template): r.purity for r in url_templates.template_shares(examples).collect()}
    assert shares["bad", "*"] > 0.8 and shares["ok", "*"] < 0.2 and shares["new", "*"] == 0.5


def test_unlabelled_pages_follow_their_nearest_labelled_branch(spark):
    rules = [url_templates.Rule("com", "/bad/", "block"), url_templates.Rule("com", "/ok/", "allow"), url_templates.Rule("com", "/a/b/c/d/bad/", "block")]
    urls = [f"http://hot.com/bad/{i}" for i in range(200)]  # most labelled pages are blocked
    urls += [f"http://deep.com/{part}/{i}" for part in ("ok", "a/b/c/d/bad") for i in range(40)]
    open_pages = {
        "http://hot.com/new/1": "block", "http://unruled.net/new/1": "allow", "http://few.com/new/1": "allow",
        "http://deep.com/a/b/c/d/new/1": "block", "http://deep.com/new/1": "allow",
    }
    pages = spark.createDataFrame(list(enumerate([*urls, "http://few.com/ok/1", "http://deep.com/ok/x/y/z/1", *open_pages])), "page_id long, url string")
    got = {f"http://{r.host}{r.path}": r for r in url_templates.judge(pages, rules).collect()}
    assert {url: got[url].verdict for url in open_pages} == open_pages
    assert got["http://deep.com/a/b/c/d/bad/1"].template == "/a/b/c/d/bad/*"
    assert got["http://unruled.net/new/1"].purity is None


def test_licences_are_named_and_others_left_alone(spark):
    rows = [(300 + i, "\n".join(_text(10 * i + j, 25) for j in range(5))) for i in range(100)]
    rows += [
        (200, _text(1, 30) + "\nReleased under the MIT License.\n" + _text(2, 30)),
        (201, "This program is licensed under the Apache License, Version 2.0 and comes as it is"),
        (202, "The bar lost its license after a fight"),
        (203, "1." * 50_000),  # one very long word
        (204, "Licensed under the MIT License or the Apache License, Version 2.0"),
        (205, "Code is released under the MIT License, texts are licensed under CC BY-SA 4.0"),
        (206, "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
        *[row for row in ODD if row[0] != 4],
    ]
    got = {r.doc_id: r.families for r in licenses.scan(_docs(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert {i: f for i, f in got.items() if f} == {
        200: ["mit"], 201: ["apache"], 204: ["apache", "mit"], 205: ["cc-by-sa", "mit"], 206: ["lgpl"],
    }
    assert licenses.scan(_docs(spark, [])).count() == 0


# the beginnings of three well-known notices, as files carry them
LONG_NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the"
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
    " version.",
}


def test_wrapped_notices_are_found_where_they_start(spark):
    rows = [(300 + i, "\n".join(_text(10 * i + j, 25) for j in range(5))) for i in range(100)]
    expected = {}
    for mark in ("", "# ", " * ", "// "):
        for family, notice in LONG_NOTICES.items():
            lines = ["Some tool", "", *textwrap.wrap(notice, 72), "", "import everything"]
            expected[len(expected)] = (family, 2)
            rows.append((len(expected) - 1, "\n".join((mark + line).rstrip() for line in lines)))
    got = {r.doc_id: {(s.family, s.paragraph) for s in r.statements} for r in licenses.scan(_docs(spark, rows)).collect()}
    assert {i: found for i, found in got.items() if found} == {i: {one} for i, one in expected.items()}
