import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from corpus import documents, odd_documents
from ticklake.llm import divergence
from ticklake.llm.divergence import source_divergence
from ticklake.llm.perfect_hash import PerfectHash


def plain_divergence(rows, least, top):
    held, counts, whole, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [tuple(x or "" for x in r) for r in rows]:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        whole[lang].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, own = rates(whole[lang]), {s: rates(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names if o != s)
            terms = sorted((usual[t] - own[s][t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_results_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Straße", "ZOO", "zoo", "a", "b", "naïve", "漢字", "É", "é", *[f"w{chr(97 + i)}x" for i in range(26)]]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 40))) + rng.choice(["", ".1a_b", "\x00q"]) for _ in range(500)]
    langs, sources = [rng.choice(["en", "en", "de", "", None]) for _ in texts], [rng.choice(["s", "s", "t", "u", None]) for _ in texts]
    texts += [None, "", "alone"]
    langs, sources = [*langs, "en", "fr", "fr"], [*sources, "empty", "x", "y"]
    expected = plain_divergence(zip(texts, langs, sources), 30, 7)
    docs = documents(spark, texts, langs, sources)
    got = source_divergence(docs, 30, 7)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    for name, small in {"BYTES_AT_ONCE": 150, "SHARD": 3, "CELLS": 12}.items():
        monkeypatch.setattr(divergence, name, small)
    assert {tuple(r) for r in source_divergence(docs, 30, 7).collect()} == expected


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence(docs, 2, 50).collect()} == plain_divergence(rows, 2, 50)
    assert source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_its_terms_and_no_others(monkeypatch):
    terms = [f"term{i}".encode() for i in range(5000)]
    for levels in (24, 2):
        monkeypatch.setattr("ticklake.llm.perfect_hash.LEVELS", levels)
        built = PerfectHash.build(terms)
        assert sorted(built.numbers(terms)) == list(range(5000))
        assert [built.terms[i].as_py() for i in built.numbers(terms[:50]).tolist()] == terms[:50]
        assert (built.numbers([f"other{i}".encode() for i in range(5000)]) == -1).all()
    assert PerfectHash.build([]).numbers([b"x"]).tolist() == [-1]


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PART", 5)
    parts = list(divergence._terms("Ab cde-fGhijklm, é".encode()))
    assert len(parts) > 1 and [t for p in parts for t in p] == [b"ab", b"cde", b"fghijklm", "é".encode()]


def test_counters_are_handed_on_in_between(monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 2)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [b"a b b", b"a c"]})
    found = [tuple(r.values()) for b in divergence._document_counts(iter([batch, batch])) for r in b.to_pylist()]
    assert sorted(found) == sorted([("en", b"a", 2), ("en", b"b", 1), ("en", b"c", 1)] * 2)
