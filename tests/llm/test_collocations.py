import random
import re
from collections import Counter, defaultdict

from corpus import documents, odd_documents
from ticklake.llm import collocations as mined
from ticklake.llm.collocations import collocations


def plain_collocations(rows, least, keep):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in candidates.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in candidates.items()):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:keep], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


def test_results_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    words = ["New", "york", "the", "The", "of", "é", "É", "漢字", "in-law", "x1", "\xa0"]
    texts = []
    for _ in range(400):
        parts = [rng.choice(["new york city hall", "the the the the the", "Of THE", *words]) for _ in range(rng.randrange(0, 30))]
        texts.append("".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\r\n", "."]) for p in parts))
    langs = [rng.choice(["en", "en", "de", None, "und", ""]) for _ in texts]
    expected = plain_collocations(zip(texts, langs), 30, 40)
    assert len({r[0] for r in expected}) == 4 and any(r[2].count(" ") == 3 for r in expected)
    docs = documents(spark, texts, langs)
    got = collocations(docs, keep=40)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    monkeypatch.setattr(mined, "FILTER_BITS", 6)
    assert {tuple(r) for r in collocations(docs, keep=40).collect()} == expected


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert {tuple(r) for r in collocations(docs, least=2).collect()} == plain_collocations(rows, 2, 2000)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(documents(spark, [None, "", "alone"])).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(mined, "PART", 10)
    texts = [b"One two three four five six. Seven", b"", b"eight,nine\tten eleven"]
    parts = list(mined._parts(texts))
    assert b"".join(parts) == b"one two three four five six\n seven\n\neight\nnine ten eleven" and len(parts) > 2
    assert all(p.startswith(b"\n") for p in parts[1:])
