import random
from collections import defaultdict

from corpus import documents, odd_documents

from ticklake.llm.packing import best_fit, pack_documents, packed_sequences


def plain_best_fit(sizes, conflicts, capacity):
    """Tries every bin for every item."""
    bins, chosen = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [b for b in bins if b["room"] >= sizes[i] and not b["keys"] & set(conflicts[i])]
        if not fits:
            fits = [{"room": capacity, "keys": set(), "n": len(bins)}]
            bins.append(fits[0])
        best = min(fits, key=lambda b: (b["room"], b["n"]))
        best["room"] -= sizes[i]
        best["keys"] |= set(conflicts[i])
        chosen[i] = best["n"]
    return chosen


def test_best_fit_equals_trying_every_bin():
    rng = random.Random(3)
    for _ in range(40):
        n = rng.randrange(1, 80)
        sizes = [rng.randrange(1, 101) for _ in range(n)]
        conflicts = [(("source", rng.choice("aaab cdefgh")), ("cluster", rng.randrange(30))) for _ in range(n)]
        assert best_fit(sizes, conflicts, 100) == plain_best_fit(sizes, conflicts, 100)


def test_sequences_keep_whole_texts_and_conflicts_apart(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc é🎉", k=rng.choice([0, 5, 99, 100, 101, 700]))) for _ in range(120)]
    texts[10:20] = [texts[9]] * 10
    sources = [rng.choice(["hot", "hot", "x", "y", "z", None]) for _ in texts]
    rows = packed_sequences(documents(spark, texts, sources=sources), capacity=100).collect()
    pieces = defaultdict(dict)
    for row in rows:
        assert row.n_chars == sum(len(p.text) + 1 for p in row.pieces) <= 100
        for column in (sources, texts):
            held = [column[p.doc_id] for p in row.pieces if column[p.doc_id] is not None]
            assert len(held) == len(set(held))
        for p in row.pieces:
            assert p.part not in pieces[p.doc_id]
            pieces[p.doc_id][p.part] = p.text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in pieces.items()} == dict(enumerate(texts))


def test_lengths_pack_like_texts(spark):
    sized = spark.createDataFrame([(1, "a", 1, 250), (2, "a", 2, 10), (3, None, None, None), (4, "b", 2, 99)], "doc_id long, source string, cluster long, length long")
    rows = pack_documents(sized, capacity=100).collect()
    assert sorted((r.doc_id, r.part, r["size"]) for r in rows) == [(1, 0, 100), (1, 1, 100), (1, 2, 53), (2, 0, 11), (3, 0, 1), (4, 0, 100)]
    where = {(r.doc_id, r.part): r.sequence_id for r in rows}
    assert where[2, 0] != where[1, 2] and where[3, 0] == where[1, 2]


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = packed_sequences(docs).collect()
    texts = sorted((p.text for r in rows for p in r.pieces if p.doc_id != 5))
    assert texts == sorted(r.text or "" for r in docs.collect() if r.doc_id != 5)
    assert packed_sequences(docs.limit(0)).count() == 0
