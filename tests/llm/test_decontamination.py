import random
import re

from corpus import documents, odd_documents

from ticklake.llm.decontamination import benchmark_hits, drop_contaminated


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        w = plain_words(item)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == w[i : i + n]:
                    hit.update(range(at, at + n))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    rng = random.Random(5)
    common = "the of and to in a is that it was".split()
    word = lambda: rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(60)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 9, 10, 11, 25, 40])))) for i in range(12)]
    items += [(12, "the the the the the the the the the the the the"), (None, "no id on this one"), (14, ""), (15, None), (3, items[3][1])]
    texts = []
    for _ in range(60):
        parts = [word() for _ in range(rng.randrange(80))]
        if rng.random() < 0.7:
            w = plain_words(rng.choice(items[:13])[1])
            a = rng.randrange(len(w))
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = w[a : a + rng.randrange(1, 30)]
        texts.append(rng.choice([" ", ", ", "-"]).join(parts).title())
    texts += ["the " * 30, "No ID -- on: this ONE!", None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(documents(spark, texts), benchmark).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    assert sum(n > 0 for _, n, _ in got.values()) > 10
    kept = {r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()}
    assert kept == {i for i, (_, n, _) in got.items() if n == 0}


def test_close_passages_are_counted_but_not_hit(spark):
    benchmark = spark.createDataFrame([(1, "zebra yak xerus wombat vole urial tapir seal rhino quail")], "item_id int, text string")
    texts = ["see zebra yak xerus wombat vole urial tapir SEAL bear quail", "a rhino and a rhino"]
    row = benchmark_hits(documents(spark, texts), benchmark).where("doc_id = 0").first()
    assert (row.n_hit, row.item_ids, row.n_near) == (0, [], 1)


def test_close_passages_are_found_whichever_word_was_changed(spark):
    words = "zebra yak xerus wombat vole urial tapir seal rhino quail".split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "unrelated item")], "item_id int, text string")
    texts = [" ".join(["see", *words[:i], "bear", *words[i + 1 :]]) for i in range(10)]
    for docs in (documents(spark, texts), documents(spark, texts[3:4])):
        for r in benchmark_hits(docs, benchmark).collect():
            i = r.doc_id if docs.count() > 1 else 3
            runs = [(a, b) for a, b in ((1, i), (i + 2, 10)) if b - a >= 4]
            assert (r.n_hit, r.n_near, [tuple(p) for p in r.near]) == (0, 1, [("1", a, b) for a, b in runs])


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "repeated row"), (2, None)], "item_id int, text string")
    assert benchmark_hits(docs, benchmark).where("n_hit = 2").count() == 2
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert benchmark_hits(docs, benchmark.limit(0)).where("n_hit = 0").count() == docs.count()
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
