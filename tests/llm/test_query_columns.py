"""Columns of the corpus queries over whole tables, compared with plain versions."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from test_collocations import plain_collocations
from test_decontamination import plain_words
from test_divergence import plain_divergence
from test_simhash import plain_components, plain_fingerprint

from ticklake.llm import queries

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "text").collect()}


def test_near_duplicates(spark, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    smallest = plain_components(list(prints.items()))
    rows = queries.near_duplicates(spark, SMALL).collect()
    assert sorted(map(tuple, rows)) == sorted((i, f"{x:016x}", smallest[i]) for i, x in prints.items())


def test_benchmark_contamination(spark, texts):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{SMALL}/benchmark.parquet").collect():
        words = plain_words(item.text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item.item_id))
    rows = queries.benchmark_contamination(spark, SMALL).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        words, hit, items = plain_words(texts[r.doc_id]), set(), set()
        for n in set(map(len, windows)):
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), digest(sorted(items)), bool(hit))


def test_tokens(spark, texts):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = queries.document_tokens(spark, SMALL).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts.items()]
    assert sorted(map(tuple, rows)) == sorted((i, size, n, n > 4096) for i, size, n in expected)


def test_nearest_vectors(spark):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    rows = [r for r in spark.read.parquet(f"{SMALL}/embeddings.parquet").select("vec_id", "embedding").collect() if usable(r.embedding)]
    whole = np.floor(64 * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)
    expected = []
    for i, row in enumerate(rows):
        if row.vec_id % 20 == 0:
            best = sorted((-s, r.vec_id) for r, s in zip(rows, (whole @ whole[i]).tolist()) if r.vec_id != row.vec_id)[:20]
            expected += [(row.vec_id, rank, v, -s) for rank, (s, v) in enumerate(best, 1)]
    got = queries.nearest_vectors(spark, SMALL).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_collocations_and_divergence(spark):
    rows = spark.read.parquet(f"{SMALL}/documents.parquet").select("text", "lang", "source").collect()
    phrases = queries.phrase_collocations(spark, SMALL).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, phrases)) == sorted(plain_collocations([(r.text, r.lang) for r in rows], 30, 2000))
    apart = queries.source_divergence(spark, SMALL).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, apart)) == sorted(plain_divergence(rows, 30, 50))
