import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from corpus import documents, odd_documents
from ticklake.llm.mixing import mix_sources


def plain_targets(sizes, weights, share, repeats):
    """Divides the budget by weight over and over until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(sizes)
    left = share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= repeats * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("weights, share, repeats", [((5, 2, 1), Fraction(3, 2), 2), ((1, 3), Fraction(1, 2), 1)])
def test_sources_reach_their_targets(spark, weights, share, repeats):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "a", "b", "é", "Z", None]) for _ in range(600)]
    texts = ["word\t\n" * rng.choice([0, 3, 40, 700]) for _ in range(600)] + ["x " * 9000]
    docs = documents(spark, texts, sources=sources + ["b"])
    rows = mix_sources(docs, weights, share, repeats).collect()
    assert sorted(r.doc_id for r in rows) == list(range(601))
    sizes = Counter()
    for source, text in zip([*sources, "b"], texts):
        sizes[source] += len(text.split())
    expected, taken = plain_targets(sizes, weights, share, repeats), defaultdict(int)
    for r in rows:
        assert r.size == len(texts[r.doc_id].split()) and r.source_size == sizes[r.source]
        assert math.isclose(r.target, expected[r.source]) and 0 <= r.taken <= repeats * r.size
        assert (r.turn is None) == (r.taken == 0)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 2 * 256 for s in sizes)
    assert sum(taken.values()) <= share * sum(sizes.values())
    again = mix_sources(docs.repartition(13), weights, share, repeats).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs, (5, 2, 1), Fraction(3, 2), 2).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.taken for r in rows if r.doc_id in (1, 2, 3)} == {1: 0, 2: 0, 3: 0}
    assert mix_sources(docs.limit(0), (1,)).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, ""]), (1,)).collect()] == [0, 0]
