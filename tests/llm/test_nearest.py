import math
import random

import numpy as np
from pyspark.sql import functions as F

from ticklake.llm import nearest
from ticklake.llm.nearest import top_by_inner_product


def plain_top(rows, k):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for q, a in whole:
        if q % 5 == 0:
            held = lambda n: max(-(2**63) + 1, min(2**63 - 1, n))
            scores = sorted((-held(sum(x * y for x, y in zip(a, b))), i) for i, b in whole if i != q and len(a) == len(b))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_results_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 7) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 460)]
    rows += [(500, None), (505, []), (510, [1.0, None]), (515, [1.0, float("nan")]), (520, [float("inf")] * 6), (None, [1.0] * 6), (525, [1.0, 2.0]), (526, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in vectors.collect()]
    monkeypatch.setattr(nearest, "CANDIDATES", 90)
    monkeypatch.setattr(nearest, "QUERIES", 40)
    got = top_by_inner_product(vectors, F.col("vec_id") % 5 == 0, k=20).collect()
    assert {tuple(r) for r in got} == plain_top(exact, 20) and len(got) == len({tuple(r) for r in got})


def test_groups_are_visited_until_none_can_help(monkeypatch):
    monkeypatch.setattr(nearest, "GROUP", 7)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(300, 3)) * rng.integers(1, 50, (300, 1)))
    vectors[100:140] = vectors[0]
    table = nearest.PivotTable(np.arange(300), vectors, vectors[:9])
    got = list(zip(*(x.tolist() for x in table.top(np.arange(50), vectors[:50], 5))))
    products = (vectors[:50] @ vectors.T).astype(int).tolist()
    assert got == [(q, i, -s) for q in range(50) for s, i in sorted((-products[q][i], i) for i in range(300) if i != q)[:5]]
    assert (table.bounds(vectors[:50])[:, [0]] >= (vectors[:50] @ table.vectors[:7].T)).all()


def test_large_components_are_exact(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randrange(-(2**n), 2**n)) for _ in range(4)]) for i, n in enumerate([3, 20, 24, 25, 31, 60] * 30)]
    rows += [(200, [3e38] * 4), (205, [1e300] * 4), (206, [1.7e308] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_by_inner_product(vectors, F.col("vec_id") % 5 == 0, k=20).collect()
    assert {tuple(r) for r in got} == plain_top(rows[:-1], 20)


def test_few_rows_and_empty_table(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_by_inner_product(vectors, F.col("vec_id") == 0, k=20).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_by_inner_product(vectors.limit(0), F.col("vec_id") == 0, k=20).count() == 0
