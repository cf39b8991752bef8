import re
from collections import defaultdict

import pytest
import xxhash
from corpus import documents, odd_documents

from ticklake.llm.simhash import keep_one_per_group, near_duplicate_groups
from ticklake.operators.components import connected_components


def plain_fingerprint(text):
    """Bit by bit, as the definition reads."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """(id, fingerprint) pairs to the smallest id reachable over links of two bits or fewer."""
    smallest = {i: i for i, _ in rows}
    moved = True
    while moved:
        moved = False
        for i, x in rows:
            for j, y in rows:
                if (x ^ y).bit_count() <= 2 and smallest[j] < smallest[i]:
                    smallest[i], moved = smallest[j], True
    return smallest


def test_groups_equal_brute_force(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    base = " ".join(words[(i * i + 3 * i) % 12] for i in range(400))
    texts = [base, base.upper(), base + " mu", "x " + base, base.replace("zeta", "ZETA!", 1), "short text", "", None, "a b", "a b", "solo"]
    texts += [base[: 900 + 40 * i] for i in range(12)]
    rows = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    expected = plain_components(rows)
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == dict(rows)
    assert {r.doc_id: r.component_id for r in got} == expected
    kept = keep_one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert near_duplicate_groups(docs).count() == docs.count()
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sum(r.text == "repeated row" for r in rows) == 1
    assert sum(r.text is None or not r.text.strip() for r in rows) == 1
    assert sum(r.doc_id is None for r in rows) == 1


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert keep_one_per_group(documents(spark, [])).count() == 0


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(300)], [(0, i) for i in range(1, 50)], [(5, 3), (3, 5), (9, 8), (8, 2), (7, 7)]])
def test_components_of_chains_and_stars(spark, links):
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for start in sorted(near):
        todo = [start] if start not in expected else []
        while todo:
            node = todo.pop()
            if node not in expected:
                expected[node] = start
                todo += near[node]
    got = connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected
