"""Groups of overlapping documents against a comparison of all pairs, on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np

from starmart.llm import jaccard_join


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return frozenset(zip(found, found[1:], found[2:])) if len(found) > 2 else frozenset([tuple(found)] if found else [])


def expected(rows: list[tuple]) -> list[tuple]:
    """Least id of each row's component, by comparing all pairs until nothing changes."""
    sets = [shingles(text) for _, text in rows]
    linked = lambda a, b: a and b and 100 * len(a & b) >= 90 * len(a | b)
    near = [[j for j, b in enumerate(sets) if linked(a, b)] for a in sets]
    least, before = [r[0] for r in rows], None
    while least != before:
        before = least
        least = [min((before[j] for j in [i, *near[i]] if before[j] is not None), default=None) for i in range(len(rows))]
    return sorted(((r[0], len(s), c) for r, s, c in zip(rows, sets, least)), key=repr)


def texts() -> list[tuple]:
    """Exact and near copies, some just below the bar, nulls, short texts and repeated rows."""
    draw = random.Random(8)
    words = lambda n: ["".join(draw.choice("aeiourst") for _ in range(5)) for _ in range(n)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (3, "one"), (4, "one two"), (5, " \t"), (None, "one two"), (None, "alone here now")]
    shared = words(40)
    for i in range(10, 130):
        near = [r[1].split() for r in rows[9:]]
        if i % 3 == 0 or len(near) < 5:
            made = words(draw.randint(30, 150)) + (shared if i % 2 else [])
        else:
            made = list(draw.choice(near))
            for _ in range(draw.randint(0, max(1, len(made) // 40))):
                made[draw.randrange(len(made))] = "changed"
        rows.append((i, " ".join(made)))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = texts()
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(5)
    for shingles_of_a_search in (jaccard_join._SEARCH_SHINGLES, 300):  # the second cuts groups into shards
        monkeypatch.setattr(jaccard_join, "_SEARCH_SHINGLES", shingles_of_a_search)
        found = jaccard_join.near_duplicates(table).collect()
        assert sorted((tuple(r) for r in found), key=repr) == expected(rows)
    assert len({r[2] for r in expected(rows)}) < 90
    assert jaccard_join.near_duplicates(table.limit(0)).count() == 0


def test_search_connects_all_links():
    draw = np.random.default_rng(9)
    for _ in range(20):
        base = draw.integers(0, 10**6, (4, 120))
        sets = [np.unique(np.where(draw.random(120) < draw.choice([0.0, 0.03, 0.06]), draw.integers(0, 10**6, 120), base[i % 4])) for i in range(40)]
        sets = [s.astype(np.uint64) for s in sets]
        links = jaccard_join.linked_sets(sets)
        root = list(range(len(sets)))
        for a, b in links:
            both = np.intersect1d(sets[a], sets[b]).size
            assert 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both)
            root = [root[a] if r == root[b] else r for r in root]
        for a in range(len(sets)):
            for b in range(a):
                both = np.intersect1d(sets[a], sets[b]).size
                assert root[a] == root[b] or 100 * both < 90 * (len(sets[a]) + len(sets[b]) - both)


def test_long_lists_are_joined_across_batches(monkeypatch):
    """Pairs of a list that spans several batches stay connected."""
    import pyarrow as pa

    monkeypatch.setattr(jaccard_join, "_COMPARED", 4)
    n = 30
    rows = pa.table({"shingle": [1] * 3 + [5] * n + [9] * 2, "n": [50] * (n + 5), "node": list(range(n + 5)), "sketch": [bytes(256)] * (n + 5)})
    for size in (3, 7, 100):
        root = list(range(n + 5))
        for out in jaccard_join._block_links(iter(rows.to_batches(max_chunksize=size))):
            pieces = {}
            for a, b, shingle in zip(*(column.to_pylist() for column in out.columns)):
                b = pieces.setdefault(shingle, a) if b is None else b
                root = [root[a] if r == root[b] else r for r in root]
        assert len(set(root[:3])) == len(set(root[3 : n + 3])) == len(set(root[n + 3 :])) == 1


def test_query_output(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jaccard_join.run_jaccard_groups(spark, sf001).collect()), key=repr) == expected(rows)
