"""Operators that compare rows with one another, against brute force on small invented rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import decontamination, hilbert, maxent, simhash, vector_search


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("aeiounrst") for _ in range(draw.randint(2, 9))) for _ in range(n)]


def corpus(spark, n: int = 120):
    """Texts with exact and near copies, nulls and a repeated row."""
    draw, rows = random.Random(5), [(0, None), (1, ""), (2, "one"), (2, "one")]
    for i in range(3, n):
        if i % 4 or i < 8:
            text = " ".join(words(draw, draw.randint(60, 200)))
        else:
            copy = rows[draw.randrange(4, len(rows))][1].split()
            copy[draw.randrange(len(copy))] = "changed"
            text = " ".join(copy)
        rows.append((i, text))
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_simhash_components_equal_brute_force(spark):
    rows, docs = corpus(spark)
    found = simhash.near_duplicates(docs).collect()
    prints = {r: simhash.fingerprint(r[1] or "") for r in rows}
    least = {r: r[0] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
        if all(least[a] == least[b] for a in rows for b in rows if (prints[a] ^ prints[b]).bit_count() <= 3):
            break
    assert len(found) == len(rows) and len(set(least.values())) < len(rows) - 10
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted((r[0], least[r]) for r in rows)
    kept = simhash.keep_first_of_each_group(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(least.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_also_without_ids(spark):
    alone, twice, named = (" ".join(words(random.Random(i), 80)) for i in (20, 21, 22))
    rows = [(None, alone), (None, twice), (None, twice), (None, named), (5, named), (5, named)]
    kept = simhash.keep_first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, alone), (None, twice), (5, named)], key=repr)


def test_thresholds_meet_the_pigeonhole_principle():
    sample = np.random.default_rng(6).integers(0, 2**63, 500, dtype=np.uint64)
    for n in (100, 10**5, 10**9):
        parts = simhash.allocate(sample, n, 3)
        # Parts left out count as thresholds of -1, which the sum over all parts makes up for.
        assert sum(p.threshold + 1 for p in parts) == 4
        assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)


def test_leaks_are_found_also_with_other_figures_and_names(spark):
    draw = random.Random(7)
    filler = lambda: " ".join(words(draw, 40))
    # Invented questions.
    item = "When the train left, Anna had 12 apples and gave 5 apples to Peter before she walked 12 miles home."
    changed = item.replace("Anna", "Julia").replace("12", "31").replace("5", "8").replace("Peter", "Omar")
    torn = item.replace("12 apples", "31 apples").replace("5 apples", "31 apples")
    rows = [(1, f"{filler()}. {item} {filler()}"), (2, f"{filler()}. {changed} {filler()}"), (3, filler()), (4, None), (5, ""), (6, torn)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (None, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaked_items(docs, items).collect()}
    assert set(found) == {1, 2}
    assert found[1]["changed_slots"] == 0 < found[2]["changed_slots"]
    assert {r["doc_id"] for r in decontamination.remove_leaks(docs, items).collect()} == {3, 4, 5, 6}
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0
    # Missing and shared ids: the leaking row goes, whatever its id, and no other.
    rows = [(None, item), (None, "kept"), (1, item), (1, "kept too"), (1, "kept too"), (2, None)]
    left = decontamination.remove_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(map(str, (r["text"] for r in left))) == ["None", "kept", "kept too", "kept too"]


def test_one_deviating_figure_does_not_hide_a_leak(spark):
    # An invented question with one figure in two places.
    item = "A farmer plants 2 long rows of beans behind the old barn, waters them every evening until the harvest begins, and then sells 2 full baskets at the market near the river."
    apart = item.replace("2 long", "7 long").replace("2 full", "9 full")
    docs = spark.createDataFrame([(1, item.replace("2 full", "3 full")), (2, apart), (3, "Nothing of it.")], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = {r["doc_id"]: r["changed_slots"] for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {1: 1, 2: 2}


def test_verbatim_copies_of_short_and_numeric_items_are_found(spark):
    # Invented questions.
    sums, short = "Evaluate 12 + 7 * 3", "What is the best way to keep bread fresh for long?"
    rows = [(1, f"Now do this. {sums} and go on"), (2, f"they ask (a) {short} and more"), (3, "Evaluate 12 + 8 * 3 of it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, sums), (11, short)], "item_id long, text string")
    found = decontamination.leaked_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(1, 10, 1.0), (2, 11, 1.0)]


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = {i: np.round(draw.normal(size=6), 1).tolist() for i in range(300)}  # rounded: many ties
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    want = []
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    for q in range(0, 300, 50):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank + 1, i, -low) for rank, (low, i) in enumerate(scored[:5])]
    found = vector_search.nearest(df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_neighbours_of_repeated_ids_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", 3)
    draw = np.random.default_rng(10)
    vectors = {i: draw.integers(-9, 9, 4).tolist() for i in range(200)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    df = spark.createDataFrame([*rows, *rows[::2], *rows[::4]], "vec_id long, embedding array<float>").repartition(10)
    want = []
    for q in range(0, 200, 20):
        scored = sorted((-(2**16) * sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank + 1, i, -low) for rank, (low, i) in enumerate(scored[:5])]
    assert sorted(map(tuple, vector_search.nearest(df, F.col("vec_id") % 20 == 0).collect())) == sorted(want)


def test_hilbert_curve_steps_to_neighbouring_cells():
    side = range(16)
    at = {hilbert.curve_index((a, b, c)): (a, b, c) for a in side for b in side for c in side}
    assert sorted(at) == list(range(16**3))
    assert all(sum(abs(x - y) for x, y in zip(at[i], at[i + 1])) == 1 for i in range(16**3 - 1))


def test_shards_are_equal_gapless_runs(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else f"s{i % 5}", i % 7, "hot" if i % 3 else "x") for i in range(1003)]
    df = spark.createDataFrame([*rows, rows[0]], "id long, source string, size int, kind string")
    found = hilbert.assign_shards(df, ("source", "size", "kind")).collect()
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} <= {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hilbert.write_shards(df, str(tmp_path / "shards"), ("source", "size", "kind"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1004
    assert hilbert.assign_shards(df.limit(0), ("source", "size", "kind")).count() == 0


def test_language_model_scores(spark):
    draw = random.Random(9)
    # Two invented languages whose words never mix: the last word tells which comes next.
    lexicons = [words(draw, 40), [w.upper() + "x" for w in words(draw, 40)]]
    rows = [(i, " ".join(draw.choice(lexicons[i % 2]) for _ in range(draw.randint(5, 60)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "unheard-of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    found = maxent.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    split = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, own in split.items() if not held(i) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = split[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(r["doc_id"]), len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    unseen = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert maxent.score_texts(docs.limit(0), F.lit(False)).count() == 0
