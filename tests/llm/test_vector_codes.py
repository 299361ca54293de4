"""Vector codes against a direct search over all codebook entries, on small invented vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from starmart.llm import vector_codes


def vectors(spark, n: int):
    draw = np.random.default_rng(3)
    rows = [(i * 7, draw.normal(size=12).tolist(), None if i % 5 == 0 else i % 3) for i in range(n)]
    rows += [(1, None, 1), (2, [0.5, None] * 6, 1), (3, [math.nan] * 12, 1), (4, [math.inf] * 12, 1), (7, rows[1][1], 2)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def direct(rows):
    """Codes, errors and codebooks with every distance worked out."""
    sound = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    sound.sort(key=lambda r: (r[0], r[1]))
    parts = np.array([[math.floor(1024 * x) for x in r[1]] for r in sound]).reshape(len(sound), 4, -1)
    books = parts[:256].copy()
    for left in range(4, -1, -1):
        apart = ((parts[:, None] - books) ** 2).sum(axis=3)
        entry, error = apart.argmin(axis=1), apart.min(axis=1).sum(axis=1)
        for part in range(4 if left else 0):
            for e in set(entry[:, part].tolist()):
                own = parts[entry[:, part] == e, part]
                books[e, part] = own.sum(axis=0) // len(own)
    return [(r[0], bytes(c.tolist()).hex(), int(x)) for r, c, x in zip(sound, entry, error)], books.transpose(1, 0, 2)


def test_codes_equal_a_direct_search(spark):
    for n in (3, 400):  # fewer and more vectors than a codebook has entries
        rows, table = vectors(spark, n)
        expected, books = direct(rows)
        learned = vector_codes.learn_codebooks(table)
        assert (learned == books).all()
        found = vector_codes.encode(table, learned)
        assert sorted(tuple(r) for r in found.select("vec_id", "code", "error").collect()) == sorted(expected)


def test_transform_keeps_scaled_distances():
    rows = np.random.default_rng(4).integers(-1000, 1000, (20, 11))
    made = vector_codes.transform(rows)
    assert (np.square(made[:1] - made).sum(axis=1) == 16 * np.square(rows[:1] - rows).sum(axis=1)).all()
    assert (made[:, 0] == rows.sum(axis=1)).all()  # the function without a change of sign comes first


def test_odd_vectors(spark):
    _, table = vectors(spark, 3)
    empty = table.limit(0)
    assert vector_codes.encode(empty, vector_codes.learn_codebooks(empty)).count() == 0
    short = spark.createDataFrame([(None, [1.0], "x"), (1, [1.0, 2.0, 3.0], "y"), (2, [], "z")], "vec_id long, embedding array<double>, code string")
    found = vector_codes.encode(short, vector_codes.learn_codebooks(short)).orderBy("vec_id").collect()
    assert [r["error"] for r in found] == [0, 0, 0] and {len(r["code"]) for r in found} == {8}
    huge = spark.createDataFrame([(1, [1e30] * 8), (2, [-1e30] * 8)], "vec_id long, embedding array<double>")
    assert vector_codes.encode(huge, vector_codes.learn_codebooks(huge)).where("error = 0").count() == 2


def test_query_output(spark, sf001):
    found = vector_codes.run_vector_codes(spark, sf001).collect()
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    expected, books = direct([tuple(r) for r in rows])
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    label = {r[0]: r[2] for r in rows}
    error_of = {}
    for vec_id, _, error in expected:
        error_of[label[vec_id]] = error_of.get(label[vec_id], 0) + error
    assert sorted(tuple(r) for r in found) == sorted((*e, error_of[label[e[0]]], digest) for e in expected)
