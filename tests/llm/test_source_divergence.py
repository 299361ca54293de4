"""Distances between sources against their reference SQL."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from starmart.llm import source_divergence

SQL = Path(source_divergence.__file__).with_suffix(".sql").read_text()


def reference(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(SQL).fetchall())


def test_distances_equal_their_sql(spark, sf01):
    found = source_divergence.run_source_divergence(spark, sf01).collect()
    assert sorted(map(tuple, found)) == reference(f"{sf01}/documents.parquet")


def test_odd_rows_and_many_sources(spark, tmp_path, monkeypatch):
    """Invented words: null columns, a language without common terms, and more sources than one tile holds."""
    monkeypatch.setattr(source_divergence, "_TILE", 3)
    monkeypatch.setattr(source_divergence, "_BLOCK", 4)
    draw = random.Random(2)
    rows = [(None, None, None, None), (1, None, "xx", "a"), (2, "Rare", "xx", "b"), (3, "", "xx", None)]
    for i in range(10, 400):
        text = " ".join(draw.choice(["Été", "été", "ÉTÉ", "DON'T", "a1b", "word", "Word", "x_y", "zwölf", "日本"]) for _ in range(draw.randint(0, 12)))
        rows.append((i, text, draw.choice(["en", None]), f"s{draw.randrange(9)}"))
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(path)
    table = spark.read.parquet(path)
    found = sorted(map(tuple, source_divergence.divergence(table).collect()))
    assert found == reference(f"{path}/*.parquet") and {r[2] for r in found} == {"pair", "term"}
    assert source_divergence.divergence(table.limit(0)).count() == 0


def test_terms_counted_in_parts_add_up(monkeypatch):
    """However few terms are held at once, no occurrence and no document is lost or counted twice."""
    texts = [("en", "a", b"Two words, TWO lines\x7fword"), ("en", "b", b"two"), ("en", "a", "Été two".encode()), ("en", "a", b"")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), t)) for t in part]) for part in (texts[:2], texts[2:])]
    expected = {("a", "two"): (3, 2), ("a", "words"): (1, 1), ("a", "lines"): (1, 1), ("a", "word"): (1, 1), ("b", "two"): (1, 1), ("a", "Été"): (1, 1)}
    for held, parts in ((1, 3), (100, 1)):
        monkeypatch.setattr(source_divergence, "_HELD_TERMS", held)
        found, total = list(source_divergence._count_terms(iter(batches))), {}
        for row in (r for batch in found for r in batch.to_pylist()):
            count, documents = total.get(key := (row["source"], row["term"].decode()), (0, 0))
            total[key] = (count + row["count"], documents + row["documents"])
        assert (total, len(found)) == (expected, parts)
