"""Joining small files: rows stay, files get fewer, a stop changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from conftest import rows_of
from starmart.plans import compaction
from starmart.sources.releases import add_release, batch_path, batches, read_batches


def test_small_files_are_joined_and_rows_stay(spark, tmp_path, monkeypatch):
    root = str(tmp_path)

    def append(name, rows):
        table = spark.createDataFrame(rows, "v int, year int").coalesce(1)
        add_release(spark, root, name, lambda b: (table.write.partitionBy("year").parquet(batch_path(root, "t", b)) or ["t"], 0))

    rows = [[(i, 2015 + i % 2) for i in range(20)], [(i, 2015) for i in range(5)] * 2, [(1, None)], [(2, None), (3, 2017)]]
    for i, own in enumerate(rows):
        append(f"append-{i}", own)
    table = lambda release=None: rows_of(read_batches(spark, root, "t", batches(spark, root, release)).drop("batch"))
    files = lambda: {r[0]: r[1] for r in compaction.data_files(spark, root, "t", "year").groupBy("year").count().collect()}
    expected = table()
    assert expected == sorted((r for own in rows for r in own), key=repr)
    assert files() == {2015: 2, 2016: 1, 2017: 1, None: 2}
    kept = compaction.data_files(spark, root, "t", "year").where("year > 2015").select("file")
    before = rows_of(kept)

    write = DataFrameWriter.parquet

    def stop_at_log(self, path, *args, **kwargs):
        if path.endswith("/releases"):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(DataFrameWriter, "parquet", stop_at_log)
        compaction.join_small_files(spark, root, "t", "year")
    assert table() == expected and files()[2015] == 2

    assert compaction.join_small_files(spark, root, "t", "year")
    assert table() == expected and table("append-3") == expected
    assert files() == {2015: 1, 2016: 1, 2017: 1, None: 1}
    assert rows_of(compaction.data_files(spark, root, "t", "year").where("year > 2015").select("file")) == before
    assert not compaction.join_small_files(spark, root, "t", "year")

    # Later appends add to the joined files.
    append("later", [(9, 2015)])
    assert table() == sorted([*expected, (9, 2015)], key=repr) and files()[2015] == 2


def test_joined_files_are_written_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    root, open_files = str(tmp_path), "spark.sql.maxConcurrentOutputFileWriters"
    for i in range(2):
        table = spark.createDataFrame([(i, 2015), (i, 2016)], "v int, year int").coalesce(1)
        add_release(spark, root, f"append-{i}", lambda b: (table.write.partitionBy("year").parquet(batch_path(root, "t", b)) or ["t"], 0))
    write, found = DataFrameWriter.parquet, []

    def noted(self, path, *args, **kwargs):
        if "/t/batch=" in path:
            session = self._df.sparkSession
            found.append((int(session.conf.get(open_files)) > 0, session.conf.get("spark.sql.session.timeZone")))
        return write(self, path, *args, **kwargs)

    # A setting made while the session runs holds for the write too.
    spark.conf.set("spark.sql.session.timeZone", "America/Bahia")
    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", noted)
        assert compaction.join_small_files(spark, root, "t", "year")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(True, "America/Bahia")]
    assert spark.conf.get(open_files) == "0"
    rows = read_batches(spark, root, "t", batches(spark, root)).select("v", "year")
    assert rows_of(rows) == [(0, 2015), (0, 2016), (1, 2015), (1, 2016)]
