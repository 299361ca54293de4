"""Sources: delimited text, header drift, Parquet staging, ZIP archives, JDBC, text parsing."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from starmart.functions.parsing import parse_fields, strict_integer
from starmart.sources.delimited import read_delimited, read_delimited_by_name
from starmart.sources.parquet import read_staged, stage


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_strict_integer(spark):
    texts = ["x", "1.5", "NA", "-", " 7", "3000000000", "+7", "007", "-12 ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_integer(F.col("t"))).collect()]
    assert got == [None, None, None, None, 7, None, 7, 7, -12, None, None]


def test_parse_fields_honours_quotes(spark):
    df = spark.createDataFrame([('a;"b;c";;"d""e";',), (";x",), ("",)], "line string")
    got = [r[0] for r in df.select(parse_fields(F.col("line"))).collect()]
    assert got == [["a", "b;c", None, 'd"e', None], [None, "x"], [None]]


def test_latin1_alias_keeps_accents(spark):
    folder = scratch()
    # Made-up municipality rows, written in Latin-1.
    with open(os.path.join(folder, "escolas.csv"), "wb") as f:
        f.write("NO_MUNICIPIO|CO_UF\nSão João|35\n Água Branca |\n".encode("latin-1"))
    df = read_delimited(spark, folder, sep="|", encoding="latin1")
    assert dict(df.dtypes) == {"NO_MUNICIPIO": "string", "CO_UF": "int"}
    assert rows_of(df) == sorted([("São João", 35), (" Água Branca ", None)], key=repr)


def test_glob_aligns_columns_by_name(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(b"A;B\n1;2\n")
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write(b"B;a;C\n3;4;5\n")
    df = read_delimited_by_name(spark, os.path.join(folder, "*.csv"), sep=";")
    assert sorted(df.columns) == ["A", "B", "C"]
    assert rows_of(df.select("A", "B", "C")) == sorted([("1", "2", None), ("4", "3", "5")], key=repr)


def test_glob_by_position_fails_on_header_mismatch(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(b"A;B\n1;2\n")
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write(b"B;A\n3;4\n")
    with pytest.raises(Exception):
        read_delimited_by_name(spark, os.path.join(folder, "*.csv"), sep=";", by_name=False).collect()


def test_stage_refuses_existing_location(spark):
    path = os.path.join(scratch(), "staged")
    df = spark.createDataFrame([(1, 2017, "a"), (2, 2018, None), (2, 2018, None)], "k long, NU_ANO_CENSO int, v string")
    stage(df, path, partition_by=["NU_ANO_CENSO"])
    back = read_staged(spark, path, df.columns)
    assert back.columns == df.columns and rows_of(back) == rows_of(df)
    with pytest.raises(Exception):
        stage(df.limit(1), path, partition_by=["NU_ANO_CENSO"])
    assert rows_of(read_staged(spark, path, df.columns)) == rows_of(df)
