"""Odd fields, long headers, repeated deliveries and unreadable tables."""

from __future__ import annotations

import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_fields
from starmart.operators.quality import column_profile, with_reasons
from starmart.sources.delimited import first_line


@pytest.mark.parametrize(
    "line, fields",
    [
        ('"a"b;c', ['"a"b', "c"]),
        ('"a" ;c', ['"a" ', "c"]),
        ('x;"' + "a;" * 10_000 + '";y', ["x", "a;" * 10_000, "y"]),
        ('"' + '""' * 20_000 + '";z', ['"' * 20_000, "z"]),
    ],
)
def test_quoted_fields_of_any_length_keep_all_text(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(parse_fields(F.col("line"))).first()[0] == fields


def test_a_header_may_be_longer_than_one_read(tmp_path):
    header = ";".join(f"COLUMN_{i}" for i in range(20_000)).encode()
    (tmp_path / "long.csv").write_bytes(header + b"\r\n1;2\n")
    (tmp_path / "bare.csv").write_bytes(b"A;B")
    files = pyarrow.fs.LocalFileSystem()
    assert first_line(files.open_input_stream(str(tmp_path / "long.csv"))) == header
    assert first_line(files.open_input_stream(str(tmp_path / "bare.csv"))) == b"A;B"


def archive(name: str, *records: bytes) -> list[tuple]:
    header = b"NU_ANO_CENSO;CO_ENTIDADE;NO_ENTIDADE;CO_UF;CO_MUNICIPIO"
    return [(name, 0, "Escolas.csv", i + 1, line) for i, line in enumerate((header, *records))]


LINES = "archive string, member_index int, member string, line_no int, line binary"


def test_profile_tells_instants_apart_at_a_clock_change(spark):
    instants = spark.range(2).select(F.timestamp_seconds(1518919200 + 3600 * F.col("id")).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert column_profile(instants).first()["n_distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rules_hold_for_the_largest_counts(spark):
    most = 2**31 - 1
    names = ["CO_MUNICIPIO", "CO_UF", "CO_REGIAO", "TP_DEPENDENCIA", "NU_COMPUTADOR", "NU_COMP_ADMINISTRATIVO", "NU_COMP_ALUNO"]
    names += ["NU_SALAS_UTILIZADAS", "NU_SALAS_EXISTENTES", "NU_FUNCIONARIOS"]
    row = spark.createDataFrame([(10, 1, 1, 1, 5, most, most, 1, 1, 1)], ", ".join(f"{n} int" for n in names))
    places = spark.createDataFrame([(10, 1, 1)], "CO_MUNICIPIO int, CO_UF int, CO_REGIAO int")
    assert with_reasons(row, places).first()["reasons"] == ["computers_mismatch"]
