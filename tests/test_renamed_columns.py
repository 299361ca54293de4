"""Matching columns by their values, against sums worked out by hand on made-up files."""

from __future__ import annotations

from conftest import rows_of
from starmart.plans.renamed_columns import first_names, match_columns


def test_columns_match_by_their_values(spark):
    files = {
        "escolas_2019_lote001.zip": "A;B;C;GONE\n1;x;5;q\n1;y;6;\n2;x;7;r\n2; x ;8;r",
        "escolas_2020_lote001.zip": "a;FLAG;D;FRESH\n1;x;5;n1\n1;x;9;n2",
        "escolas_2020_lote002.zip": "FRESH;D;FLAG;A\nn3;6;y;2\nn4;;x;2",
        "escolas_2022_lote001.zip": "A;FLAG;E\n1;x;9",
    }
    rows = [(a, 0, "Escolas.csv", n, bytearray(t, "latin-1")) for a, text in files.items() for n, t in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "archive string, member_index int, member string, line_no int, line binary")
    third = round(1 / 4 + 1 / 4, 12)  # 5 and 6, a quarter of C each, a third of D
    expected = [(2020, "D", "C", third), (2020, "FLAG", "B", 1.0), (2020, "FRESH", None, None), (2022, "E", "D", round(1 / 3, 6))]
    assert rows_of(match_columns(lines)) == sorted(expected, key=repr)
    assert match_columns(lines.where("archive like '%2019%'")).count() == 0


def test_names_go_back_to_the_first():
    years = {1: {"A"}, 2: {"B"}, 3: {"B", "X"}, 4: {"C", "X"}}
    assert first_names(years, {(2, "B"): "A", (4, "C"): "B"}) == {(2, "B"): "A", (3, "B"): "A", (4, "C"): "A"}
