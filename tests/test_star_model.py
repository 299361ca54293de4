"""The star builder on small hand-checked inputs and its edge cases."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from starmart.operators.keys import key_violations, number_rows, orphans
from starmart.operators.model import MissingColumnsError, build_dimensions, build_star, resolve_keys
from starmart.spec import DimensionSpec, StarSpec

# Made-up school-year records, small enough to check the star by hand.
GOLDEN = [
    (1, 2017, 35, 3550308, 3, 2, 1, 20),
    (2, 2017, 35, 3550308, 3, 4, 1, 35),
    (3, 2017, 29, 2927408, 2, 3, 0, 0),
    (4, 2017, 29, 2927408, 2, 3, None, None),
    (5, 2017, 29, None, 2, 3, 1, 5),
    (1, 2018, 35, 3550308, 3, 2, 1, 22),
]
GOLDEN_SCHEMA = (
    "SCHOOL_ID long, NU_ANO_CENSO int, CO_UF int, CO_MUNICIPIO int, CO_REGIAO int, "
    "TP_DEPENDENCIA int, IN_INTERNET int, NU_COMPUTADOR int"
)
SPEC = StarSpec(
    fact_name="FACT",
    measures=(("NU_ANO_CENSO", "int"), ("NU_COMPUTADOR", "int")),
    dimensions=(
        DimensionSpec("DIM_LOCAL", (("CO_UF", "int"), ("CO_MUNICIPIO", "int"), ("CO_REGIAO", "int"))),
        DimensionSpec.single("TP_DEPENDENCIA"),
        DimensionSpec.single("IN_INTERNET"),
    ),
    order_by=("NU_ANO_CENSO", "SCHOOL_ID"),
    year_column="NU_ANO_CENSO",
)
FACT = [
    (1, 2017, 20, 3, 1, 3),
    (2, 2017, 35, 3, 3, 3),
    (3, 2017, 0, 2, 2, 2),
    (4, 2017, None, 2, 2, None),
    (5, 2017, 5, None, 2, 3),
    (6, 2018, 22, 3, 1, 3),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)


def test_golden_star(spark, golden):
    star = build_star(golden, SPEC)
    assert rows_of(star.dims["DIM_LOCAL"]) == sorted([(29, None, 2, 1), (29, 2927408, 2, 2), (35, 3550308, 3, 3)], key=repr)
    assert rows_of(star.dims["DIM_TP_DEPENDENCIA"]) == [(2, 1), (3, 2), (4, 3)]
    assert rows_of(star.dims["DIM_IN_INTERNET"]) == sorted([(None, 1), (0, 2), (1, 3)], key=repr)
    assert star.fact.columns == ["id", "NU_ANO_CENSO", "NU_COMPUTADOR", "ID_DIM_LOCAL", "ID_DIM_TP_DEPENDENCIA", "ID_DIM_IN_INTERNET"]
    assert rows_of(star.fact) == sorted(FACT, key=repr)


def test_null_keys_match_option(spark, golden):
    star = build_star(golden, SPEC, null_keys="match")
    got = {r["id"]: r for r in star.fact.collect()}
    assert got[5]["ID_DIM_LOCAL"] == 1 and got[4]["ID_DIM_IN_INTERNET"] == 1


def test_ids_do_not_depend_on_partitioning(spark, golden):
    base = rows_of(build_star(golden, SPEC).fact)
    for n in (1, 3, 7):
        assert rows_of(build_star(golden.repartition(n), SPEC).fact) == base


def test_double_key_is_cast_before_both_sides(spark):
    df = spark.createDataFrame([(1.9, 1)], "TP_DEPENDENCIA double, NU_ANO_CENSO int")
    spec = StarSpec("F", (("NU_ANO_CENSO", "int"),), (DimensionSpec.single("TP_DEPENDENCIA"),))
    star = build_star(df, spec, row_ids=False)
    assert rows_of(star.dims["DIM_TP_DEPENDENCIA"]) == [(1, 1)]
    assert rows_of(star.fact) == [(1, 1)]


def test_missing_columns_listed_in_one_error(spark, golden):
    with pytest.raises(MissingColumnsError, match="IN_INTERNET.*NU_COMPUTADOR"):
        build_star(golden.drop("IN_INTERNET", "NU_COMPUTADOR"), SPEC)


def test_missing_columns_become_typed_nulls(spark, golden):
    star = build_star(golden.drop("IN_INTERNET", "NU_COMPUTADOR"), SPEC, missing="null")
    fact = star.fact
    assert dict(fact.dtypes)["NU_COMPUTADOR"] == "int"
    assert fact.where(F.col("ID_DIM_IN_INTERNET").isNotNull() | F.col("NU_COMPUTADOR").isNotNull()).count() == 0
    assert star.dims["DIM_IN_INTERNET"].count() == 0


def test_partial_location_key_is_never_joined(spark, golden):
    star = build_star(golden.drop("CO_MUNICIPIO"), SPEC, missing="null")
    assert star.fact.count() == 6
    assert star.fact.where(F.col("ID_DIM_LOCAL").isNotNull()).count() == 0


def test_lower_case_header_gives_same_star(spark, golden):
    lower = golden.toDF(*[c.lower() for c in golden.columns])
    assert rows_of(build_star(lower, SPEC).fact) == sorted(FACT, key=repr)


def test_dimensions_sharing_a_column_both_resolve(spark, golden):
    spec = StarSpec(
        "F",
        (("NU_ANO_CENSO", "int"),),
        (
            DimensionSpec("DIM_A", (("CO_UF", "int"), ("CO_REGIAO", "int"))),
            DimensionSpec("DIM_B", (("CO_UF", "int"),)),
        ),
        order_by=("NU_ANO_CENSO", "SCHOOL_ID"),
    )
    star = build_star(golden, spec)
    assert star.fact.where(F.col("ID_DIM_A").isNull() | F.col("ID_DIM_B").isNull()).count() == 0
    assert rows_of(star.dims["DIM_B"]) == [(29, 1), (35, 2)]


def test_integrity_checks_find_planted_violations(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert rows_of(key_violations(ids, ["id"])) == sorted([(1, 2), (None, 1)], key=repr)
    fact = spark.createDataFrame([(1,), (99,), (None,), (99,)], "ID_DIM_X long")
    dims = {"DIM_X": spark.createDataFrame([(1,), (2,), (3,)], "id long")}
    assert rows_of(orphans(fact, dims, {"DIM_X": "ID_DIM_X"})) == [("DIM_X", 99, 2)]


def test_number_rows_matches_row_number_with_a_hot_key(spark):
    # A third of the rows share one key: they must still spread over tasks and number densely.
    rows = [(i % 50, i) for i in range(3000)] + [(7, -1)] * 1500
    df = spark.createDataFrame(rows, "k int, v int").repartition(6)
    got = number_rows(df, ["k", "v"]).select("k", "v", "id")
    want = df.select("k", "v", F.row_number().over(Window.orderBy("k", "v")).cast("long").alias("id"))
    assert rows_of(got) == rows_of(want)


def test_members_are_numbered_in_order_null_first(spark):
    members = spark.createDataFrame([(None,), (3,), (1,), (2,)], "v int").repartition(3)
    assert rows_of(number_rows(members, ["v"], start=10)) == sorted([(None, 10), (1, 11), (2, 12), (3, 13)], key=repr)


def test_dimensions_are_numbered_together_in_their_own_column_order(spark):
    rows = [(i % 7, i % 5, None if i % 11 == 0 else i % 3) for i in range(400)]
    typed = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    specs = [DimensionSpec(n, tuple((c, "int") for c in cols)) for n, cols in (("AB", "ab"), ("CA", "ca"), ("B", "b"), ("C", "c"))]
    dims, sizes = build_dimensions(typed, StarSpec("F", (), tuple(specs)))
    for d in specs:
        places = ["abc".index(c) for c in d.columns]
        members = sorted({tuple(r[i] for i in places) for r in rows}, key=lambda m: [(v is not None, v or 0) for v in m])
        expected = [(*m, i) for i, m in enumerate(members, start=1)]
        assert [tuple(r) for r in dims[d.name].orderBy("id").collect()] == expected and sizes[d.name] == len(expected)


def test_large_dimensions_shuffle_the_fact_once(spark, capsys):
    rows = [(i, i % 7, i % 5, None if i % 11 == 0 else i % 3) for i in range(600)]
    typed = spark.createDataFrame(rows, "m int, a int, b int, c int")
    specs = tuple(DimensionSpec(n, tuple((c, "int") for c in cols)) for n, cols in (("AB", "ab"), ("BC", "bc"), ("C", "c")))
    spec = StarSpec("F", (("m", "int"),), specs)
    dims, sizes = build_dimensions(typed, spec)
    for null_keys in ("unmatched", "match"):
        expected = rows_of(resolve_keys(typed, dims, spec, sizes, null_keys).select("m", *spec.key_columns))
        # No side may be broadcast, as if all dimensions were large.
        for name, value in (("spark.starmart.broadcast.maxRows", "0"), ("spark.sql.autoBroadcastJoinThreshold", "-1")):
            spark.conf.set(name, value)
        try:
            resolved = resolve_keys(typed, dims, spec, sizes, null_keys).select("m", *spec.key_columns)
            capsys.readouterr()
            resolved.explain("formatted")  # before it runs, which would add the adapted plan
            nodes = capsys.readouterr().out.split("\n\n")
            assert rows_of(resolved) == expected
        finally:
            spark.conf.unset("spark.starmart.broadcast.maxRows")
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        exchanges = [n for n in nodes if re.match(r"\(\d+\) Exchange", n.strip())]
        assert sum("m#" in n for n in exchanges) == 1 and len(exchanges) > 1


def test_monotonic_keys_are_unique_and_stable(spark, golden):
    from starmart.operators.keys import with_key

    keyed = with_key(golden.repartition(3), ["SCHOOL_ID"], strategy="monotonic")
    first = rows_of(keyed)
    assert len({r[-1] for r in first}) == len(GOLDEN)
    assert rows_of(keyed) == first


def test_spec_from_a_plain_config():
    config = {
        "fact": "FACT_CENSO_ESCOLAR",
        "measures": [["NU_ANO_CENSO", "int"], ["NU_COMPUTADOR", "int"]],
        "order_by": ["NU_ANO_CENSO", "SCHOOL_ID"],
        "year_column": "NU_ANO_CENSO",
        "dimensions": {
            "DIM_LOCAL": [["CO_UF", "integer"], ["CO_MUNICIPIO", "integer"], ["CO_REGIAO", "integer"]],
            "DIM_TP_DEPENDENCIA": "TP_DEPENDENCIA",
        },
    }
    spec = StarSpec.from_dict(config)
    assert spec.fact_columns == ["id", "NU_ANO_CENSO", "NU_COMPUTADOR", "ID_DIM_LOCAL", "ID_DIM_TP_DEPENDENCIA"]
    assert spec.dimension("DIM_TP_DEPENDENCIA").fields == (("TP_DEPENDENCIA", "int"),)
    assert spec.dimension("DIM_LOCAL").columns == ["CO_UF", "CO_MUNICIPIO", "CO_REGIAO"]


def test_unconvertible_text_fails_or_becomes_null(spark):
    from starmart.operators.model import cast_project

    df = spark.createDataFrame([("x",), ("1.5",), ("3000000000",), (" 7",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        cast_project(df, [("v", "int")]).collect()
    assert rows_of(cast_project(df, [("v", "int")], on_error="null")) == sorted([(None,), (None,), (None,), (7,)], key=repr)


def test_header_only_input_gives_empty_tables(spark):
    from starmart.plans import dashboard

    empty = spark.createDataFrame([], GOLDEN_SCHEMA)
    star = build_star(empty, SPEC)
    assert star.fact.count() == 0
    assert star.fact.columns == SPEC.fact_columns
    for d in SPEC.dimensions:
        assert star.dims[d.name].count() == 0
        assert star.dims[d.name].columns == [*d.columns, "id"]
    assert rows_of(dashboard.latest_census_year(star)) == [(None,)]
    assert rows_of(dashboard.total_schools(star)) == [(0,)]
