"""The steps of the school-year star, each runnable on its own.

These jobs expose the building blocks of the full refresh (members, surrogate
keys, key lookups, serial fact ids, integrity checks) over the
``school_year`` table of a data folder, so that each can be inspected and
tested separately.  They share the operators of
:mod:`starmart.operators.model` and :mod:`starmart.operators.keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import key_violations, number_rows
from starmart.operators.model import (
    build_dimensions,
    cast_project,
    column_lookup,
    fact_project,
    lookup_key,
    members,
    star_fields,
)
from starmart.sources.tables import read_table
from starmart.spec import SCHOOL_YEAR_STAR, StarSpec, with_dimensions

RECORD_ID = ["CO_ENTIDADE", "NU_ANO_CENSO", "DT_RECEBIMENTO"]
LOCAL = SCHOOL_YEAR_STAR.dimension("DIM_LOCAL")
DEPENDENCY = SCHOOL_YEAR_STAR.dimension("DIM_TP_DEPENDENCIA")


def _school_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "school_year")


def location_members(df: DataFrame) -> DataFrame:
    """Distinct (CO_UF, CO_MUNICIPIO, CO_REGIAO) tuples, NULL parts included."""
    return members(cast_project(df, LOCAL.fields), LOCAL)


def location_keys(df: DataFrame) -> DataFrame:
    """Location members with dense ids 1..n in ascending tuple order, NULL first."""
    return number_rows(location_members(df), LOCAL.columns)


def resolve_dimension_keys(
    df: DataFrame, spec: StarSpec, carry: list[str], null_keys: str = "unmatched"
) -> DataFrame:
    """``carry`` columns plus one key per dimension of ``spec`` for every input row.

    Dimension columns absent from ``df`` give a NULL key on every row; the
    key is never looked up on the remaining part of a tuple.
    """
    fields = [f for d in spec.dimensions for f in d.fields]
    typed = cast_project(df, fields, missing="null", keep=carry)
    lookup = column_lookup(df)
    available = [c for c, _ in fields if c.upper() in lookup]
    dims, sizes = build_dimensions(typed, spec, available)
    out = typed
    for d in spec.dimensions:
        out = lookup_key(out, dims[d.name], d, sizes[d.name], null_keys, available)
    return out.select(*carry, *[d.key_column for d in spec.dimensions])


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def run_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_members(_school_year(spark, tables_dir))


def run_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_keys(_school_year(spark, tables_dir)).select(*LOCAL.columns, "id")


def run_lookup_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = with_dimensions(SCHOOL_YEAR_STAR, [LOCAL])
    return resolve_dimension_keys(_school_year(spark, tables_dir), spec, RECORD_ID)


def run_lookup_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = with_dimensions(SCHOOL_YEAR_STAR, [DEPENDENCY])
    out = resolve_dimension_keys(_school_year(spark, tables_dir), spec, [*RECORD_ID, "TP_DEPENDENCIA"])
    return out.select(*RECORD_ID, F.col("TP_DEPENDENCIA").cast("int"), "ID_DIM_TP_DEPENDENCIA")


def run_lookup_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the keys of all nine dimensions, row count preserved."""
    return resolve_dimension_keys(_school_year(spark, tables_dir), SCHOOL_YEAR_STAR, RECORD_ID)


def run_fact_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _school_year(spark, tables_dir).select(*RECORD_ID)
    numbered = number_rows(rows, ["NU_ANO_CENSO", "CO_ENTIDADE", "DT_RECEBIMENTO"])
    return numbered.select("id", *RECORD_ID)


def run_primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_violations(_school_year(spark, tables_dir), ["CO_ENTIDADE", "NU_ANO_CENSO"])


def run_build_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine dimensions in one long table: dimension, id, location parts, code."""
    df = _school_year(spark, tables_dir)
    typed = fact_project(df, SCHOOL_YEAR_STAR)
    dims, _ = build_dimensions(typed, SCHOOL_YEAR_STAR)
    out = None
    for d in SCHOOL_YEAR_STAR.dimensions:
        t = dims[d.name]
        if d.name == "DIM_LOCAL":
            part = t.select(
                F.lit(d.name).alias("dimension"), "id", "CO_UF", "CO_MUNICIPIO", "CO_REGIAO",
                F.lit(None).cast("int").alias("code"),
            )
        else:
            part = t.select(
                F.lit(d.name).alias("dimension"), "id",
                *[F.lit(None).cast("int").alias(c) for c in LOCAL.columns],
                F.col(d.columns[0]).cast("int").alias("code"),
            )
        out = part if out is None else out.unionByName(part)
    return out


def run_fact_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = fact_project(_school_year(spark, tables_dir), SCHOOL_YEAR_STAR)
    return typed.select(*[c for c, _ in star_fields(SCHOOL_YEAR_STAR)])


def table_shape(df: DataFrame) -> DataFrame:
    """Rows (repeats counted) and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def run_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_shape(_school_year(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_LOCAL_ORDER = "CO_UF NULLS FIRST, CO_MUNICIPIO NULLS FIRST, CO_REGIAO NULLS FIRST"

DISTINCT_MEMBERS_SQL = "SELECT DISTINCT CO_UF, CO_MUNICIPIO, CO_REGIAO FROM school_year"

SURROGATE_KEY_SQL = f"""
SELECT CO_UF, CO_MUNICIPIO, CO_REGIAO,
       CAST(row_number() OVER (ORDER BY {_LOCAL_ORDER}) AS BIGINT) AS id
FROM (SELECT DISTINCT CO_UF, CO_MUNICIPIO, CO_REGIAO FROM school_year)
"""

LOOKUP_COMPOSITE_KEY_SQL = f"""
WITH d AS ({SURROGATE_KEY_SQL})
SELECT s.CO_ENTIDADE, s.NU_ANO_CENSO, s.DT_RECEBIMENTO, d.id AS ID_DIM_LOCAL
FROM school_year s LEFT JOIN d
  ON s.CO_UF = d.CO_UF AND s.CO_MUNICIPIO = d.CO_MUNICIPIO AND s.CO_REGIAO = d.CO_REGIAO
"""

LOOKUP_SINGLE_KEY_SQL = """
WITH d AS (
  SELECT TP_DEPENDENCIA, CAST(row_number() OVER (ORDER BY TP_DEPENDENCIA NULLS FIRST) AS BIGINT) AS id
  FROM (SELECT DISTINCT TP_DEPENDENCIA FROM school_year)
)
SELECT s.CO_ENTIDADE, s.NU_ANO_CENSO, s.DT_RECEBIMENTO, s.TP_DEPENDENCIA, d.id AS ID_DIM_TP_DEPENDENCIA
FROM school_year s LEFT JOIN d ON s.TP_DEPENDENCIA = d.TP_DEPENDENCIA
"""

FACT_ROW_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY NU_ANO_CENSO, CO_ENTIDADE, DT_RECEBIMENTO) AS BIGINT) AS id,
       CO_ENTIDADE, NU_ANO_CENSO, DT_RECEBIMENTO
FROM school_year
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT CO_ENTIDADE, NU_ANO_CENSO, CAST(count(*) AS BIGINT) AS n_rows
FROM school_year GROUP BY 1, 2
HAVING count(*) > 1 OR CO_ENTIDADE IS NULL OR NU_ANO_CENSO IS NULL
"""

_FLAG_DIMENSION_SQL = """
SELECT 'DIM_{c}' AS dimension,
       CAST(row_number() OVER (ORDER BY {c} NULLS FIRST) AS BIGINT) AS id,
       CAST(NULL AS INTEGER) AS CO_UF, CAST(NULL AS INTEGER) AS CO_MUNICIPIO,
       CAST(NULL AS INTEGER) AS CO_REGIAO, {c} AS code
FROM (SELECT DISTINCT {c} FROM school_year)
"""

BUILD_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'DIM_LOCAL' AS dimension, id, CO_UF, CO_MUNICIPIO, CO_REGIAO, "
        f"CAST(NULL AS INTEGER) AS code FROM ({SURROGATE_KEY_SQL})"
    ]
    + [_FLAG_DIMENSION_SQL.format(c=d.columns[0]) for d in SCHOOL_YEAR_STAR.dimensions[1:]]
)

FACT_PROJECT_SQL = "SELECT " + ", ".join(c for c, _ in star_fields(SCHOOL_YEAR_STAR)) + " FROM school_year"

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'school_year') AS INTEGER)
         AS n_columns
FROM school_year
"""

_ALL_KEYS = ",\n  ".join(
    ["l.id AS ID_DIM_LOCAL"]
    + [f"d{i}.id AS ID_DIM_{d.columns[0]}" for i, d in enumerate(SCHOOL_YEAR_STAR.dimensions[1:])]
)
_ALL_JOINS = "\n".join(
    [
        f"LEFT JOIN ({SURROGATE_KEY_SQL}) l ON s.CO_UF = l.CO_UF AND s.CO_MUNICIPIO = l.CO_MUNICIPIO "
        "AND s.CO_REGIAO = l.CO_REGIAO"
    ]
    + [
        f"LEFT JOIN (SELECT {d.columns[0]} AS v, CAST(row_number() OVER (ORDER BY {d.columns[0]} NULLS FIRST) AS BIGINT) "
        f"AS id FROM (SELECT DISTINCT {d.columns[0]} FROM school_year)) d{i} ON s.{d.columns[0]} = d{i}.v"
        for i, d in enumerate(SCHOOL_YEAR_STAR.dimensions[1:])
    ]
)

LOOKUP_ALL_DIMENSIONS_SQL = f"""
SELECT s.CO_ENTIDADE, s.NU_ANO_CENSO, s.DT_RECEBIMENTO,
  {_ALL_KEYS}
FROM school_year s
{_ALL_JOINS}
"""
