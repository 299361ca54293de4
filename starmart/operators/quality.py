"""Load-time data quality: column profiles and rule-based quarantine."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, TimestampType

from starmart.session import broadcast_if_small


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as text that keeps distinct values distinct (binary as hex)."""
    dt = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dt, StringType):
        return col
    if isinstance(dt, BinaryType):
        return F.hex(col)
    if isinstance(dt, TimestampType):
        return F.unix_micros(col).cast("string")  # local text is the same for two instants at a clock change
    return col.cast("string")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values (text compared exactly).

    The table is unpivoted into (column, value) pairs and counted per pair
    with map-side combine, so the shuffle carries each distinct value of each
    column at most once per map task; a second, small aggregation folds the
    pairs per column.  One scan for all columns.
    """
    cols = list(columns) if columns is not None else df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols])).alias(
            "p"
        )
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("value").cast("long").alias("n_distinct"),
    )


# Rule names, in ascending order, as they appear in a row's reasons.
RULES = (
    "bad_dependency",
    "computers_mismatch",
    "location_mismatch",
    "no_municipality",
    "rooms_overused",
    "staff_marker",
)

# NU_FUNCIONARIOS at or above this value is a placeholder, not a head count.
STAFF_MARKER = 88888


def with_reasons(df: DataFrame, municipality: DataFrame) -> DataFrame:
    """``df`` plus ``reasons``: the names of the validation rules a row breaks, sorted.

    A comparison with a NULL operand breaks no rule.  The municipality list is
    broadcast after its size is measured.
    """
    ref = municipality.select(
        F.col("CO_MUNICIPIO").alias("__m_code"), F.col("CO_UF").alias("__m_uf"), F.col("CO_REGIAO").alias("__m_reg")
    )
    joined = df.join(broadcast_if_small(ref), F.col("CO_MUNICIPIO") == F.col("__m_code"), "left")

    def holds(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    checks = {
        "bad_dependency": F.col("TP_DEPENDENCIA").isNull() | ~F.col("TP_DEPENDENCIA").between(1, 4),
        "computers_mismatch": F.col("NU_COMPUTADOR")
        != F.col("NU_COMP_ADMINISTRATIVO").cast("long") + F.col("NU_COMP_ALUNO").cast("long"),
        "location_mismatch": F.col("CO_MUNICIPIO").isNotNull()
        & (
            F.col("__m_code").isNull()
            | (F.col("CO_UF") != F.col("__m_uf"))
            | (F.col("CO_REGIAO") != F.col("__m_reg"))
        ),
        "no_municipality": F.col("CO_MUNICIPIO").isNull(),
        "rooms_overused": F.col("NU_SALAS_UTILIZADAS") > F.col("NU_SALAS_EXISTENTES"),
        "staff_marker": F.col("NU_FUNCIONARIOS") >= STAFF_MARKER,
    }
    reasons = F.array_compact(F.array(*[F.when(holds(checks[name]), F.lit(name)) for name in RULES]))
    return joined.withColumn("reasons", reasons).drop("__m_code", "__m_uf", "__m_reg")
