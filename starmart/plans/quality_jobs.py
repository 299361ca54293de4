"""Profiling, validation and approximate summaries of the raw census records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.quality import column_profile, with_reasons
from starmart.session import new_run_dir
from starmart.sources.tables import read_table

RECORD_ID = ["CO_ENTIDADE", "NU_ANO_CENSO", "DT_RECEBIMENTO"]


def quarantine_invalid_records(df: DataFrame, municipality: DataFrame, target: str) -> DataFrame:
    """Validate every record once and set failing ones aside.

    One pass over the input writes each row, with its ``reasons``, under
    ``target/records`` partitioned by ``status``: ``status=clean`` is the
    clean table (rows unchanged, repeats kept, empty reasons) and
    ``status=quarantine`` holds the failing rows.  A second, small pass over
    the failing rows alone writes ``target/quarantine``: each distinct
    failing row once (rows equal in school, year and reception time are
    copies) with its reasons.  The input is read once; the partitioned write
    only sorts each task's own rows by status.  Returns the quarantine's
    record ids and reasons, read back.
    """
    spark = df.sparkSession
    checked = with_reasons(df, municipality).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("errorifexists").partitionBy("status").parquet(f"{target}/records")
    failing = spark.read.parquet(f"{target}/records").where(F.col("status") == "quarantine").drop("status")
    failing.dropDuplicates(RECORD_ID).write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine").select(*RECORD_ID, "reasons")


def clean_table_path(target: str) -> str:
    """Folder of the clean records written by :func:`quarantine_invalid_records`."""
    return f"{target}/records/status=clean"


def approx_distinct_schools_by_state(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct schools per state (repeats add nothing)."""
    return df.groupBy("CO_UF").agg(
        F.approx_count_distinct("CO_ENTIDADE", rsd).cast("double").alias("n_schools_est")
    )


def approx_computer_quantiles_by_region(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of computers per record, by region.

    ``percentile_approx`` returns actual values whose rank error is at most
    1/accuracy of the group size, from mergeable per-task sketches.
    """
    q = F.percentile_approx("NU_COMPUTADOR", [0.5, 0.9], accuracy)
    return (
        df.where(F.col("NU_COMPUTADOR").isNotNull())
        .groupBy("CO_REGIAO")
        .agg(q.alias("q"))
        .select("CO_REGIAO", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_top_municipalities(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Municipalities holding at least ``share`` of all records, with their counts.

    Municipality codes are few and bounded, so one aggregation with map-side
    combine counts every code exactly at the cost of a sketch (the shuffle
    carries at most one row per code and map task); reporting exact counts
    meets any error allowance.  The total comes from the same aggregated
    rows, so the input is scanned once.
    """
    counts = df.groupBy("CO_MUNICIPIO").agg(F.count(F.lit(1)).alias("n"))
    # One row per municipality code: a small window.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .where(F.col("CO_MUNICIPIO").isNotNull() & (F.col("n") >= F.lit(share) * F.col("__total")))
        .select("CO_MUNICIPIO", F.col("n").cast("double").alias("n_rows_est"))
    )


def _sy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "school_year")


def run_column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(_sy(spark, tables_dir))


def run_quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "quarantine_invalid_records")
    return quarantine_invalid_records(_sy(spark, tables_dir), read_table(spark, tables_dir, "municipality"), target)


def run_approx_distinct_schools_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_schools_by_state(_sy(spark, tables_dir))


def run_approx_computer_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_computer_quantiles_by_region(_sy(spark, tables_dir))


def run_approx_top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_municipalities(_sy(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

SCHOOL_YEAR_COLUMNS = (
    "CO_ENTIDADE", "NU_ANO_CENSO", "NO_ENTIDADE", "CO_REGIAO", "NO_REGIAO", "CO_UF", "SG_UF", "NO_UF",
    "CO_MUNICIPIO", "NO_MUNICIPIO", "TP_DEPENDENCIA", "TP_LOCALIZACAO", "TP_SITUACAO_FUNCIONAMENTO",
    "IN_AGUA_POTAVEL", "IN_ENERGIA_INEXISTENTE", "IN_ESGOTO_INEXISTENTE", "IN_BANHEIRO", "IN_BIBLIOTECA",
    "IN_REFEITORIO", "IN_COMPUTADOR", "IN_INTERNET", "IN_EQUIP_NENHUM", "NU_SALAS_EXISTENTES",
    "NU_SALAS_UTILIZADAS", "NU_COMPUTADOR", "NU_COMP_ADMINISTRATIVO", "NU_COMP_ALUNO", "NU_FUNCIONARIOS",
    "QT_DOC_BAS", "QT_DOC_INF", "QT_DOC_FUND", "QT_DOC_MED", "QT_MAT_BAS", "QT_MAT_INF", "QT_MAT_FUND",
    "QT_MAT_MED", "QT_MAT_BAS_ND", "QT_MAT_BAS_BRANCA", "QT_MAT_BAS_PRETA", "QT_MAT_BAS_PARDA",
    "QT_MAT_BAS_AMARELA", "QT_MAT_BAS_INDIGENA", "NO_ARQUIVO", "DT_RECEBIMENTO",
)

COLUMN_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct "
    f"FROM school_year"
    for c in SCHOOL_YEAR_COLUMNS
)

QUARANTINE_INVALID_RECORDS_SQL = """
WITH j AS (
  SELECT s.*, m.CO_MUNICIPIO AS m_code, m.CO_UF AS m_uf, m.CO_REGIAO AS m_reg
  FROM school_year s LEFT JOIN municipality m ON s.CO_MUNICIPIO = m.CO_MUNICIPIO
),
r AS (
  SELECT CO_ENTIDADE, NU_ANO_CENSO, DT_RECEBIMENTO, list_filter([
    CASE WHEN TP_DEPENDENCIA IS NULL OR TP_DEPENDENCIA NOT BETWEEN 1 AND 4 THEN 'bad_dependency' END,
    CASE WHEN coalesce(NU_COMPUTADOR <> NU_COMP_ADMINISTRATIVO + NU_COMP_ALUNO, false) THEN 'computers_mismatch' END,
    CASE WHEN CO_MUNICIPIO IS NOT NULL AND (m_code IS NULL OR coalesce(CO_UF <> m_uf, false)
              OR coalesce(CO_REGIAO <> m_reg, false)) THEN 'location_mismatch' END,
    CASE WHEN CO_MUNICIPIO IS NULL THEN 'no_municipality' END,
    CASE WHEN coalesce(NU_SALAS_UTILIZADAS > NU_SALAS_EXISTENTES, false) THEN 'rooms_overused' END,
    CASE WHEN coalesce(NU_FUNCIONARIOS >= 88888, false) THEN 'staff_marker' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM j
)
SELECT DISTINCT CO_ENTIDADE, NU_ANO_CENSO, DT_RECEBIMENTO, reasons FROM r WHERE len(reasons) > 0
"""
