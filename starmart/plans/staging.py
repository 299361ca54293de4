"""Staging raw census records as partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_dir
from starmart.sources.parquet import read_staged, stage
from starmart.sources.tables import read_table


def stage_roundtrip(df: DataFrame, path: str, partition_by: str = "NU_ANO_CENSO") -> DataFrame:
    """Stage ``df`` at a new ``path`` partitioned by year and read the copy back.

    Fails, changing nothing, when ``path`` already exists.  The copy has the
    input's columns in the input's order.
    """
    stage(df, path, mode="errorifexists", partition_by=[partition_by])
    return read_staged(df.sparkSession, path, df.columns)


def run_parquet_stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "parquet_stage_roundtrip")
    return stage_roundtrip(read_table(spark, tables_dir, "school_year"), path)


PARQUET_STAGE_ROUNDTRIP_SQL = "SELECT * FROM school_year"
