"""Reading the census tables of a data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``school_year`` (raw school-year records), ``census_lines`` (yearly archive
members line by line), ``municipality``, ``code_label`` and
``local_members`` (the published location dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
