"""Parquet staging: a columnar copy of raw input, partitioned for pruning."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def stage(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet.

    The default mode refuses an existing location and changes nothing there.
    Partitioning by year lets later jobs read only the years they need.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_staged(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a staged table; ``columns`` restores the original column order.

    Partition columns come back last from a partitioned layout, so callers
    pass the layout they expect.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing now
        return df
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
