"""Ranges of row ids given to the batches of a growing table.

Finding a table's last id by its largest value reads every earlier row again
for each batch.  Here each batch notes the end of its range in a small log
beside the table before it writes its rows, so the next one reads a row per
batch.  A run that stops between the two leaves a gap, never an id used twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.sources.parquet import read_if_exists

LOG_SCHEMA = "last_id long, batch long"


def reserve_ids(
    spark: SparkSession, log: str, n_rows: int, batch: int | None = None, last_before: Callable[[], int] = lambda: 0
) -> int:
    """The first of ``n_rows`` consecutive ids that no earlier batch has.

    ``batch`` numbers the batches from 0; a batch that is repeated gets the
    same first id again.  Without it, every call is a new batch.
    ``last_before`` is asked for the table's last id only if ``log`` names no
    earlier batch, as for a table that grew before it had a log.
    """
    ranges = read_if_exists(spark, log, LOG_SCHEMA)
    last_batch = last_id = None
    if ranges is not None:
        earlier = ranges if batch is None else ranges.where(F.col("batch") < batch)
        last_batch, last_id = earlier.agg(F.max("batch"), F.max("last_id")).first()
    if last_id is None:
        last_id = last_before()
    if batch is None:
        batch = 0 if last_batch is None else last_batch + 1
    row = spark.range(1).select(F.lit(last_id + n_rows).cast("long").alias("last_id"), F.lit(batch).cast("long").alias("batch"))
    row.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log)
    return last_id + 1
