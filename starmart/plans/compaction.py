"""Joining the small files that repeated appends leave in a released table.

Each append leaves a file in every partition it has rows for.  The job
rewrites only what is small: batches' partitions with a file below the limit,
in partition values where two files are together below it.  The joined files
become visible in one step in place of the old ones, which stay in storage for
readers of earlier releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import unsorted_writes
from starmart.sources.releases import add_release, batch_path, batches, read_batches, releases

#: No two files of a partition value stay together below this size.
LEAST_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, root: str, table: str, partition: str) -> DataFrame:
    """The files that readers of the latest release read: partition value, batch, file, n_bytes, n_rows."""
    rows = read_batches(spark, root, table, batches(spark, root))
    named = rows.select(partition, "batch", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("n_bytes"))
    return named.groupBy(partition, "batch", "file", "n_bytes").agg(F.count("*").alias("n_rows"))


def join_small_files(
    spark: SparkSession, root: str, table: str, partition: str, least_bytes: int = LEAST_BYTES
) -> bool:
    """Join small files of ``table``; False, and nothing changed, if there are none to join."""
    files = data_files(spark, root, table, partition).checkpoint()
    smallest = F.slice(F.array_sort(F.collect_list("n_bytes")), 1, 2)
    split = files.groupBy(partition).agg(smallest.alias("s")).where((F.size("s") == 2) & (F.col("s")[0] + F.col("s")[1] < least_bytes))
    text = F.coalesce(F.col(partition).cast("string"), F.lit("")).alias("value")
    parts = files.groupBy(text, "batch").agg(F.min("n_bytes").alias("least"), F.sum("n_bytes").alias("n_bytes"))
    small = parts.where(F.col("least") < least_bytes).join(split.select(text), "value")
    # One row for each batch and partition value, as many as there are folders.
    found = small.collect()
    if not found:
        return False
    replaced: dict[str, list[str]] = {}
    n_bytes: dict[str, int] = {}
    for row in found:
        replaced.setdefault(row["batch"], []).append(row["value"])
        n_bytes[row["value"]] = n_bytes.get(row["value"], 0) + row["n_bytes"]

    def write(batch: str) -> tuple[list[str], int]:
        current = batches(spark, root)
        # Joined files are large; sorting the rows of one would take far more memory than writing it.
        writer = unsorted_writes(spark)
        rows = read_batches(writer, root, table, current)
        pairs = writer.createDataFrame([(r["batch"], r["value"], max(1, n_bytes[r["value"]] // least_bytes)) for r in found], "batch string, value string, n_files long")
        chosen = rows.withColumn("value", text).join(F.broadcast(pairs), ["batch", "value"])
        dealt = chosen.withColumn("file", F.pmod(F.monotonically_increasing_id(), "n_files")).repartition("value", "file")
        dealt.drop("batch", "value", "n_files", "file").write.partitionBy(partition).parquet(batch_path(root, table, batch))
        return [table], current[-1].last_id

    return add_release(spark, root, f"joined-{len(releases(spark, root)) + 1}", write, partition=partition, replaced=replaced)


def join_and_report(spark: SparkSession, root: str, table: str, partition: str) -> DataFrame:
    """Join small files and report each partition value: n_rows, files_before, files_after."""
    count = lambda name: data_files(spark, root, table, partition).groupBy(F.col(partition)).agg(F.count("*").alias(name), F.sum("n_rows").alias("n_rows"))
    before = count("files_before").drop("n_rows").withColumnRenamed(partition, "__value").checkpoint()
    join_small_files(spark, root, table, partition)
    after = count("files_after")
    return after.join(before, F.col(partition).eqNullSafe(F.col("__value"))).select(partition, "n_rows", "files_before", "files_after")
