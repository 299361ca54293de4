"""Census records as a stream: staged ingest, running counts, a growing star.

All three take a streaming DataFrame of school-year records (for example
``spark.readStream.schema(schema).parquet(folder)`` over files that land in
arrival order) and write through a checkpoint, so a stopped query restarts
where it left off without losing or repeating rows.

Lateness never drops a record: no watermark is set.  The deduplication state
therefore holds one entry per distinct key seen; for a long-running
deployment run the session with a disk-backed state store (RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starmart.operators.id_ranges import reserve_ids
from starmart.operators.keys import number_rows
from starmart.operators.members import extend_dimensions, max_id
from starmart.operators.model import conform, dimension_schema, fact_project, lookup_key
from starmart.sources.parquet import read_if_exists
from starmart.spec import SCHOOL_YEAR_STAR, StarSpec

# Rows equal in these columns are exact copies (re-deliveries).
RECORD_KEY = ["CO_ENTIDADE", "NU_ANO_CENSO", "DT_RECEBIMENTO"]
YEAR, REGION, SCHOOL = "NU_ANO_CENSO", "CO_REGIAO", "CO_ENTIDADE"


def record_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """School-year records from Parquet files landing in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def ingest_records(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Stage distinct records partitioned by year; re-deliveries are dropped however late.

    Revisions (same school and year, later reception) differ in the key and
    are all kept.  The Parquet sink commits each micro-batch exactly once.
    """
    return (
        stream.dropDuplicates(RECORD_KEY)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(YEAR)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def running_school_counts(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep ``target`` holding, per year and region, distinct schools and records so far.

    Two branches of the same stream are aggregated together: every record
    counts once towards ``n_records``; the first record of each
    (year, region, school) counts towards ``n_schools`` (a deduplication
    whose state holds one key per school-year).  The complete result, one row
    per year and region, replaces ``target`` after every micro-batch.
    """
    records = stream.select(YEAR, REGION, F.lit(1).alias("rec"), F.lit(0).alias("sch"))
    firsts = stream.dropDuplicates([YEAR, REGION, SCHOOL]).select(YEAR, REGION, F.lit(0).alias("rec"), F.lit(1).alias("sch"))
    counts = records.unionByName(firsts).groupBy(YEAR, REGION).agg(
        F.sum("sch").cast("long").alias("n_schools"), F.sum("rec").cast("long").alias("n_records")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _batch_rows(spark: SparkSession, path: str, schema: StructType, before: int) -> DataFrame:
    """Rows of the batches before ``before``; none while no batch has written any."""
    # Batches without rows leave a folder without files, from which no schema can be read.
    table = read_if_exists(spark, path, StructType([*schema.fields, StructField("batch_id", IntegerType())]))
    if table is None:
        return spark.createDataFrame([], schema)
    return table.where(F.col("batch_id") < before).select(*schema.fieldNames())


def grow_star(stream: DataFrame, target: str, checkpoint: str, spec: StarSpec = SCHOOL_YEAR_STAR) -> StreamingQuery:
    """Build fact rows as records arrive, giving new dimension members ids on the fly.

    For each micro-batch: one grouping-sets pass finds the batch's members,
    every dimension appends the ones it lacks after its largest id (all
    dimensions together, in a fixed number of jobs), and the
    batch's fact rows are numbered after the last fact id (in ``order_by``
    order within the batch) and keyed against the grown dimensions.  Every
    table is partitioned by ``batch_id`` and only the current batch's
    partition is (re)written, so a batch retried after a failure replaces its
    own output instead of duplicating it.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = fact_project(batch, spec)
        current = {d.name: _batch_rows(spark, f"{target}/{d.name}", dimension_schema(d), batch_id) for d in spec.dimensions}
        added, sizes = extend_dimensions(current, typed, spec.dimensions)
        dims = {}
        for d in spec.dimensions:
            path = f"{target}/{d.name}"
            _replace(added[d.name].select(*d.columns, "id").withColumn("batch_id", F.lit(batch_id)), path)
            dims[d.name] = _batch_rows(spark, path, dimension_schema(d), batch_id + 1)
        fact_path = f"{target}/{spec.fact_name}"

        def last_before() -> int:
            return max_id(_batch_rows(spark, fact_path, StructType([StructField("id", LongType())]), batch_id))

        start = reserve_ids(spark, f"{target}/fact_ids", typed.count(), batch_id, last_before)
        fact = number_rows(typed, list(spec.order_by), "id", start)
        for d in spec.dimensions:
            fact = lookup_key(fact, dims[d.name], d, sizes[d.name])
        _replace(conform(fact, spec).withColumn("batch_id", F.lit(batch_id)), fact_path)

    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
