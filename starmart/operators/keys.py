"""Surrogate keys, serial row ids and key-integrity checks.

Dense numbering in a total order is the hard part at scale: a global
``row_number()`` window moves every row into one task.  :func:`number_rows`
instead range-partitions on the order (with a tie-breaker so that a hot key
spreads over several partitions), sorts each partition, materialises the
result as Parquet in the shared folder (range bounds are sampled, so a
recomputation could cut differently), and adds to each row its position in
its partition plus the row count of all earlier partitions.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, new_run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def _start(start: int | Column) -> Column:
    return start if isinstance(start, Column) else F.lit(start)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "id",
    start: int | Column = 1,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ascending ``order_by`` (NULLs first).

    Works for any size: no step holds more than one of
    ``spark.sql.shuffle.partitions`` ranges, and the only collected data is
    one count per partition.  Later steps read only the staged columns they
    use.  Rows tied on ``order_by`` get consecutive ids in an arbitrary but
    materialised order.
    Returns ``df``'s columns plus ``id_col`` (LongType).
    """
    spark = df.sparkSession
    cols = list(df.columns)
    order = _order(order_by) + [F.col("__tie")]
    # A given number of ranges is kept as it is, so a hot key stays spread over several.
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = new_run_dir(spark, "numbered")
    (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .drop("__tie")
        .write.parquet(staged)
    )
    fixed = spark.read.parquet(staged)
    # One row per partition: bounded by the partition count, so it is kept on the driver and broadcast.
    counts = fixed.groupBy("__part").count().orderBy("__part").collect()
    before = [0, *accumulate(r["count"] for r in counts)]
    offsets = spark.createDataFrame([(r["__part"], n) for r, n in zip(counts, before)], "__part int, __offset long")
    local = F.col("__pos") - F.shiftleft(F.col("__part").cast("long"), _POSITION_BITS)
    return fixed.join(F.broadcast(offsets), "__part").select(
        *cols, (F.col("__offset") + local + _start(start)).cast("long").alias(id_col)
    )


def with_key(
    df: DataFrame,
    order_by: Sequence[str],
    strategy: str = "dense",
    id_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """Give each row a unique 64-bit id.

    ``dense``: ``start..start+n-1`` in ``order_by`` order (reproducible).
    ``monotonic``: Spark's ``monotonically_increasing_id`` (unique, gaps,
    partition dependent), materialised so later reuse sees the same ids.
    """
    if strategy == "dense":
        return number_rows(df, order_by, id_col, start)
    if strategy == "monotonic":
        checkpoint_dir(df.sparkSession)
        return df.withColumn(id_col, F.monotonically_increasing_id()).checkpoint(eager=True)
    raise ValueError(f"unknown key strategy {strategy!r}")


def key_violations(df: DataFrame, cols: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key values a primary key on ``cols`` would reject.

    One row per value carried by more than one row, or with a NULL part (then
    even once), with the number of rows carrying it.  A hash aggregation with
    map-side combine, so a hot key costs one row per map task.
    """
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where((F.col(count_col) > 1) | any_null)
    )


def id_bitmaps(ids: DataFrame, by: Sequence[str], id_col: str = "id") -> DataFrame:
    """The ids of each group as exact bitmaps: ``by``, id_range and bits.

    One row holds 32,768 neighbouring ids in 4 KiB, so dense ids shrink to a
    bit each.  Each task builds its bitmaps before anything is shuffled.
    """
    known = ids.where(F.col(id_col).isNotNull())
    return known.groupBy(*by, F.bitmap_bucket_number(id_col).alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("bits")
    )


def _has_bit(bits: Column, position: Column) -> Column:
    """Whether a bitmap has the bit that ``bitmap_bit_position`` gives for an id."""
    byte = F.conv(F.hex(F.substring(bits, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position.bitwiseAND(F.lit(7)).cast("int")) == 1


def orphans(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    key_columns: dict[str, str],
) -> DataFrame:
    """Fact keys that point to no dimension row, which a foreign key would reject.

    ``key_columns`` maps each dimension name to its key column in ``fact``.
    The fact's key columns are unpivoted into (dimension, key) pairs and
    counted with map-side combine before anything is shuffled, so the shuffle
    carries at most one row per distinct key and map task.  The counts are
    then held against one exact bitmap of dimension ids per id range, which is
    thousands of times fewer rows than the ids themselves.  NULL keys are
    legal and never reported.  Columns: dimension, fact_key, n_rows.
    """
    names = list(key_columns)
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(key_columns[d]).cast("long").alias("fact_key")) for d in names]
    stacked = fact.select(F.explode(F.array(*pairs)).alias("k")).select("k.dimension", "k.fact_key")
    counted = (
        stacked.where(F.col("fact_key").isNotNull())
        .groupBy("dimension", "fact_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    ids = reduce(
        DataFrame.unionByName, [dims[d].select(F.lit(d).alias("dimension"), F.col("id").cast("long").alias("id")) for d in names]
    )
    known = id_bitmaps(ids, ["dimension"]).withColumnRenamed("dimension", "of_dimension")
    held = (
        (F.col("dimension") == F.col("of_dimension"))
        & (F.bitmap_bucket_number("fact_key") == F.col("id_range"))
        & _has_bit(F.col("bits"), F.bitmap_bit_position("fact_key"))
    )
    return counted.join(known, held, "left_anti")
