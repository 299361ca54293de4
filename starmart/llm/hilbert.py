"""Cut a table into shards along a Hilbert curve, so that filters on several columns skip files.

Each of three columns is quantised to sixteen levels of about equal row count.
A row's three levels name a cell of a cube, and the Hilbert curve visits the
cells so that neighbours on the curve are neighbours in the cube.  Rows are
sorted by their place on the curve and cut into runs of equal row count (at
most one apart); every run covers a compact part of the cube, which keeps the
value ranges of its files narrow in all three columns at once.

A null counts as the lowest level.  Rows of one cell are ordered by a hash of
all their columns, so a cell with a large part of all rows spreads over many
tasks and shards.  Only DataFrame expressions run; the numbering of the rows
keeps one count per partition on Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.texts import read_table
from starmart.operators.keys import number_rows

LEVEL_BITS = 4


def curve_index(cell: tuple[int, ...], bits: int = LEVEL_BITS) -> int:
    """Place of a cell on the Hilbert curve through a cube with ``2**bits`` cells a side."""
    x = list(cell)
    # From the coarsest level down, undo the turns and mirrorings that the curve makes.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= low
            else:
                swapped = (x[0] ^ x[i]) & low
                x[0], x[i] = x[0] ^ swapped, x[i] ^ swapped
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    mirrored, level = 0, 1 << (bits - 1)
    while level > 1:
        if x[-1] & level:
            mirrored ^= level - 1
        level >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | ((value ^ mirrored) >> bit & 1)
    return index


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order; of a string, its first seven bytes."""
    column = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        column = F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10)
    return column.cast("double")


def along_curve(df: DataFrame, dimensions: tuple[str, str, str]) -> DataFrame:
    """``df`` with ``curve``, the place of each row's cell on the Hilbert curve."""
    levels = 1 << LEVEL_BITS
    shares = [i / levels for i in range(1, levels)]
    numbers = {d: _number(df, d) for d in dimensions}
    cuts = df.agg(*[F.percentile_approx(numbers[d], shares).alias(d) for d in dimensions]).first()
    cell = F.lit(0)
    for d in dimensions:
        # Equal cut points are one: a frequent value takes one level.
        above = [F.when(numbers[d] > cut, 1).otherwise(0) for cut in sorted(set(cuts[d] or []))]
        cell = cell * levels + sum(above, F.lit(0))
    size = range(levels)
    places = [curve_index((a, b, c)) for a in size for b in size for c in size]
    return df.withColumn("curve", F.get(F.lit(places), cell.cast("int")))


def assign_shards(df: DataFrame, dimensions: tuple[str, str, str], n_shards: int = 8) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, gapless)."""
    keyed = along_curve(df, dimensions).withColumn("__spread", F.xxhash64(*df.columns))
    numbered = number_rows(keyed, ["curve", "__spread"], id_col="__row", start=0)
    n_rows = max(1, numbered.count())
    placed = numbered.withColumn("shard", F.expr(f"CAST(__row * {n_shards} DIV {n_rows} AS INT)"))
    first = F.expr(f"(CAST(shard AS BIGINT) * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    return placed.withColumn("slot", F.col("__row") - first).drop("curve", "__spread", "__row")


def write_shards(df: DataFrame, path: str, dimensions: tuple[str, str, str], n_shards: int = 8) -> None:
    """Write ``df`` as Parquet, a folder for each shard, with rows in curve order inside each file."""
    assigned = assign_shards(df, dimensions, n_shards)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def run_hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shards by language, source and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "lang",
        "source",
        "n_chars",
    )
    return assign_shards(docs, ("lang", "source", "n_chars")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
