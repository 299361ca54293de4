"""Correct the location of census records before they are loaded into the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.quality_jobs import SCHOOL_YEAR_COLUMNS
from starmart.session import broadcast_if_small, checkpoint_dir, new_run_dir
from starmart.sources.tables import read_table

CODE = "CO_MUNICIPIO"
#: Columns that follow from the municipality's code.
PLACE = ("NO_MUNICIPIO", "CO_UF", "SG_UF", "NO_UF", "CO_REGIAO", "NO_REGIAO")


def repair_locations(df: DataFrame, municipality: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to ``target`` with one spelling for each municipality, and return it.

    A record without a code takes the one that all other records of its school
    agree on, if they do.  Names, state and region then come from the
    municipality list wherever it has the code.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Only schools with a record to mend: a small side, whatever the table's size.
    agreed = (
        df.groupBy("CO_ENTIDADE")
        .agg(F.min(CODE).alias("__code"), F.max(CODE).alias("__last"), F.count_if(F.col(CODE).isNull()).alias("__n"))
        .where((F.col("__n") > 0) & (F.col("__code") == F.col("__last")))
        .select("CO_ENTIDADE", "__code")
        .checkpoint(eager=True)
    )
    places = municipality.groupBy(F.col(CODE).alias("__place")).agg(F.min(F.struct(*PLACE)).alias("__is"))
    coded = df.join(broadcast_if_small(agreed), "CO_ENTIDADE", "left").withColumn(CODE, F.coalesce(CODE, "__code"))
    placed = coded.join(broadcast_if_small(places), F.col(CODE) == F.col("__place"), "left")
    found = F.col("__place").isNotNull()
    mended = placed.withColumns({c: F.when(found, F.col(f"__is.{c}")).otherwise(F.col(c)) for c in PLACE})
    mended.select(df.columns).write.parquet(target)
    return spark.read.parquet(target)


def run_repair_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, places = read_table(spark, tables_dir, "school_year"), read_table(spark, tables_dir, "municipality")
    return repair_locations(records, places, new_run_dir(spark, "repair_locations"))


_MENDED = ", ".join(
    f"CASE WHEN m.CO_MUNICIPIO IS NULL THEN s.{c} ELSE m.{c} END AS {c}" if c in PLACE else "code AS CO_MUNICIPIO" if c == CODE else f"s.{c}"
    for c in SCHOOL_YEAR_COLUMNS
)

REPAIR_LOCATIONS_SQL = f"""
WITH s AS (
  SELECT *, coalesce(CO_MUNICIPIO, CASE WHEN min(CO_MUNICIPIO) OVER w = max(CO_MUNICIPIO) OVER w THEN min(CO_MUNICIPIO) OVER w END) AS code
  FROM school_year WINDOW w AS (PARTITION BY CO_ENTIDADE)
)
SELECT {_MENDED} FROM s LEFT JOIN municipality m ON s.code = m.CO_MUNICIPIO
"""
