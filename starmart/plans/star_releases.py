"""The school-census star in yearly releases, and the figures each of them gave.

Each release holds the star of all records received up to the end of its
calendar year.  It is stored as what it adds to the one before, so every
record is written once, and a figure that can be added up reads every fact
row once for all releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.records import RECEIVED
from starmart.plans.refresh import add_deliveries
from starmart.session import broadcast_if_small, new_run_dir
from starmart.sources.releases import batches, read_batches, releases
from starmart.sources.tables import read_table
from starmart.spec import SCHOOL_YEAR_STAR, StarSpec


def received_year(df: DataFrame) -> DataFrame:
    """``df`` with ``received_year``, the calendar year (UTC) in which each row arrived."""
    zone = F.current_timezone()
    return df.withColumn("received_year", F.year(F.to_utc_timestamp(F.col(RECEIVED), zone)))


def publish_yearly(df: DataFrame, target: str, spec: StarSpec = SCHOOL_YEAR_STAR) -> None:
    """One release for each calendar year of reception, oldest first; years already published are skipped."""
    spark = df.sparkSession
    dated = received_year(df)
    # One value for each year of deliveries.
    years = sorted(r[0] for r in dated.select("received_year").distinct().collect())
    done = {r.release for r in releases(spark, target)}
    for year in years:
        if str(year) not in done:
            add_deliveries(dated.where(F.col("received_year") == year).drop("received_year"), target, str(year), spec)


def figures_by_release(spark: SparkSession, target: str, spec: StarSpec = SCHOOL_YEAR_STAR) -> DataFrame:
    """Schools, schools with internet and computers by release, census year and region, from the stored star."""
    log = releases(spark, target)
    latest = batches(spark, target)
    dimension = lambda name: read_batches(spark, target, name, latest)
    region = dimension("DIM_LOCAL").select(F.col("id").alias("ID_DIM_LOCAL"), "CO_REGIAO")
    internet = dimension("DIM_IN_INTERNET").select(F.col("id").alias("ID_DIM_IN_INTERNET"), "IN_INTERNET")
    fact = read_batches(spark, target, spec.fact_name, latest)
    fact = fact.join(broadcast_if_small(region), "ID_DIM_LOCAL", "left").join(broadcast_if_small(internet), "ID_DIM_IN_INTERNET", "left")
    part = fact.groupBy("batch", "NU_ANO_CENSO", "CO_REGIAO").agg(
        F.count("*").alias("n_schools"), F.count_if(F.col("IN_INTERNET") == 1).alias("n_internet"), F.sum("NU_COMPUTADOR").alias("n_computers")
    )
    # A release is made of its own batch and the earlier ones.
    made_of = [(int(r.release), b.batch) for r in log for b in log if b.number <= r.number]
    held = part.join(F.broadcast(spark.createDataFrame(made_of, "release_year int, batch string")), "batch")
    sums = [F.sum(c).alias(c) for c in ("n_schools", "n_internet", "n_computers")]
    return held.groupBy("release_year", "NU_ANO_CENSO", "CO_REGIAO").agg(*sums)


def run_star_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star year by year of reception and read each release's figures back."""
    target = new_run_dir(spark, "star_releases")
    publish_yearly(read_table(spark, tables_dir, "school_year"), target)
    return figures_by_release(spark, target)


STAR_RELEASES_SQL = """
WITH received AS (SELECT *, year(DT_RECEBIMENTO AT TIME ZONE 'UTC') AS received_year FROM school_year),
years AS (SELECT DISTINCT received_year AS release_year FROM received)
SELECT CAST(y.release_year AS INT) AS release_year, r.NU_ANO_CENSO,
  CASE WHEN r.CO_UF IS NULL OR r.CO_MUNICIPIO IS NULL THEN NULL ELSE r.CO_REGIAO END AS CO_REGIAO,
  count(*) AS n_schools, count(*) FILTER (WHERE r.IN_INTERNET = 1) AS n_internet,
  CAST(sum(r.NU_COMPUTADOR) AS BIGINT) AS n_computers
FROM years y JOIN received r ON r.received_year <= y.release_year
GROUP BY ALL
"""
