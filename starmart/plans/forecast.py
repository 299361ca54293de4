"""Forecast each school's enrolment for the coming census, with a test on the latest known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.records import SCHOOL_YEAR_KEY, current_records
from starmart.session import checkpoint_dir
from starmart.sources.tables import read_table

SCHOOL, YEAR = SCHOOL_YEAR_KEY
PUPILS = "QT_MAT_BAS"
#: Shares of the last known enrolment that are tried; the rest is the school's mean.
SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def _past(records: DataFrame, year: int) -> DataFrame:
    """Per school with a record before ``year``: its mean and its last known enrolment."""
    known = F.when(F.col(PUPILS).isNotNull(), F.col(YEAR))
    return records.where(F.col(YEAR) < year).groupBy(SCHOOL).agg(F.avg(PUPILS).alias("mean"), F.max_by(PUPILS, known).alias("last"))


def _blend(share: float) -> Column:
    return F.col("last") * share + F.col("mean") * (1 - share)


def _forecast(records: DataFrame, year: int) -> DataFrame:
    """Per school with a record before ``year``: its forecast, from those records only.

    The share of the last enrolment is the one that would have done best for
    the year before.  A school whose enrolment was never known gets the mean of
    all schools, or 0 if there is none.
    """
    trial = records.where(F.col(YEAR) == year - 1).select(SCHOOL, F.col(PUPILS).alias("actual")).join(_past(records, year - 1), SCHOOL)
    errors = trial.agg(*[F.avg(F.abs(F.col("actual") - _blend(s))) for s in SHARES]).first()
    share = min(zip(errors, SHARES), key=lambda e: (e[0] is None, e[0]))[1] if errors[0] is not None else 0.0
    past = _past(records, year)
    typical = past.agg(F.avg("mean")).first()[0] or 0.0
    return past.select(SCHOOL, F.greatest(F.coalesce(_blend(share), F.lit(typical)), F.lit(0.0)).alias("forecast"))


def enrolment_forecast(df: DataFrame) -> DataFrame:
    """Forecasts for the year after the last census, and for the last census from the years before it.

    Columns: school, year, actual (null where unknown) and forecast.
    """
    checkpoint_dir(df.sparkSession)
    records = current_records(df, [SCHOOL, YEAR, PUPILS]).checkpoint(eager=True)
    last = records.agg(F.max(YEAR)).first()[0] or 0
    latest = records.where(F.col(YEAR) == last)
    tested = latest.join(_forecast(records, last), SCHOOL).select(SCHOOL, YEAR, F.col(PUPILS).alias("actual"), "forecast")
    coming = latest.join(_forecast(records, last + 1), SCHOOL).select(
        SCHOOL, F.lit(last + 1).cast("int").alias(YEAR), F.lit(None).cast("int").alias("actual"), "forecast"
    )
    return tested.unionByName(coming)


def run_enrolment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrolment_forecast(read_table(spark, tables_dir, "school_year"))
