"""A key holding a third of all rows: results stay exact and the work stays spread."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from starmart.functions.records import current_records
from starmart.operators.keys import key_violations, number_rows
from starmart.plans.census_reports import school_openings_closings
from starmart.plans.quality_jobs import approx_top_municipalities

T0 = dt.datetime(2020, 3, 1, 12, 0, 0)


def skewed(spark):
    # Made-up records: school 1 in 2020 is re-delivered 3,000 times (a third of all rows).
    rows = [(1, 2020, T0, 100, 1)] * 3000
    rows += [(1, 2020, T0 - dt.timedelta(days=1), 100, 0)] * 10
    rows += [(i, 2015 + i % 9, T0 + dt.timedelta(seconds=i), 200 + i % 7, i % 2) for i in range(2, 6002)]
    schema = "CO_ENTIDADE long, NU_ANO_CENSO int, DT_RECEBIMENTO timestamp, CO_MUNICIPIO int, IN_INTERNET int"
    return spark.createDataFrame(rows, schema).repartition(8)


def test_current_records_with_a_hot_key(spark):
    df = skewed(spark)
    cur = current_records(df, ["CO_ENTIDADE", "NU_ANO_CENSO", "IN_INTERNET"])
    assert cur.count() == 6001
    assert cur.where(F.col("CO_ENTIDADE") == 1).collect()[0]["IN_INTERNET"] == 1


def test_key_violations_with_a_hot_key(spark):
    got = rows_of(key_violations(skewed(spark), ["CO_ENTIDADE", "NU_ANO_CENSO"]))
    assert got == [(1, 2020, 3010)]


def test_serial_ids_spread_a_hot_key_over_ranges(spark):
    df = skewed(spark)
    numbered = number_rows(df, ["NU_ANO_CENSO", "CO_ENTIDADE", "DT_RECEBIMENTO"])
    ids = sorted(r["id"] for r in numbered.select("id").collect())
    assert ids == list(range(1, 9011))
    hot = numbered.where(F.col("CO_ENTIDADE") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot > 1


def test_heavy_hitter_and_openings_with_a_hot_key(spark):
    df = skewed(spark)
    top = rows_of(approx_top_municipalities(df))
    assert (100, 3010.0) in top
    years = {r["NU_ANO_CENSO"]: r for r in school_openings_closings(df).collect()}
    assert years[2020]["n_schools"] == 1 + sum(1 for i in range(2, 6002) if 2015 + i % 9 == 2020)
