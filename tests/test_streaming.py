"""Streaming jobs: exact results, and the same results after a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sql_rows
from starmart.streaming import census_stream as S

COUNTS_SQL = """
SELECT NU_ANO_CENSO, CO_REGIAO, count(DISTINCT CO_ENTIDADE), count(*) FROM school_year GROUP BY 1, 2
"""


def land(df, folder, chunks, total=4):
    """Append chunks of the table (``total`` reception-time ranges) to ``folder``, one write each."""
    t = F.unix_micros("DT_RECEBIMENTO")
    lo, hi = df.agg(F.min(t), F.max(t)).first()
    chunk = F.floor((t - F.lit(lo)) * F.lit(total) / F.lit(hi - lo + 1))
    for i in chunks:
        df.where(chunk == i).write.mode("append").parquet(folder)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def school_year(spark, sf01):
    return spark.read.parquet(os.path.join(sf01, "school_year.parquet"))


def test_ingest_drops_redeliveries_and_survives_restart(spark, sf01, school_year, run_dir):
    src, out, ck = f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck"
    land(school_year, src, [0, 1])
    S.ingest_records(S.record_stream(spark, src, school_year.schema), out, ck).awaitTermination()
    # The rest lands later; the query restarts from its checkpoint.
    land(school_year, src, [2, 3])
    S.ingest_records(S.record_stream(spark, src, school_year.schema), out, ck).awaitTermination()
    staged = spark.read.parquet(out).select(*school_year.columns)
    assert staged.count() == school_year.distinct().count()
    assert rows_of(staged) == rows_of(school_year.distinct())


def test_running_counts_are_exact_after_restart(spark, sf01, school_year, run_dir):
    src, out, ck = f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck"
    land(school_year, src, [0])
    S.running_school_counts(S.record_stream(spark, src, school_year.schema), out, ck).awaitTermination()
    land(school_year, src, [1, 2, 3])
    S.running_school_counts(S.record_stream(spark, src, school_year.schema), out, ck).awaitTermination()
    got = spark.read.parquet(out).select("NU_ANO_CENSO", "CO_REGIAO", "n_schools", "n_records")
    assert rows_of(got) == sql_rows(sf01, COUNTS_SQL)


def test_growing_star_keys_every_record(spark, sf01, school_year, run_dir):
    src, out, ck = f"{run_dir}/src", f"{run_dir}/star", f"{run_dir}/ck"
    land(school_year, src, [0, 1, 2, 3])
    S.grow_star(S.record_stream(spark, src, school_year.schema), out, ck).awaitTermination()
    fact = spark.read.parquet(f"{out}/FACT_CENSO_ESCOLAR")
    n = school_year.count()
    assert fact.count() == n
    assert fact.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (1, n, n)
    local = spark.read.parquet(f"{out}/DIM_LOCAL")
    assert local.select("id").distinct().count() == local.count()
    members = school_year.select("CO_UF", "CO_MUNICIPIO", "CO_REGIAO").distinct().count()
    assert local.count() == members
    complete = school_year.where(
        F.col("CO_UF").isNotNull() & F.col("CO_MUNICIPIO").isNotNull() & F.col("CO_REGIAO").isNotNull()
    ).count()
    assert fact.where(F.col("ID_DIM_LOCAL").isNotNull()).count() == complete
    resolved = fact.join(local.select(F.col("id").alias("ID_DIM_LOCAL")), "ID_DIM_LOCAL").count()
    assert resolved == complete


def test_growing_star_starts_with_a_batch_without_rows(spark, sf001, run_dir):
    records = spark.read.parquet(f"{sf001}/school_year.parquet")
    src, out, ck = f"{run_dir}/src", f"{run_dir}/star", f"{run_dir}/ck"
    records.limit(0).write.parquet(src)
    records.coalesce(1).write.mode("append").parquet(src)
    S.grow_star(S.record_stream(spark, src, records.schema), out, ck).awaitTermination()
    n = records.count()
    fact = spark.read.parquet(f"{out}/FACT_CENSO_ESCOLAR")
    assert fact.agg(F.count("*"), F.min("id"), F.max("id"), F.countDistinct("id")).first() == (n, 1, n, n)
