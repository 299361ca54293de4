"""Profiles, quarantine and approximate summaries against exact DuckDB answers."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, rows_of, sql_rows
from starmart.plans import quality_jobs as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_column_quality_report(spark, folder):
    assert_same(Q.run_column_quality_report(spark, folder), folder, Q.COLUMN_QUALITY_REPORT_SQL)


def test_quarantine_invalid_records(spark, folder):
    assert_same(Q.run_quarantine_invalid_records(spark, folder), folder, Q.QUARANTINE_INVALID_RECORDS_SQL)


def test_quarantine_writes_clean_rows(spark, folder):
    from starmart.session import new_run_dir

    target = new_run_dir(spark, "quarantine-test")
    sy = spark.read.parquet(os.path.join(folder, "school_year.parquet"))
    mun = spark.read.parquet(os.path.join(folder, "municipality.parquet"))
    quarantined = Q.quarantine_invalid_records(sy, mun, target)
    clean = spark.read.parquet(Q.clean_table_path(target))
    failing_rows = sy.join(quarantined.select(*Q.RECORD_ID), Q.RECORD_ID, "left_semi").count()
    assert clean.count() + failing_rows == sy.count()


def test_approx_distinct_within_five_percent(spark, folder):
    exact = dict(sql_rows(folder, "SELECT CO_UF, count(DISTINCT CO_ENTIDADE) FROM school_year GROUP BY 1"))
    got = dict(rows_of(Q.run_approx_distinct_schools_by_state(spark, folder)))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_within_one_percent(spark, folder):
    groups = {}
    for region, v in sql_rows(folder, "SELECT CO_REGIAO, NU_COMPUTADOR FROM school_year WHERE NU_COMPUTADOR IS NOT NULL"):
        groups.setdefault(region, []).append(v)
    got = {r[0]: r[1:] for r in rows_of(Q.run_approx_computer_quantiles_by_region(spark, folder))}
    assert set(got) == set(groups)
    for region, values in groups.items():
        n = len(values)
        for p, est in zip((0.5, 0.9), got[region]):
            assert est in values
            assert sum(v <= est for v in values) >= (p - 0.01) * n
            assert sum(v >= est for v in values) >= (1 - p - 0.01) * n


def test_approx_top_municipalities_bounds(spark, folder):
    n = sql_rows(folder, "SELECT count(*) FROM school_year")[0][0]
    exact = dict(sql_rows(folder, "SELECT CO_MUNICIPIO, count(*) FROM school_year WHERE CO_MUNICIPIO IS NOT NULL GROUP BY 1"))
    got = dict(rows_of(Q.run_approx_top_municipalities(spark, folder)))
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.005 * n
