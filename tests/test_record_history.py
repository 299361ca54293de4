"""Merged revisions, school history, repaired locations, forecasts and repeated appends."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, rows_of
from starmart.plans import forecast, locations, revisions
from starmart.session import new_run_dir
from starmart.sources.tables import read_table

CASES = [
    (revisions.run_merge_revisions, revisions.MERGE_REVISIONS_SQL),
    (revisions.run_school_dimension_history, revisions.SCHOOL_DIMENSION_HISTORY_SQL),
    (locations.run_repair_locations, locations.REPAIR_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__.removeprefix("run_") for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)


def test_merging_in_parts_and_again_changes_nothing(spark, sf001):
    records, target = read_table(spark, sf001, "school_year"), new_run_dir(spark, "merge")
    late = F.pmod(F.xxhash64("DT_RECEBIMENTO"), F.lit(2)) == 0
    revisions.merge_revisions(records.where(late), target)
    revisions.merge_revisions(records.where(~late), target)
    assert_same(revisions.merge_revisions(records, target), sf001, revisions.MERGE_REVISIONS_SQL)
    published = spark.read.parquet(f"{target}/published")
    assert published.count() == records.select("CO_ENTIDADE", "NU_ANO_CENSO").distinct().count()


def test_every_current_record_has_its_version(spark, sf001):
    target = new_run_dir(spark, "history")
    dimension = revisions.school_dimension_history(read_table(spark, sf001, "school_year"), target)
    placed = spark.read.parquet(f"{target}/record_versions").join(dimension.drop("CO_ENTIDADE"), "id")
    n = read_table(spark, sf001, "school_year").select("CO_ENTIDADE", "NU_ANO_CENSO").distinct().count()
    assert placed.where(F.col("NU_ANO_CENSO").between(F.col("first_year"), F.col("last_year"))).count() == n


def test_repairing_repaired_records_changes_nothing(spark, sf001):
    places = read_table(spark, sf001, "municipality")
    once = locations.repair_locations(read_table(spark, sf001, "school_year"), places, new_run_dir(spark, "once"))
    assert rows_of(locations.repair_locations(once, places, new_run_dir(spark, "twice"))) == rows_of(once)


def test_forecast_beats_the_last_value_and_ignores_the_tested_year(spark, sf01):
    records = read_table(spark, sf01, "school_year")
    made = forecast.enrolment_forecast(records).toPandas()
    assert made.forecast.notna().all() and (made.forecast >= 0).all()
    assert not made.duplicated(["CO_ENTIDADE", "NU_ANO_CENSO"]).any()
    last = int(made.NU_ANO_CENSO.max()) - 1
    cur = forecast.current_records(records, ["CO_ENTIDADE", "NU_ANO_CENSO", "QT_MAT_BAS"]).toPandas()
    before = cur[cur.NU_ANO_CENSO == last - 1].set_index("CO_ENTIDADE").QT_MAT_BAS.rename("before")
    tested = made[made.NU_ANO_CENSO == last].join(before, on="CO_ENTIDADE").dropna()
    assert (tested.actual - tested.forecast).abs().mean() < (tested.actual - tested.before).abs().mean()
    changed = records.withColumn("QT_MAT_BAS", F.when(F.col("NU_ANO_CENSO") == last, 7).otherwise(F.col("QT_MAT_BAS")))
    again = forecast.enrolment_forecast(changed).where(F.col("NU_ANO_CENSO") == last).toPandas()
    same = again.merge(made, on=["CO_ENTIDADE", "NU_ANO_CENSO"])
    assert len(same) == len(again) and (same.forecast_x - same.forecast_y).abs().max() < 1e-6


def test_merging_records_without_a_school_again_adds_nothing(spark, tmp_path):
    day = datetime.datetime(2020, 1, 1)
    rows = [(None, 2019, "a", day), (None, 2019, "b", day + datetime.timedelta(1)), (1, 2019, "c", day)]
    records = spark.createDataFrame(rows, "CO_ENTIDADE long, NU_ANO_CENSO int, NO_ENTIDADE string, DT_RECEBIMENTO timestamp")
    for _ in range(2):
        changes = revisions.merge_revisions(records, str(tmp_path))
        assert [(r["old_value"], r["new_value"]) for r in changes.collect()] == [("a", "b")]
        assert spark.read.parquet(f"{tmp_path}/versions").count() == 3
        assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/published").select("NO_ENTIDADE").collect()) == ["b", "c"]
