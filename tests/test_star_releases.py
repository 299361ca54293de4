"""Releases of the star: figures against reference SQL, stops halfway, repeated runs."""

from __future__ import annotations

import pytest

from conftest import assert_same, rows_of
from starmart.plans import star_releases
from starmart.sources.releases import releases
from starmart.sources.tables import read_table


def test_figures_equal_their_sql(spark, sf001):
    assert_same(star_releases.run_star_releases(spark, sf001), sf001, star_releases.STAR_RELEASES_SQL)


def test_publishing_years_again_changes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "star")
    records = read_table(spark, sf001, "school_year").where("DT_RECEBIMENTO < '2018-01-01'")
    star_releases.publish_yearly(records, target)
    log, figures = releases(spark, target), rows_of(star_releases.figures_by_release(spark, target))
    star_releases.publish_yearly(records, target)
    assert releases(spark, target) == log and len(log) == 2
    assert rows_of(star_releases.figures_by_release(spark, target)) == figures
