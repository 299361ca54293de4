"""The one-pass dashboard snapshot agrees with each figure computed alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from starmart.plans import dashboard as D


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_matches_figures(spark, folder):
    path = os.path.join(data_root(), folder)
    snap = D.run_dashboard_snapshot(spark, path).cache()
    try:
        def part(figure, *cols):
            return rows_of(snap.where(F.col("figure") == figure).select(*cols))

        assert part("latest_census_year", "NU_ANO_CENSO") == rows_of(D.run_latest_census_year(spark, path))
        assert part("total_schools", "n_schools") == rows_of(D.run_total_schools(spark, path))
        assert part("schools_by_region", "CO_REGIAO", "n_schools") == rows_of(D.run_schools_by_region(spark, path))
        assert part("schools_by_region_dependency", "CO_REGIAO", "TP_DEPENDENCIA", "n_schools") == rows_of(
            D.run_schools_by_region_dependency(spark, path)
        )
        assert part("schools_by_dependency", "TP_DEPENDENCIA", "label", "n_schools", "share") == rows_of(
            D.run_schools_by_dependency(spark, path)
        )
        assert part("schools_by_computer_count", "NU_COMPUTADOR", "n_schools") == rows_of(
            D.run_schools_by_computer_count(spark, path)
        )
        assert part("schools_by_internet", "IN_INTERNET", "n_schools") == rows_of(D.run_schools_by_internet(spark, path))
        assert part("top_municipalities", "rank", "CO_MUNICIPIO", "n_schools") == rows_of(
            D.run_top_municipalities(spark, path)
        )
    finally:
        snap.unpersist()


def test_figures_from_the_published_star_equal_the_snapshot(spark, sf01):
    assert rows_of(D.run_published_star_dashboard(spark, sf01)) == rows_of(D.run_dashboard_snapshot(spark, sf01))
