"""Census reports over the sf0.01 and odd tables equal their reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root
from starmart.plans import census_reports as R

NAMES = [
    "latest_record_per_school_year",
    "pupil_teacher_ratio_by_state",
    "schools_without_basic_services",
    "region_dependency_cube",
    "municipality_rank_within_state",
    "school_openings_closings",
    "internet_adoption_transitions",
    "computers_histogram_by_year",
    "staff_median_by_dependency",
    "school_counts_by_state_year",
    "infrastructure_rates_by_region_year",
    "students_per_computer_by_state",
    "classroom_utilization_by_dependency",
    "enrolment_by_race_region",
    "enrolment_trend_by_stage",
    "schools_by_location_type",
    "late_records",
    "delivery_file_summary",
    "local_dimension_conflicts",
    "municipality_name_variants",
    "revision_summary_by_year",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, folder, name):
    sf01 = os.path.join(data_root(), folder)
    job = getattr(R, f"run_{name}")
    assert_same(job(spark, sf01), sf01, getattr(R, f"{name.upper()}_SQL"))
