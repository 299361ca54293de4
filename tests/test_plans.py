"""Physical plans stay distributed and inside the JVM."""

from __future__ import annotations

import contextlib
import io
import os

from starmart.functions.records import current_records
from starmart.operators.model import build_star
from starmart.spec import SCHOOL_YEAR_STAR


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_star_fact_has_no_python_and_no_single_partition_window(spark, sf01):
    star = build_star(spark.read.parquet(os.path.join(sf01, "school_year.parquet")), SCHOOL_YEAR_STAR)
    plan = plan_of(star.fact)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Serial ids come from one count per partition, never from a window over fact rows.
    assert "Window [" not in plan
    assert plan.count("BroadcastHashJoin") >= len(SCHOOL_YEAR_STAR.dimensions)


def test_current_records_combine_on_the_map_side(spark, sf01):
    sy = spark.read.parquet(os.path.join(sf01, "school_year.parquet"))
    plan = plan_of(current_records(sy, ["CO_ENTIDADE", "NU_ANO_CENSO", "CO_UF", "IN_INTERNET"]))
    assert "partial_max_by" in plan and "HashAggregate" in plan
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    sy = spark.read.parquet(os.path.join(sf01, "school_year.parquet"))
    plan = plan_of(current_records(sy, ["CO_ENTIDADE", "NU_ANO_CENSO", "CO_UF"]))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "NO_ENTIDADE" not in schema and "QT_MAT_BAS" not in schema
