"""Figures kept up to date batch by batch against a full count."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from conftest import assert_same, rows_of
from starmart.plans import running_figures
from starmart.sources.tables import read_table


def test_figures_equal_a_full_count(spark, sf001):
    found = running_figures.run_dashboard_running_figures(spark, sf001)
    assert_same(found, sf001, running_figures.DASHBOARD_RUNNING_FIGURES_SQL)


def test_order_repeats_and_stops_change_nothing(spark, sf001, tmp_path, monkeypatch):
    records = read_table(spark, sf001, "school_year")
    parts = {"a": records.where("month(DT_RECEBIMENTO) < 5"), "b": records.where("month(DT_RECEBIMENTO) >= 5"), "none": records.limit(0)}
    write = DataFrameWriter.parquet

    def stop_at_figures(self, path, *args, **kwargs):
        if "/figures/" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    for number, order in enumerate((("a", "none", "b", "a"), ("b", "a"))):
        target = str(tmp_path / f"figures-{number}")
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(DataFrameWriter, "parquet", stop_at_figures)
            running_figures.count_batch(parts[order[0]], target, order[0])
        counted = [running_figures.count_batch(parts[name], target, name) for name in order]
        assert counted == [name not in order[:i] for i, name in enumerate(order)]
        assert_same(running_figures.running_figures(spark, target), sf001, running_figures.DASHBOARD_RUNNING_FIGURES_SQL)
    # The same deliveries under another name are counted as what they are: nothing new.
    before = rows_of(running_figures.running_figures(spark, target))
    running_figures.count_batch(parts["a"], target, "a again")
    assert rows_of(running_figures.running_figures(spark, target)) == before
