"""Physical plan properties the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from gustline.plans import jobs, refresh, reports
from gustline.plans.layers import Layers
from gustline.sources.tables import landed_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_valid", "silver_missing", "silver_imputed", "gold_summary",
                                  "gold_anomalies", "gold_quality"])
def test_core_jobs_stay_in_the_jvm(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(reports.late_arrivals(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "wind_speed" not in schema and "power_output" not in schema


def test_deduplication_limits_copies_before_the_shuffle(spark, small):
    plan = plan_of(Layers(landed_lines(spark, small)).deduplicated)
    exchange = plan.index("Exchange hashpartitioning(turbine_id")
    assert "WindowGroupLimit" in plan[exchange:], "no map-side limit below the shuffle"


def test_fixed_size_farm_table_is_broadcast(spark, small):
    plan = plan_of(reports.daily_summary_local_days(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_late_line_impact_spreads_a_device_over_tasks(spark, small, monkeypatch):
    plans = []

    class Seen(Layers):
        def __init__(self, lines, **options):
            super().__init__(lines, **options)
            plans.append(plan_of(self.deduplicated))

    monkeypatch.setattr(refresh.L, "Layers", Seen)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refresh.late_line_impact(spark, small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2
    assert all(re.search(r"Exchange hashpartitioning\(turbine_id#\d+, timestamp#", plan) for plan in plans)
