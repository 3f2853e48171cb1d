"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from estatelake.operators import audits, hierarchy, revisions
from estatelake.plans import jobs
from estatelake.sources import landed as L

# Jobs that write return their stored output read back; their plans are plain scans.
WRITING_JOBS = {
    "stage_monthly", "stage_aggregated", "stage_commune_monthly", "curate_trends", "curate_departments",
    "load_warehouse", "market_report", "refresh_all", "reattach_warehouse", "export_curated_csv",
    "ingest_csv_deliveries", "ingest_csv_aggregated", "quarantine_bad_lines", "validate_deliveries",
    "resume_deliveries", "stream_stage_monthly", "stream_monthly_trends", "stream_upsert_revisions",
    "stream_csv_deliveries", "upsert_monthly_revisions", "sql_query",
}
JOB_NAMES = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in WRITING_JOBS
)


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_cross_join_and_no_row_at_a_time_python(spark, sf0001, name):
    plan = _executed_plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "normalize_identifiers":
        assert "ArrowEvalPython" not in plan


def test_latest_rows_use_no_key_window(spark, sf001):
    monthly = spark.read.parquet(L.landed_path(sf001, L.AREA_MONTH_STATS))
    plan = _executed_plan(revisions.latest_rows(monthly))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_ancestry_scans_the_landed_table_once(spark, sf001):
    monthly = spark.read.parquet(L.landed_path(sf001, L.AREA_MONTH_STATS))
    plan = _executed_plan(hierarchy.area_ancestry(monthly))
    assert plan.count("area_month_stats") == 0  # the checkpointed area table is read instead


def test_delivery_summary_neither_multiplies_nor_sorts_the_landed_rows(spark, sf001):
    monthly = spark.read.parquet(L.landed_path(sf001, L.AREA_MONTH_STATS))
    plan = _executed_plan(audits.delivery_summary(monthly)).split("Initial Plan")[0]
    assert "Expand" not in plan
    assert re.search(r"HashAggregate\(keys=\[date_extraction#\d+, echelle_geo", plan)
