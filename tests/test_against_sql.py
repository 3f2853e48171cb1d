"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

The SQL constants live beside the operators they describe; here each job runs
on the landed test tables and DuckDB runs the SQL over the same Parquet files.
"""

from __future__ import annotations

import pytest

from estatelake.operators import audits_sql, curation_sql, hierarchy_sql, reports_sql, revisions_sql, staging_sql
from estatelake.plans import jobs, pipeline_sql
from tests.conftest import assert_matches_sql, data_dir, duck

CASES = {
    "stage_monthly": (jobs.stage_monthly, staging_sql.STAGED_MONTHLY_SQL),
    "stage_aggregated": (jobs.stage_aggregated, staging_sql.STAGED_AGGREGATED_SQL),
    "stage_commune_monthly": (jobs.stage_commune_monthly, staging_sql.STAGED_COMMUNE_MONTHLY_SQL),
    "curate_trends": (jobs.curate_trends, curation_sql.NATIONAL_TRENDS_SQL),
    "curate_departments": (jobs.curate_departments, curation_sql.DEPARTMENT_TOTALS_SQL),
    "load_warehouse": (jobs.load_warehouse, pipeline_sql.WAREHOUSE_AUDIT_SQL),
    "market_report": (jobs.market_report, pipeline_sql.MARKET_REPORT_SQL),
    "refresh_all": (jobs.refresh_all, pipeline_sql.REFRESH_OUTPUTS_SQL),
    "reattach_warehouse": (jobs.reattach_warehouse, pipeline_sql.REATTACHED_COUNTS_SQL),
    "export_curated_csv": (jobs.export_curated_csv, curation_sql.NATIONAL_TRENDS_SQL),
    "period_covered": (jobs.period_covered, reports_sql.PERIOD_COVERED_SQL),
    "mean_price_by_type": (jobs.mean_price_by_type, reports_sql.MEAN_PRICE_BY_TYPE_SQL),
    "price_year_over_year": (jobs.price_year_over_year, reports_sql.PRICE_YEAR_OVER_YEAR_SQL),
    "top_departments_by_volume": (jobs.top_departments_by_volume, reports_sql.TOP_DEPARTMENTS_BY_VOLUME_SQL),
    "top_departments_by_price": (jobs.top_departments_by_price, reports_sql.TOP_DEPARTMENTS_BY_PRICE_SQL),
    "department_year_over_year": (jobs.department_year_over_year, reports_sql.DEPARTMENT_YEAR_OVER_YEAR_SQL),
    "department_price_by_type": (jobs.department_price_by_type, reports_sql.DEPARTMENT_PRICE_BY_TYPE_SQL),
    "missing_months": (jobs.missing_months, reports_sql.MISSING_MONTHS_SQL),
    "commune_trends": (jobs.commune_trends, curation_sql.COMMUNE_TRENDS_SQL),
    "commune_year_over_year": (jobs.commune_year_over_year, reports_sql.COMMUNE_YEAR_OVER_YEAR_SQL),
    "top_communes_by_volume": (jobs.top_communes_by_volume, reports_sql.TOP_COMMUNES_BY_VOLUME_SQL),
    "table_audit": (jobs.table_audit, pipeline_sql.TABLE_AUDIT_SQL),
    "null_profile": (jobs.null_profile, audits_sql.NULL_PROFILE_SQL),
    "duplicate_rows": (jobs.duplicate_rows, audits_sql.DUPLICATE_ROWS_SQL),
    "revision_changes": (jobs.revision_changes, audits_sql.REVISION_CHANGES_SQL),
    "delivery_summary": (jobs.delivery_summary, audits_sql.DELIVERY_SUMMARY_SQL),
    "area_coverage": (jobs.area_coverage, audits_sql.AREA_COVERAGE_SQL),
    "label_changes": (jobs.label_changes, audits_sql.LABEL_CHANGES_SQL),
    "level_trends": (jobs.level_trends, audits_sql.LEVEL_TRENDS_SQL),
    "late_rows": (jobs.late_rows, audits_sql.LATE_ROWS_SQL),
    "parent_area_totals": (jobs.parent_area_totals, hierarchy_sql.PARENT_AREA_TOTALS_SQL),
    "rollup_gap": (jobs.rollup_gap, hierarchy_sql.ROLLUP_GAP_SQL),
    "epci_rollup_gap": (jobs.epci_rollup_gap, hierarchy_sql.EPCI_ROLLUP_GAP_SQL),
    "period_monthly_gap": (jobs.period_monthly_gap, hierarchy_sql.PERIOD_MONTHLY_GAP_SQL),
    "area_ancestry": (jobs.area_ancestry, hierarchy_sql.AREA_ANCESTRY_SQL),
    "upsert_monthly_revisions": (jobs.upsert_monthly_revisions, revisions_sql.CURRENT_ROWS_SQL),
    "trends_as_delivered": (jobs.trends_as_delivered, revisions_sql.TRENDS_AS_DELIVERED_SQL),
    "current_trends": (jobs.current_trends, revisions_sql.CURRENT_TRENDS_SQL),
    "stream_stage_monthly": (jobs.stream_stage_monthly, staging_sql.STAGED_MONTHLY_SQL),
    "stream_monthly_trends": (jobs.stream_monthly_trends, curation_sql.NATIONAL_TRENDS_SQL),
    "stream_upsert_revisions": (jobs.stream_upsert_revisions, revisions_sql.CURRENT_ROWS_SQL),
    "department_trends": (jobs.department_trends, curation_sql.DEPARTMENT_TRENDS_SQL),
    "stale_areas": (jobs.stale_areas, audits_sql.STALE_AREAS_SQL),
    "delivery_lag_profile": (jobs.delivery_lag_profile, audits_sql.DELIVERY_LAG_PROFILE_SQL),
    "region_rollup_gap": (jobs.region_rollup_gap, hierarchy_sql.REGION_ROLLUP_GAP_SQL),
    "annual_trends": (jobs.annual_trends, curation_sql.ANNUAL_TRENDS_SQL),
    "commune_price_by_type": (jobs.commune_price_by_type, reports_sql.COMMUNE_PRICE_BY_TYPE_SQL),
    "level_spellings": (jobs.level_spellings, audits_sql.LEVEL_SPELLINGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    landed = data_dir(scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, landed), duck(landed), sql)
