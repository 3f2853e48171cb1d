"""End-to-end pipeline behaviour: reruns, resume after a stop, skips, warehouse reattach, plans."""

from __future__ import annotations

import pytest

from estatelake.lake import Lake
from estatelake.plans import jobs
from estatelake.plans import pipeline as P
from estatelake.sources import landed as L


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark, "test-lake")


def _counts(outcomes):
    return {o.output: (o.status, o.row_count) for o in outcomes}


def test_refresh_twice_gives_same_outputs(spark, sf0001, lake):
    first = _counts(P.refresh_all(spark, sf0001, lake))
    assert all(s == "done" for s, _ in first.values())
    second = _counts(P.refresh_all(spark, sf0001, lake))
    assert first == second
    assert spark.read.parquet(lake.stg_monthly).count() == first["stg_monthly"][1]


@pytest.mark.parametrize("stopped", ["stg_aggregated", "bi_trends", "detail_monthly", "market_report"])
def test_refresh_over_new_data_resumes_after_a_stop(spark, sf0001, lake, tmp_path, monkeypatch, stopped):
    """What an earlier refresh finished over old data must not count when the new one is restarted."""
    old = tmp_path / "old"
    for table in ("area_month_stats", "area_period_stats"):
        landed = spark.read.parquet(f"{sf0001}/{table}.parquet")
        landed.sample(0.5, seed=1).write.parquet(f"{old}/{table}.parquet")
    P.refresh_all(spark, str(old), lake)
    guard = P._guard

    def stopping(output, build):
        if output == stopped:
            raise KeyboardInterrupt
        return guard(output, build)

    monkeypatch.setattr(P, "_guard", stopping)
    with pytest.raises(KeyboardInterrupt):
        P.refresh_all(spark, sf0001, lake, resume=False)
    monkeypatch.setattr(P, "_guard", guard)
    restarted = _counts(P.refresh_all(spark, sf0001, lake))
    assert restarted == _counts(P.refresh_all(spark, sf0001, Lake.fresh(spark, "test-lake-clean")))


def test_a_users_sql_runs_over_the_warehouse(spark, sf0001):
    found = jobs.sql_query(spark, sf0001, "SELECT count(*) AS n, min(date_mutation) AS first FROM detail_monthly")
    staged = jobs.stage_monthly(spark, sf0001)
    assert [tuple(r) for r in found.collect()] == [(staged.count(), staged.agg({"date_mutation": "min"}).first()[0])]


def test_refresh_resumes_after_a_stop(spark, sf0001, lake):
    # A run that stopped after staging: only the monthly staging finished.
    P.stage_monthly(spark, sf0001, lake)
    done = P.StageOutcome("stg_monthly", "done", spark.read.parquet(lake.stg_monthly).count())
    P._write_marker(spark, lake, done, P._refresh_id(spark, lake, resume=False))
    resumed = _counts(P.refresh_all(spark, sf0001, Lake(lake.root)))
    fresh = _counts(P.refresh_all(spark, sf0001, Lake.fresh(spark, "test-lake-fresh")))
    assert resumed == fresh
    assert spark.table("detail_monthly").count() == fresh["detail_monthly"][1]


def test_missing_input_skips_only_its_outputs(spark, tmp_path, sf0001, lake):
    landed = tmp_path / "landed"
    landed.mkdir()
    # Only the whole-period table has landed.
    spark.read.parquet(L.landed_path(sf0001, L.AREA_PERIOD_STATS)).write.parquet(str(landed / "area_period_stats.parquet"))
    got = _counts(P.refresh_all(spark, str(landed), lake))
    assert got["stg_aggregated"][0] == "done"
    assert got["stg_monthly"] == ("skipped", None)
    assert got["bi_trends"] == ("skipped", None)
    assert got["detail_monthly"] == ("skipped", None)
    assert got["market_report"] == ("skipped", None)


def test_warehouse_load_replaces_and_reattaches(spark, sf0001, lake):
    P.stage_monthly(spark, sf0001, lake)
    P.curate(spark, lake)
    once = {o.output: o.row_count for o in P.load_warehouse(spark, lake)}
    twice = {o.output: o.row_count for o in P.load_warehouse(spark, lake)}
    assert once == twice
    assert spark.table("detail_monthly").count() == once["detail_monthly"]
    # A new session starts with an empty catalog; the stored tables come back by name.
    for t in P.WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    counts = {r.table_name: r.row_count for r in P.reattach_warehouse(spark, lake).collect()}
    assert counts == once
    # A later load still replaces the reattached tables.
    assert {o.output: o.row_count for o in P.load_warehouse(spark, lake)} == once


def test_market_report_isolates_a_failing_report(spark, sf0001, lake):
    P.stage_monthly(spark, sf0001, lake)
    detail = spark.read.parquet(lake.stg_monthly).drop("valeur_fonciere_moyenne")
    run = P.market_report(spark, lake, detail)
    assert set(run.failures) == {"year_over_year", "top_price"}
    reports = {r.report for r in P.read_market_report(spark, lake).select("report").distinct().collect()}
    assert reports == {"period", "price_by_type", "top_volume"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_narrow_and_pushes_the_level_filter(spark, sf001):
    from estatelake.operators import staging

    staged = staging.stage_monthly_rows(spark.read.parquet(L.landed_path(sf001, L.AREA_MONTH_STATS)))
    plan = _plan(staged)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(echelle_geo), EqualTo(echelle_geo,departement)]" in plan


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf001):
    from estatelake.plans import jobs

    plan = _plan(jobs.top_departments_by_volume(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "libelle_geo" not in scan and "date_extraction" not in scan


def test_hot_parent_is_combined_before_the_shuffle(spark, sf001):
    from estatelake.plans import jobs

    plan = _plan(jobs.parent_area_totals(spark, sf001))
    # A partial aggregate runs before every exchange.
    assert "HashAggregate" in plan and "partial_count" in plan


def test_a_managed_table_of_the_same_name_is_not_dropped(spark, sf0001, lake):
    spark.sql("DROP TABLE IF EXISTS bi_trends")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("bi_trends")
    try:
        P.stage_monthly(spark, sf0001, lake)
        P.curate(spark, lake)
        outcomes = {o.output: o for o in P.load_warehouse(spark, lake)}
        assert outcomes["bi_trends"].status == "failed"
        assert outcomes["detail_monthly"].status == "done"
        assert spark.table("bi_trends").count() == 1
    finally:
        spark.sql("DROP TABLE IF EXISTS bi_trends")


def test_dirty_csv_end_to_end_twice(spark, tmp_path):
    from estatelake.sources.csv_files import land_csv
    from tests.test_operators import AGGREGATED_SMALL, MONTHLY_DIRTY

    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "monthly.csv").write_text("\ufeff" + MONTHLY_DIRTY, encoding="utf-8")
    (raw / "aggregated.csv").write_text(AGGREGATED_SMALL, encoding="utf-8")
    landed = str(tmp_path / "landed")
    assert land_csv(spark, str(raw / "monthly.csv"), landed, L.AREA_MONTH_STATS) == 8
    assert land_csv(spark, str(raw / "aggregated.csv"), landed, L.AREA_PERIOD_STATS) == 3
    lake = Lake.fresh(spark, "test-e2e")
    first = _counts(P.refresh_all(spark, landed, lake))
    assert first == {
        "stg_monthly": ("done", 6), "stg_aggregated": ("done", 2), "bi_trends": ("done", 2),
        "bi_departments": ("done", 4), "detail_monthly": ("done", 6), "market_report": ("done", 18),
    }
    # The second run starts from an empty catalog, as a new session would, and rebuilds everything.
    for t in P.WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    assert _counts(P.refresh_all(spark, landed, lake, resume=False)) == first
    top = [(r.item, r.value) for r in P.read_market_report(spark, lake).where("report = 'top_price'")
           .orderBy("position").collect()]
    assert top == [("75", 10000.0), ("2A", 2350.0), ("01", 2201.0), ("971", 2201.0)]


def test_curation_skips_an_output_whose_key_is_absent(spark, lake):
    no_month = spark.createDataFrame([("01", 1, 2)], "code_departement string, nb_ventes_maison long, "
                                                      "nb_ventes_appartement long")
    no_month.write.parquet(lake.stg_monthly)
    got = {o.output: o.status for o in P.curate(spark, lake)}
    assert got == {"bi_trends": "skipped", "bi_departments": "done"}
    no_code = spark.createDataFrame([("2024-01", 1, 2)], "date_mutation string, nb_ventes_maison long, "
                                                          "nb_ventes_appartement long")
    other = Lake.fresh(spark, "test-lake-nocode")
    no_code.write.parquet(other.stg_monthly)
    got = {o.output: o.status for o in P.curate(spark, other)}
    assert got == {"bi_trends": "done", "bi_departments": "skipped"}
