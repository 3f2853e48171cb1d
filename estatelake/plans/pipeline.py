"""The lake pipeline: staging, curation, warehouse load and market reports.

Each stage reads the previous stage's *stored* output, so stages can run
separately, be retried, and resume after a stop. Every stage reports what it
did as a :class:`StageOutcome` instead of printing it. A missing input skips
only the outputs that depend on it; a failure in one output is recorded and
the independent outputs are still attempted.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.lake import Lake
from estatelake.operators import curation, reports, staging
from estatelake.sources import landed as L
from estatelake.sources import warehouse as W

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("detail_monthly", "bi_trends", "bi_departments")


@dataclass
class StageOutcome:
    """What one output of a stage became."""

    output: str
    status: str  # 'done', 'skipped' or 'failed'
    row_count: int | None = None
    columns: tuple[str, ...] = ()
    reason: str | None = None


def _write_observed(df: DataFrame, path: str, output: str) -> StageOutcome:
    observed, obs = L.with_row_count(df, f"write_{output}")
    observed.write.mode("overwrite").parquet(path)
    return StageOutcome(output, "done", int(obs.get["rows"]), tuple(df.columns))


def stage_monthly(spark: SparkSession, landed_dir: str, lake: Lake, level: str = staging.DEPARTEMENT,
                  output: str = "stg_monthly", path: str | None = None) -> StageOutcome:
    """Stage the landed monthly statistics of one level into the staging zone."""
    src = L.try_read_landed(spark, landed_dir, L.AREA_MONTH_STATS)
    if src is None:
        return StageOutcome(output, "skipped", reason=f"{L.AREA_MONTH_STATS} has not landed")
    return _write_observed(staging.stage_monthly_rows(src, level), path or lake.stg_monthly, output)


def stage_commune_monthly(spark: SparkSession, landed_dir: str, lake: Lake) -> StageOutcome:
    """Stage the commune rows of the monthly statistics with the same rules."""
    return stage_monthly(spark, landed_dir, lake, staging.COMMUNE, "stg_commune_monthly", lake.stg_commune_monthly)


def stage_aggregated(spark: SparkSession, landed_dir: str, lake: Lake) -> StageOutcome:
    """Stage the landed whole-period statistics; independent of the monthly staging."""
    src = L.try_read_landed(spark, landed_dir, L.AREA_PERIOD_STATS)
    if src is None:
        return StageOutcome("stg_aggregated", "skipped", reason=f"{L.AREA_PERIOD_STATS} has not landed")
    return _write_observed(staging.stage_aggregated_rows(src), lake.stg_aggregated, "stg_aggregated")


CURATED_OUTPUTS = ("bi_trends", "bi_departments")


def curate(spark: SparkSession, lake: Lake, outputs: tuple[str, ...] = CURATED_OUTPUTS) -> list[StageOutcome]:
    """Write the curated trends and department tables (or those in ``outputs``) from the staged rows.

    An output whose key column is absent is skipped; both are skipped when the
    staged input is missing. Rows are stored in report order.
    """
    staged = L.try_read_parquet(spark, lake.stg_monthly)
    if staged is None:
        reason = "staged monthly rows are missing"
        return [StageOutcome(o, "skipped", reason=reason) for o in outputs]
    outcomes = []
    if "bi_trends" in outputs:
        if curation.MONTH in staged.columns:
            outcomes.append(_guard("bi_trends", lambda: _write_observed(
                _in_order(curation.monthly_trends(staged), F.asc(curation.MONTH)), lake.cur_trends, "bi_trends")))
        else:
            outcomes.append(StageOutcome("bi_trends", "skipped", reason=f"no {curation.MONTH} column"))
    if "bi_departments" in outputs:
        if staging.CODE in staged.columns:
            outcomes.append(_guard("bi_departments", lambda: _write_observed(
                _in_order(curation.department_totals(staged), F.desc("nb_mutations"), F.asc(staging.CODE)), lake.cur_departments, "bi_departments")))
        else:
            outcomes.append(StageOutcome("bi_departments", "skipped", reason=f"no {staging.CODE} column"))
    return outcomes


def _in_order(df: DataFrame, *order) -> DataFrame:
    """One sorted partition, for tables with a row per month or department."""
    return df.repartition(1).sortWithinPartitions(*order)


def _guard(output: str, fn) -> StageOutcome:
    try:
        return fn()
    except Exception as exc:  # a failed output is reported, the others go on
        log.warning("output %s failed: %s", output, exc)
        return StageOutcome(output, "failed", reason=f"{type(exc).__name__}: {exc}")


def load_warehouse(spark: SparkSession, lake: Lake, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> list[StageOutcome]:
    """Load staged and curated data as the named tables ``detail_monthly``, ``bi_trends``, ``bi_departments``.

    Column names are made identifier-safe; each table is replaced, never
    appended to. A table whose source is missing is skipped.
    """
    sources = {
        "detail_monthly": lake.stg_monthly,
        "bi_trends": lake.cur_trends,
        "bi_departments": lake.cur_departments,
    }
    outcomes = []
    for table, src_path in sources.items():
        if table not in tables:
            continue
        src = L.try_read_parquet(spark, src_path)
        if src is None:
            outcomes.append(StageOutcome(table, "skipped", reason=f"source {src_path} is missing"))
            continue

        def load(src=src, table=table):
            audit = W.replace_table(W.normalize_identifiers(src), table, lake.warehouse(table))
            return StageOutcome(table, "done", audit.row_count, audit.columns)

        outcomes.append(_guard(table, load))
    return outcomes


def warehouse_audit_frame(spark: SparkSession, outcomes: list[StageOutcome]) -> DataFrame:
    """The load audit as a table: table_name, row_count, column_count (loaded tables only)."""
    rows = [(o.output, o.row_count, len(o.columns)) for o in outcomes if o.status == "done"]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def reattach_warehouse(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the stored warehouse tables by name again and count them through the catalog."""
    counts = None
    for table in WAREHOUSE_TABLES:
        if L.try_read_parquet(spark, lake.warehouse(table)) is None:
            continue
        W.reattach_table(spark, table, lake.warehouse(table))
        one = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    if counts is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return counts


# --- market reports -------------------------------------------------------

REPORT_SCHEMA = "report string, position int, item string, metric string, value double"


def _long_period(detail: DataFrame) -> DataFrame:
    p = reports.period_covered(detail).select(
        F.lit("period").alias("report"), F.lit(1).alias("position"), "date_debut", "date_fin")
    return p.unpivot(["report", "position"], ["date_debut", "date_fin"], "metric", "item").select(
        "report", "position", "item", "metric", F.lit(None).cast("double").alias("value"))


def _long_metrics(df: DataFrame, report: str, position, item, metrics: tuple[str, ...]) -> DataFrame:
    """One row per metric of each report row, in a single pass (unpivot)."""
    wide = df.select(
        F.lit(report).alias("report"), position.cast("int").alias("position"), item.cast("string").alias("item"),
        *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["report", "position", "item"], list(metrics), "metric", "value").select(
        "report", "position", "item", "metric", "value")


def _ranked(df: DataFrame, *order) -> DataFrame:
    # Positions rank rows that have already been limited to at most 12 (or k).
    return df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))


def report_builders(detail: DataFrame) -> dict[str, callable]:
    """The five market reports over the detail rows, each built in long form on demand.

    Building is deferred so that a report failing even at analysis (for
    example, a missing column) can be isolated from the others.
    """
    code = F.asc_nulls_last(staging.CODE)
    return {
        "period": lambda: _long_period(detail),
        "price_by_type": lambda: _long_metrics(
            reports.mean_price_by_type(detail), "price_by_type", F.lit(1), F.lit(None),
            ("prix_m2_appart", "prix_m2_maison")),
        "year_over_year": lambda: _long_metrics(
            _ranked(reports.price_year_over_year(detail), F.desc_nulls_last("date_mutation")),
            "year_over_year", F.col("_pos"), F.col("date_mutation"),
            ("prix_actuel", "prix_annee_precedente", "evolution_pct")),
        "top_volume": lambda: _long_metrics(
            _ranked(reports.top_departments_by_volume(detail), F.desc_nulls_last("total_transactions"), code),
            "top_volume", F.col("_pos"), F.col(staging.CODE), ("total_transactions",)),
        "top_price": lambda: _long_metrics(
            _ranked(reports.top_departments_by_price(detail), F.desc_nulls_last("prix_moyen_m2"), code),
            "top_price", F.col("_pos"), F.col(staging.CODE), ("prix_moyen_m2",)),
    }


@dataclass
class ReportRun:
    outcome: StageOutcome
    failures: dict[str, str] = field(default_factory=dict)


def market_report(spark: SparkSession, lake: Lake, detail: DataFrame | None = None) -> ReportRun:
    """Run the five reports over ``detail_monthly`` and store them as one long table.

    Each report is computed on its own, so one that fails is left out (and
    named in ``failures``) while the others still appear; the combined long
    table is stored once.
    """
    if detail is None:
        try:
            detail = spark.table("detail_monthly")
        except Exception as exc:
            return ReportRun(StageOutcome("market_report", "skipped", reason=f"detail_monthly unavailable: {exc}"))
    failures: dict[str, str] = {}
    rows = []
    for name, build in report_builders(detail).items():
        try:
            # Each report is at most a dozen rows (top-k, 12 months, single
            # values), so it is evaluated on its own and its rows kept.
            rows.extend(tuple(r) for r in build().collect())
        except Exception as exc:  # reported by name; the other reports still run
            log.warning("report %s failed: %s", name, exc)
            failures[name] = f"{type(exc).__name__}: {exc}"
    combined = spark.createDataFrame(rows, REPORT_SCHEMA)
    outcome = _write_observed(combined, lake.report("market_report"), "market_report")
    if failures:
        outcome.status = "failed"
        outcome.reason = "failed reports: " + ", ".join(sorted(failures))
    return ReportRun(outcome, failures)


def read_market_report(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.report("market_report"))


# --- full refresh with resume ---------------------------------------------

REFRESH_OUTPUTS = ("stg_monthly", "stg_aggregated", "bi_trends", "bi_departments", "detail_monthly", "market_report")
_OUTCOME_SCHEMA = "output string, status string, row_count bigint"
_MARKER_SCHEMA = f"refresh string, {_OUTCOME_SCHEMA}"


def _refresh_id(spark: SparkSession, lake: Lake, resume: bool) -> str:
    """The id of the refresh to resume, or of a new one, stored before any of its stages runs."""
    known = L.try_read_parquet(spark, lake.state("refresh")) if resume else None
    row = None if known is None else known.first()
    if row is not None:
        return row["refresh"]
    refresh = uuid.uuid4().hex
    spark.createDataFrame([(refresh,)], "refresh string").coalesce(1).write.mode("overwrite").parquet(lake.state("refresh"))
    return refresh


def _read_marker(spark: SparkSession, lake: Lake, output: str, refresh: str) -> StageOutcome | None:
    """The outcome of ``output`` if this refresh has finished it; markers of earlier ones don't count."""
    df = L.try_read_parquet(spark, lake.state(output))
    row = None if df is None or "refresh" not in df.columns else df.where(F.col("refresh") == refresh).first()
    return None if row is None else StageOutcome(row["output"], row["status"], row["row_count"])


def _write_marker(spark: SparkSession, lake: Lake, outcome: StageOutcome, refresh: str) -> None:
    if outcome.status != "done":
        return  # a failed or skipped output is tried again on the next run
    spark.createDataFrame([(refresh, outcome.output, outcome.status, outcome.row_count)], _MARKER_SCHEMA) \
        .coalesce(1).write.mode("overwrite").parquet(lake.state(outcome.output))


def refresh_all(spark: SparkSession, landed_dir: str, lake: Lake, resume: bool = True) -> list[StageOutcome]:
    """Run staging, curation, warehouse load and reports in order, resuming after a stop.

    A stage's marker is written only after its output is complete, so a stop
    at any point re-runs at most the interrupted stage, which overwrites its
    own output; finished stages are not redone. A stage is built only on what
    this refresh has finished, so old outputs never feed new ones; what depends
    on a failed or missing output is skipped, and the rest still runs. With
    ``resume=False`` a new refresh begins, for example over new landed data:
    finished stages of earlier ones no longer count, also when it is resumed
    itself after a stop.
    """
    refresh = _refresh_id(spark, lake, resume)
    results: dict[str, StageOutcome] = {}

    def run(output: str, needs: str | None, fn) -> None:
        cached = _read_marker(spark, lake, output, refresh)
        if cached is not None:
            results[output] = cached
        elif needs and results[needs].status != "done":
            results[output] = StageOutcome(output, "skipped", reason=f"{needs} was not built")
        else:
            results[output] = _guard(output, fn)
            _write_marker(spark, lake, results[output], refresh)

    def report() -> StageOutcome:
        # The detail table must be registered in this session for the reports.
        W.reattach_table(spark, "detail_monthly", lake.warehouse("detail_monthly"))
        return market_report(spark, lake, spark.table("detail_monthly")).outcome

    run("stg_monthly", None, lambda: stage_monthly(spark, landed_dir, lake))
    run("stg_aggregated", None, lambda: stage_aggregated(spark, landed_dir, lake))
    for table in CURATED_OUTPUTS:
        run(table, "stg_monthly", lambda table=table: curate(spark, lake, (table,))[0])
    for table, source in (("detail_monthly", "stg_monthly"), *((t, t) for t in CURATED_OUTPUTS)):
        name = table if table == "detail_monthly" else f"{table}_table"
        run(name, source, lambda table=table, name=name: replace(load_warehouse(spark, lake, (table,))[0], output=name))
    run("market_report", "detail_monthly", report)
    copies = [results[f"{t}_table"] for t in CURATED_OUTPUTS]
    return [*(results[o] for o in REFRESH_OUTPUTS), *(o for o in copies if o.status == "failed")]


def raise_failures(outcomes: list[StageOutcome]) -> list[StageOutcome]:
    """Return ``outcomes``, or raise if any failed, naming each with its reason."""
    failed = [f"{o.output} ({o.reason})" for o in outcomes if o.status == "failed"]
    if failed:
        raise RuntimeError("failed outputs: " + "; ".join(failed))
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[StageOutcome]) -> DataFrame:
    """Stage outcomes as a table: output, status, row_count; the warehouse copies of curated tables are left out."""
    rows = [(o.output, "done" if o.status == "done" else "skipped", o.row_count if o.status == "done" else None)
            for o in outcomes if o.output in REFRESH_OUTPUTS]
    return spark.createDataFrame(rows, _OUTCOME_SCHEMA)
