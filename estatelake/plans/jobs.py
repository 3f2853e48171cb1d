"""Named jobs: each takes a session and the folder of landed tables and returns a DataFrame.

Jobs that write (staging, curation, warehouse, exports, streams) write into a
fresh lake under the session's shared checkpoint folder and return what they
stored, read back. Report jobs compute straight from the landed tables, so the
level filter and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.lake import Lake
from estatelake.operators import (
    approx,
    audits,
    curation,
    deliveries,
    forecasts,
    hierarchy,
    price_index,
    reports,
    revisions,
    staging,
)
from estatelake.plans import current_table
from estatelake.plans import pipeline as P
from estatelake.plans.incremental import DeliveryIngest
from estatelake.sources import csv_files
from estatelake.sources import landed as L
from estatelake.sources import warehouse as W
from estatelake.streaming import streams


def _monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    return L.read_landed(spark, landed_dir, L.AREA_MONTH_STATS)


def _staged(spark: SparkSession, landed_dir: str, level: str = staging.DEPARTEMENT) -> DataFrame:
    return staging.stage_monthly_rows(_monthly(spark, landed_dir), level)


def _require(outcome: P.StageOutcome) -> None:
    if outcome.status != "done":
        raise RuntimeError(f"{outcome.output} {outcome.status}: {outcome.reason}")


# --- staging and curation -------------------------------------------------

def stage_monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stage department rows of the monthly statistics and return the stored staged table."""
    lake = Lake.fresh(spark, "stage-monthly")
    _require(P.stage_monthly(spark, landed_dir, lake))
    return spark.read.parquet(lake.stg_monthly)


def stage_aggregated(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stage department rows of the whole-period statistics and return the stored table."""
    lake = Lake.fresh(spark, "stage-aggregated")
    _require(P.stage_aggregated(spark, landed_dir, lake))
    return spark.read.parquet(lake.stg_aggregated)


def stage_commune_monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stage commune rows of the monthly statistics and return the stored table."""
    lake = Lake.fresh(spark, "stage-commune")
    _require(P.stage_commune_monthly(spark, landed_dir, lake))
    return spark.read.parquet(lake.stg_commune_monthly)


def _curated(spark: SparkSession, landed_dir: str, outputs: tuple[str, ...] = P.CURATED_OUTPUTS) -> Lake:
    lake = Lake.fresh(spark, "curate")
    _require(P.stage_monthly(spark, landed_dir, lake))
    for o in P.curate(spark, lake, outputs):
        _require(o)
    return lake


def curate_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """National monthly trends, written as a curated dataset and read back."""
    return spark.read.parquet(_curated(spark, landed_dir, ("bi_trends",)).cur_trends)


def curate_departments(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per-department totals ranked by volume, written as a curated dataset and read back."""
    return spark.read.parquet(_curated(spark, landed_dir, ("bi_departments",)).cur_departments)


def load_warehouse(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load the three warehouse tables and return their audit (name, rows, columns)."""
    lake = _curated(spark, landed_dir)
    return P.warehouse_audit_frame(spark, P.raise_failures(P.load_warehouse(spark, lake)))


def market_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The five market reports over the warehouse detail table, as one long table."""
    lake = Lake.fresh(spark, "report")
    _require(P.stage_monthly(spark, landed_dir, lake))
    for o in P.load_warehouse(spark, lake, tables=("detail_monthly",)):
        _require(o)
    _require(P.market_report(spark, lake).outcome)
    return P.read_market_report(spark, lake)


def refresh_all(spark: SparkSession, landed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Run every stage in order and return each output's status and row count.

    Given the ``lake`` of a run that stopped or failed, it goes on where that
    run ended. If an output fails, the others are tried, and then it raises.
    """
    lake = lake or Lake.fresh(spark, "refresh")
    return P.outcomes_frame(spark, P.raise_failures(P.refresh_all(spark, landed_dir, lake)))


def reattach_warehouse(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Register the stored warehouse tables by name from their locations and count them."""
    lake = _curated(spark, landed_dir)
    for o in P.load_warehouse(spark, lake):
        _require(o)
    return P.reattach_warehouse(spark, lake)


TREND_TYPES = {
    "date_mutation": "string",
    "nb_mutations": "bigint",
    "nb_ventes_appartement": "bigint",
    "nb_ventes_maison": "bigint",
    "valeur_fonciere_moyenne": "double",
}


def export_curated_csv(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Export the curated trends as CSV with a byte-order mark and return the export read back."""
    lake = _curated(spark, landed_dir, ("bi_trends",))
    path = lake.zone("exports", "bi_trends_csv")
    csv_files.csv_sink(spark.read.parquet(lake.cur_trends), path, bom=True, single_file=True,
                       order_by=("date_mutation",))
    return csv_files.read_export(spark, path, TREND_TYPES)


# --- reports over the staged rows -----------------------------------------

def period_covered(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Earliest and latest month of the staged department rows."""
    return reports.period_covered(_staged(spark, landed_dir))


def mean_price_by_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean apartment and house price per m² over rows where both prices are above 0."""
    return reports.mean_price_by_type(_staged(spark, landed_dir))


def price_year_over_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The twelve newest months: national mean price, the mean twelve rows earlier and the change."""
    return reports.price_year_over_year(_staged(spark, landed_dir))


def top_departments_by_volume(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten departments with the most house and apartment sales."""
    return reports.top_departments_by_volume(_staged(spark, landed_dir))


def top_departments_by_price(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten departments with the highest rounded mean price per m²."""
    return reports.top_departments_by_price(_staged(spark, landed_dir))


def department_year_over_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Year-over-year price change for every department and month."""
    return reports.department_year_over_year(_staged(spark, landed_dir))


def department_price_by_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per department, mean apartment and house price over rows where both are above 0."""
    return reports.department_price_by_type(_staged(spark, landed_dir))


def missing_months(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Calendar months of the staged period absent from each department's series."""
    return reports.missing_months(_staged(spark, landed_dir))


def department_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly sales and mean price per department over the staged department rows."""
    return curation.department_trends(_staged(spark, landed_dir))


def annual_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """National sales and mean price per calendar year of the staged department rows."""
    return curation.annual_trends(_staged(spark, landed_dir))


def commune_price_by_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per commune, mean apartment and house price over rows where both are above 0."""
    return reports.department_price_by_type(_staged(spark, landed_dir, staging.COMMUNE))


def commune_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly trend table built from the staged commune rows."""
    return curation.monthly_trends(_staged(spark, landed_dir, staging.COMMUNE))


def commune_year_over_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Year-over-year price change for every commune and month."""
    return reports.year_over_year(_staged(spark, landed_dir, staging.COMMUNE), by=(staging.CODE,))


def top_communes_by_volume(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten communes with the most house and apartment sales."""
    return reports.top_areas_by_volume(_monthly(spark, landed_dir), staging.COMMUNE)


# --- warehouse and table utilities ----------------------------------------

def table_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Row count and ordered columns of each landed table."""
    out = None
    for t in (L.AREA_MONTH_STATS, L.AREA_PERIOD_STATS, L.EXTRACT_FILES, L.EXTRACT_LINES):
        df = L.try_read_landed(spark, landed_dir, t)
        if df is None:
            continue
        one = W.table_audit(df, t)
        out = one if out is None else out.unionByName(one)
    return out


def sql_query(spark: SparkSession, landed_dir: str, sql: str | None = None) -> DataFrame:
    """Run SQL over the warehouse tables (loaded from the landed data first).

    Without ``sql`` it runs an example: sales and mean price per month.
    """
    lake = _curated(spark, landed_dir)
    for o in P.load_warehouse(spark, lake):
        _require(o)
    text = sql or (
        "SELECT date_mutation, SUM(nb_ventes_maison + nb_ventes_appartement) AS nb_mutations, "
        "AVG(valeur_fonciere_moyenne) AS prix_moyen FROM detail_monthly GROUP BY date_mutation"
    )
    return W.sql_query(spark, text)


def null_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """For each column of the landed monthly table, total rows and NULL rows."""
    return audits.null_profile(_monthly(spark, landed_dir))


# --- audits of the landed tables --------------------------------------------

def duplicate_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows of the landed monthly table identical in every column, with their copies."""
    return audits.duplicate_rows(_monthly(spark, landed_dir))


def revision_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Area-months delivered more than once: first against latest delivered sales."""
    return audits.revision_changes(_monthly(spark, landed_dir))


def delivery_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per delivery: rows, distinct area-months and the months it covers."""
    return audits.delivery_summary(_monthly(spark, landed_dir))


def area_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per area: rows, distinct months and the span of months reported."""
    return audits.area_coverage(_monthly(spark, landed_dir))


def label_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Areas whose trimmed label changed, with their first and last label."""
    return audits.label_changes(_monthly(spark, landed_dir))


def level_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per level (as spelled) and month: distinct areas, sales and mean price."""
    return audits.level_trends(_monthly(spark, landed_dir))


def late_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Area-months first delivered after the delivery that should have carried them."""
    return audits.late_rows(_monthly(spark, landed_dir))


def delivery_lag_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per delivery: area-months first carried, how many of them late, and the largest lateness."""
    return audits.delivery_lag_profile(_monthly(spark, landed_dir))


def level_spellings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows per spelling of the geographic level, with its normal form, to see what staging drops."""
    return audits.level_spellings(_monthly(spark, landed_dir))


def stale_areas(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Areas whose latest reported month is a year or more behind their level's latest month."""
    return audits.stale_areas(_monthly(spark, landed_dir))


# --- hierarchy checks -------------------------------------------------------

def parent_area_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per parent area and month: rows, distinct children and summed sales."""
    return hierarchy.parent_area_totals(_monthly(spark, landed_dir))


def rollup_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Department monthly sales against the sum over its communes."""
    return hierarchy.department_rollup_gap(_monthly(spark, landed_dir))


def region_rollup_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Region monthly sales against the sum over its departments."""
    return hierarchy.region_rollup_gap(_monthly(spark, landed_dir))


def epci_rollup_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """EPCI monthly sales against the sum over the communes that belonged to it that year."""
    return hierarchy.epci_rollup_gap(_monthly(spark, landed_dir), L.read_landed(spark, landed_dir, L.EPCI_COMMUNES))


def period_monthly_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Whole-period sales against the sum of monthly sales, per area."""
    period = L.read_landed(spark, landed_dir, L.AREA_PERIOD_STATS)
    return hierarchy.period_monthly_gap(_monthly(spark, landed_dir), period)


def area_ancestry(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each area's department, the top of its parent chain and the chain's length."""
    return hierarchy.area_ancestry(_monthly(spark, landed_dir))


# --- revisions and approximate profiles -----------------------------------

def upsert_monthly_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge all deliveries into a stored current table and return it."""
    table = current_table.CurrentTable(Lake.fresh(spark, "current").zone("current", "area_month_current"))
    version = table.merge(spark, _monthly(spark, landed_dir))
    return table.read(spark, version)


def current_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """National monthly trends over the current (latest-delivery) figures only."""
    return revisions.current_trends(_monthly(spark, landed_dir))


def trends_as_delivered(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly sales and mean price per level as they stood after each delivery."""
    return revisions.trends_as_delivered(_monthly(spark, landed_dir))


def constant_mix_price_index(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly house and apartment price index over the current rows of sections."""
    sections = _monthly(spark, landed_dir).where(F.col("echelle_geo") == "section")
    return price_index.constant_mix_index(revisions.latest_rows(sections))


def commune_price_forecast(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly commune prices of the coming year, and of the past year beside the real ones."""
    communes = _monthly(spark, landed_dir).where(F.col("echelle_geo") == "commune")
    return forecasts.commune_price_forecast(_write_read(spark, forecasts.monthly_prices(revisions.latest_rows(communes)), "prices"))


def approx_distinct_areas_by_month(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Estimated distinct areas per level and month (HyperLogLog++)."""
    return approx.approx_distinct_areas_by_month(_monthly(spark, landed_dir))


def approx_price_deciles_by_level(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate price deciles per level, with the exact number of values."""
    return approx.approx_price_deciles_by_level(_monthly(spark, landed_dir))


def approx_median_price_by_department(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate median commune apartment price per parent department."""
    return approx.approx_median_price_by_department(_monthly(spark, landed_dir))


def price_outliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows whose mean price is five times above or below their area's median price."""
    return approx.price_outliers(_monthly(spark, landed_dir))


# --- delivered CSV files --------------------------------------------------

def _deliveries(spark: SparkSession, landed_dir: str) -> tuple[DataFrame, DataFrame]:
    return (L.read_landed(spark, landed_dir, L.EXTRACT_FILES), L.read_landed(spark, landed_dir, L.EXTRACT_LINES))


def csv_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every delivered file read into cells (file, line, header position, name, value)."""
    _, lines = _deliveries(spark, landed_dir)
    return deliveries.csv_cells(lines)


def clean_headers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every delivered header name, cleaned, with a flag for names that clash in their file."""
    _, lines = _deliveries(spark, landed_dir)
    return deliveries.clean_headers(lines)


def normalize_identifiers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each distinct cleaned header name with its warehouse-safe identifier."""
    _, lines = _deliveries(spark, landed_dir)
    return deliveries.normalize_header_identifiers(lines)


def infer_column_types(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Narrowest type of each cleaned column over the cells of monthly files."""
    files, lines = _deliveries(spark, landed_dir)
    monthly = deliveries.lines_of(files.where(F.col("kind") == deliveries.MONTHLY), lines)
    return deliveries.infer_column_types(deliveries.csv_cells(monthly), deliveries.clean_headers(monthly))


def _write_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = Lake.fresh(spark, purpose).root
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _ingested(spark: SparkSession, landed_dir: str, kind: str, lake: Lake | None) -> DataFrame:
    files, lines = _deliveries(spark, landed_dir)
    out = DeliveryIngest((lake or Lake.fresh(spark, f"ingest-{kind}")).root)
    out.write_parsed(deliveries.lines_of(deliveries.first_deliveries(files, kind), lines), kind)
    return spark.read.parquet(out.staged_path)


def ingest_csv_deliveries(spark: SparkSession, landed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Stage department rows of every first delivery of a monthly file; returns the stored rows.

    Rejected lines are stored with their reason in ``quarantine`` beside the ``staged`` rows of the lake.
    """
    return _ingested(spark, landed_dir, deliveries.MONTHLY, lake)


def ingest_csv_aggregated(spark: SparkSession, landed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Like ``ingest_csv_deliveries``, for whole-period files."""
    return _ingested(spark, landed_dir, deliveries.AGGREGATED, lake)


def rebuild_current_from_csv(spark: SparkSession, landed_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the monthly files as a folder of CSV files and build the current table of all levels from it.

    Returns the stored table; rejected lines and rows are stored beside it with their reason.
    """
    files, lines = _deliveries(spark, landed_dir)
    lake = lake or Lake.fresh(spark, "rebuild")
    first = deliveries.first_deliveries(files, deliveries.MONTHLY)
    folder, current, rejected = (lake.zone("rebuild", name) for name in ("csv", "area_month_current", "quarantine"))
    csv_files.write_csv_folder(deliveries.lines_of(first, lines), folder)
    landed = csv_files.read_csv_folder(spark, folder, lake.zone("rebuild", "lines"))
    heads = _write_read(spark, deliveries.headers(landed), "headers")
    rows = _write_read(spark, deliveries.area_months(deliveries.parsed_lines(landed, heads)), "area-months")
    rows.where("reason is not null").select("file_id", "line_no", "line", "reason").write.mode("overwrite").parquet(rejected)
    deliveries.current_area_months(rows, first).write.mode("overwrite").parquet(current)
    return spark.read.parquet(current)


def quarantine_bad_lines(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write and return the rejected delivered lines with their reason."""
    files, lines = _deliveries(spark, landed_dir)
    return _write_read(spark, deliveries.quarantine(files, lines), "quarantine")


def validate_deliveries(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write and return the per-file validation report against the manifest."""
    files, lines = _deliveries(spark, landed_dir)
    return _write_read(spark, deliveries.validate(files, lines), "validation")


# --- incremental and streaming ingest ---------------------------------------

INGEST_BATCH_FILES = 3
#: Share of the waiting files that a batch takes where that is more.
INGEST_BACKLOG_SHARE = 0.5


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def resume_deliveries(spark: SparkSession, landed_dir: str, batch_files: int = INGEST_BATCH_FILES,
                      lake: Lake | None = None) -> DataFrame:
    """Ingest monthly deliveries in arrival order, batch by batch, and return the staged rows.

    A batch takes half of the files that wait, or ``batch_files`` if that is more.
    Progress is committed per batch, so a call with the ``lake`` of a run that
    stopped resumes with the first uncommitted batch.
    """
    files, lines = _deliveries(spark, landed_dir)
    ingest = DeliveryIngest((lake or Lake.fresh(spark, "resume-ingest")).root)
    ingest.run(spark, files, lines, max_files=batch_files, backlog_share=INGEST_BACKLOG_SHARE)
    staged = ingest.staged(spark)
    return staged if staged is not None else _empty_like(spark, deliveries.ingest(files, lines))


def _landing(spark: SparkSession, landed_dir: str, table: str, schema) -> DataFrame:
    """A stream over one landed table, stored as a single file or as a folder of part files.

    A path given as a pattern may match either; a plain path must be a folder.
    """
    return streams.read_stream(spark, L.landed_path(landed_dir, table)[:-1] + "[t]", schema)


def stream_stage_monthly(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stage the monthly rows as a stream into an appended table; returns the table."""
    lake = Lake.fresh(spark, "stream-stage")
    schema = _monthly(spark, landed_dir).schema
    rows = _landing(spark, landed_dir, L.AREA_MONTH_STATS, schema)
    streams.run_available(streams.stage_monthly_stream(rows, lake.stg_monthly, lake.zone("_checkpoints", "stage")))
    return spark.read.schema(staging.stage_monthly_rows(_monthly(spark, landed_dir)).schema).parquet(lake.stg_monthly)


def stream_monthly_trends(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Keep the national trend table from a stream of monthly rows; returns the stored table."""
    lake = Lake.fresh(spark, "stream-trends")
    schema = _monthly(spark, landed_dir).schema
    rows = _landing(spark, landed_dir, L.AREA_MONTH_STATS, schema)
    streams.run_available(streams.monthly_trends_stream(rows, lake.cur_trends, lake.zone("_checkpoints", "trends")))
    stored = L.try_read_parquet(spark, lake.cur_trends)
    return stored if stored is not None else _empty_like(spark, curation.monthly_trends(_staged(spark, landed_dir)))


def stream_upsert_revisions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Merge a stream of monthly rows into the stored current table; returns the table."""
    lake = Lake.fresh(spark, "stream-current")
    schema = _monthly(spark, landed_dir).schema
    rows = _landing(spark, landed_dir, L.AREA_MONTH_STATS, schema)
    table = current_table.CurrentTable(lake.zone("current", "area_month_current"))
    streams.run_available(streams.upsert_revisions_stream(rows, table, lake.zone("_checkpoints", "current")))
    stored = table.read(spark)
    return stored if stored is not None else _empty_like(spark, _monthly(spark, landed_dir))


def stream_csv_deliveries(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Ingest delivered monthly files as a stream of manifest rows; returns the staged rows."""
    files, lines = _deliveries(spark, landed_dir)
    lake = Lake.fresh(spark, "stream-ingest")
    ingest = DeliveryIngest(lake.zone("ingest", "monthly"))
    manifest = _landing(spark, landed_dir, L.EXTRACT_FILES, files.schema)
    streams.run_available(streams.csv_deliveries_stream(
        manifest, lambda session: L.read_landed(session, landed_dir, L.EXTRACT_LINES), ingest, lake.zone("_checkpoints", "ingest")))
    staged = ingest.staged(spark)
    return staged if staged is not None else _empty_like(spark, deliveries.ingest(files, lines))
