"""Streams and the incremental ingest survive stops, restarts and out-of-order arrival.

Each test lands the input as several files, runs the stream over the first
files, stops, lands the rest and restarts from the same checkpoint; the final
stored result must equal the batch computation over all rows.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from estatelake.lake import Lake
from estatelake.operators import curation, revisions, staging
from estatelake.plans.current_table import CurrentTable
from estatelake.sources import landed as L
from estatelake.streaming import streams
from tests.conftest import rows_of, same_rows


def _land_parts(df, folder: str, parts: list) -> None:
    """Write each filter of ``parts`` as its own file in the landing folder (one arrival each)."""
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _deliveries_newest_first(monthly):
    instants = sorted((r[0] for r in monthly.select("date_extraction").distinct().collect()), reverse=True)
    groups = [instants[i::4] for i in range(4)]
    return [F.col("date_extraction").isin(g) for g in groups]


@pytest.fixture
def monthly(spark, sf0001):
    return spark.read.parquet(L.landed_path(sf0001, L.AREA_MONTH_STATS))


def _run_in_two_stops(spark, monthly, landing, start):
    parts = _deliveries_newest_first(monthly)
    _land_parts(monthly, landing, parts[:2])
    rows = streams.read_stream(spark, landing + "/*", monthly.schema, max_files_per_trigger=1)
    streams.run_available(start(rows))
    for i, cond in enumerate(parts[2:], start=2):
        monthly.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{i}")
    rows = streams.read_stream(spark, landing + "/*", monthly.schema, max_files_per_trigger=1)
    streams.run_available(start(rows))


def test_stream_staging_restarts_without_loss_or_repeats(spark, monthly):
    lake = Lake.fresh(spark, "test-stream-stage")
    _run_in_two_stops(spark, monthly, lake.zone("landing", "monthly"),
                      lambda rows: streams.stage_monthly_stream(rows, lake.stg_monthly, lake.zone("_ckpt", "stage")))
    expected = staging.stage_monthly_rows(monthly)
    got = spark.read.schema(expected.schema).parquet(lake.stg_monthly)
    assert same_rows(rows_of(got), rows_of(expected))


def test_stream_trends_count_late_rows_once(spark, monthly):
    lake = Lake.fresh(spark, "test-stream-trends")
    _run_in_two_stops(spark, monthly, lake.zone("landing", "monthly"),
                      lambda rows: streams.monthly_trends_stream(rows, lake.cur_trends, lake.zone("_ckpt", "trends")))
    expected = curation.monthly_trends(staging.stage_monthly_rows(monthly))
    assert same_rows(rows_of(spark.read.parquet(lake.cur_trends)), rows_of(expected))


def test_stream_upsert_keeps_latest_whatever_the_arrival_order(spark, monthly):
    lake = Lake.fresh(spark, "test-stream-current")
    table = CurrentTable(lake.zone("current", "t"))
    _run_in_two_stops(spark, monthly, lake.zone("landing", "monthly"),
                      lambda rows: streams.upsert_revisions_stream(rows, table, lake.zone("_ckpt", "current")))
    assert same_rows(rows_of(table.read(spark)), rows_of(revisions.latest_rows(monthly)))


def test_merge_is_idempotent(spark, monthly):
    table = CurrentTable(Lake.fresh(spark, "test-merge").zone("current", "t"))
    table.merge(spark, monthly)
    once = rows_of(table.read(spark))
    table.merge(spark, monthly)
    assert rows_of(table.read(spark)) == once


@pytest.fixture
def delivered(spark, sf001):
    files = spark.read.parquet(L.landed_path(sf001, L.EXTRACT_FILES))
    lines = spark.read.parquet(L.landed_path(sf001, L.EXTRACT_LINES))
    return files, lines
