"""Structured Streaming versions of staging, national trends, revision merging and CSV ingest.

Every stream reads new Parquet files of a landing folder, keeps its progress
in a checkpoint folder, and writes in a way that survives a stop at any
point:

* staging appends through the file sink, which commits each micro-batch
  exactly once;
* trends keep their per-month aggregate in the checkpointed state store and
  rewrite the small trend table on each trigger, with no watermark, so late
  rows for old months still count;
* revisions and CSV ingest use ``foreachBatch`` with writes keyed by the
  batch id, so a replayed batch overwrites its own output instead of adding
  to it.

``run_available`` processes everything present and stops (trigger
``availableNow``); the same queries run continuously with any other trigger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from estatelake.operators import curation, staging
from estatelake.plans.current_table import CurrentTable
from estatelake.plans.incremental import DeliveryIngest


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving at ``path``, which may be a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_monthly_stream(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stage arriving monthly rows and append them to the staged table at ``out_path``."""
    staged = staging.stage_monthly_rows(rows)
    writer = staged.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def monthly_trends_stream(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the national trend table from arriving monthly rows.

    The running sums and means per month live in the state store (one row
    per month). Each trigger rewrites the stored table from that state in
    month order, so restarts never count a row twice.
    """
    staged = staging.derive_total_sales(staging.stage_monthly_rows(rows))
    agg = staged.where(F.col(curation.MONTH).isNotNull()).groupBy(curation.MONTH).agg(
        F.sum("nb_mutations").cast("bigint").alias("nb_mutations"),
        F.sum("nb_ventes_appartement").cast("bigint").alias("nb_ventes_appartement"),
        F.sum("nb_ventes_maison").cast("bigint").alias("nb_ventes_maison"),
        F.avg("valeur_fonciere_moyenne").alias("valeur_fonciere_moyenne"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.orderBy(curation.MONTH).coalesce(1).write.mode("overwrite").parquet(out_path)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_revisions_stream(rows: DataFrame, table: CurrentTable, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Merge arriving rows into the stored current table.

    The merge keeps, per key, the rows of the latest delivery, so an older row
    arriving after a newer one never overwrites it, and a replayed batch
    changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.sparkSession, batch)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def csv_deliveries_stream(manifest: DataFrame, read_lines: Callable[[SparkSession], DataFrame], ingest: DeliveryIngest,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest delivered monthly files as their manifest rows arrive.

    Each micro-batch of manifest rows is handled by the incremental ingest's
    batch step with the stream's batch id: staged rows and quarantined lines
    are written per batch, and seen file names are remembered in the ingest's
    commit table across restarts. ``read_lines`` is called for every batch, so
    lines that land after the stream has started are found.
    """
    writer_name = "stream-" + hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(batch.sparkSession, batch, read_lines(batch.sparkSession), batch_id, writer_name)

    writer = manifest.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
