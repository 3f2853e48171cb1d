"""Incremental, restartable ingest of delivered monthly CSV files.

Files are taken in arrival order (``delivered_at``, ties by ``file_id``) in
batches. Each batch writes its staged rows and quarantined lines into folders
of its own (``staged/batch=<writer>-<k>``, ``quarantine/batch=<writer>-<k>``),
and only then appends the batch's files to the ``_done`` table. Readers see
committed batches only, so:

* a stop before the commit leaves no visible trace, and redoing batch ``k``
  overwrites its unfinished folders;
* a committed batch is never written again, and writers that take turns on one
  ingest never touch each other's batches;
* a file name already ingested by a committed batch is skipped as a
  re-delivery, whichever batch its copy falls in;
* a batch can take a share of the backlog, so the number of batches hardly
  grows with the number of files that wait;
* the final staged rows equal a single full ingest.

The same batch step serves the Structured Streaming version, where the
stream's batch id plays the role of ``k`` and its checkpoint names the writer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import deliveries
from estatelake.operators.staging import DEPARTEMENT
from estatelake.sources.landed import try_read_parquet

#: Names the batches of incremental runs.
RUNS = "run"


@dataclass(frozen=True)
class DeliveryIngest:
    root: str

    @property
    def staged_path(self) -> str:
        return f"{self.root}/staged"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def parsed_path(self) -> str:
        return f"{self.root}/parsed"

    @property
    def done_path(self) -> str:
        return f"{self.root}/_done"

    def done(self, spark: SparkSession) -> DataFrame | None:
        return try_read_parquet(spark, self.done_path)

    def next_batch_id(self, spark: SparkSession) -> int:
        """The number of the first batch that no incremental run has committed."""
        done = self.done(spark)
        last = None if done is None else done.where(F.col("writer") == RUNS).agg(F.max("number")).first()[0]
        return 0 if last is None else last + 1

    def ingest_batch(self, spark: SparkSession, batch_files: DataFrame, lines: DataFrame, batch_id: int, writer: str = RUNS) -> None:
        """Stage and quarantine one batch of manifest rows, then commit it as ``batch_id`` of ``writer``.

        Redoing a batch that was stopped overwrites its folders; redoing a
        committed one changes nothing.
        """
        if batch_files.isEmpty():
            return  # an empty micro-batch carries no file
        batch = f"{writer}-{batch_id}"
        done = self.done(spark)
        if done is not None and not done.where(F.col("batch") == batch).isEmpty():
            return
        files = batch_files.select("file_id", "file_name", "kind", "delivered_at", "declared_lines")
        if done is not None:
            files = files.join(done.select("file_name").distinct(), "file_name", "left_anti")
        first = deliveries.first_deliveries(files).persist()
        try:
            monthly = first.where(F.col("kind") == deliveries.MONTHLY)
            self.write_parsed(deliveries.lines_of(monthly, lines, listed=True), deliveries.MONTHLY, f"/batch={batch}")
            batch_files.select(
                F.lit(batch).alias("batch"), F.lit(writer).alias("writer"), F.lit(batch_id).cast("bigint").alias("number"),
                "file_id", "file_name",
            ).write.mode("append").parquet(self.done_path)
        finally:
            first.unpersist()

    def write_parsed(self, lines: DataFrame, kind: str, folder: str = "") -> None:
        """Parse ``lines`` once and overwrite ``folder`` of the staged rows and of the quarantined lines with them.

        Between the two only lines of the staged level and rejected ones are kept.
        """
        fields, renames = deliveries.columns_of(kind)
        typed = deliveries.typed_lines(deliveries.parsed_lines(lines), fields)
        kept = typed.where(F.col("reason").isNotNull() | (F.col("echelle_geo") == DEPARTEMENT))
        kept.write.mode("overwrite").parquet(self.parsed_path + folder)
        parsed = lines.sparkSession.read.schema(kept.schema).parquet(self.parsed_path + folder)
        parsed.where("reason is not null").select("file_id", "line_no", "line", "reason") \
            .write.mode("overwrite").parquet(self.quarantine_path + folder)
        deliveries.stage_typed(parsed, renames).write.mode("overwrite").parquet(self.staged_path + folder)

    def run_next(self, spark: SparkSession, files: DataFrame, lines: DataFrame, max_files: int,
                 backlog_share: float = 0) -> bool:
        """Ingest the next pending files in arrival order; False when none is left.

        A batch takes ``max_files`` files, or ``backlog_share`` of all pending
        ones where that is more. Its boundary is the last of these files, found
        with a distributed top-k and used as a scalar subquery, so no file list
        passes through the driver.
        """
        done = self.done(spark)
        pending = files if done is None else files.join(done.select("file_id"), "file_id", "left_anti")
        waiting = pending.count()
        if waiting == 0:
            return False
        size = max(max_files, math.ceil(backlog_share * waiting))
        order = F.struct(F.col("delivered_at"), F.col("file_id"))
        bound = pending.select(order.alias("o")).orderBy("o").limit(size).agg(F.max("o"))
        batch = pending.where(order <= bound.scalar())
        self.ingest_batch(spark, batch, lines, self.next_batch_id(spark))
        return True

    def run(self, spark: SparkSession, files: DataFrame, lines: DataFrame, max_files: int = 100,
            max_batches: int | None = None, backlog_share: float = 0) -> int:
        """Ingest batches until every file is done (or ``max_batches`` ran); returns batches run.

        See ``run_next`` for the size of a batch.
        """
        n = 0
        while (max_batches is None or n < max_batches) and self.run_next(spark, files, lines, max_files, backlog_share):
            n += 1
        return n

    def _committed(self, spark: SparkSession, path: str) -> DataFrame | None:
        done = self.done(spark)
        data = try_read_parquet(spark, path)
        if done is None or data is None:
            return None
        batches = done.select("batch").distinct()
        return data.join(batches, "batch", "left_semi").drop("batch")

    def staged(self, spark: SparkSession) -> DataFrame | None:
        """Staged rows of all committed batches."""
        return self._committed(spark, self.staged_path)

    def quarantined(self, spark: SparkSession) -> DataFrame | None:
        """Quarantined lines of all committed batches."""
        return self._committed(spark, self.quarantine_path)
