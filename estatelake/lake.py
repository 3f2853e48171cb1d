"""Lake layout and shared storage locations.

A lake root holds the zones of the pipeline::

    <root>/staging/stg_monthly       staged monthly rows (Parquet)
    <root>/staging/stg_aggregated    staged whole-period rows
    <root>/curated/bi_trends         national monthly trends
    <root>/curated/bi_departments    per-department totals
    <root>/warehouse/<table>         locations of the named warehouse tables
    <root>/reports/<report>          stored market reports
    <root>/_state/<stage>            markers of finished stages

Jobs that need scratch storage take it from the folder the cluster names in
``spark.checkpoint.dir``; every job run gets its own sub-folder there, so
nothing is written to a machine-local temporary folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The setting is read from the session. Only a local-mode session without
    one (a test or a laptop run) gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that all "
                "executors share before running lake jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="estatelake-ckpt-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/estatelake/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Lake:
    """Paths of one lake."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake") -> "Lake":
        return cls(run_dir(spark, purpose))

    def zone(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    @property
    def stg_monthly(self) -> str:
        return self.zone("staging", "stg_monthly")

    @property
    def stg_aggregated(self) -> str:
        return self.zone("staging", "stg_aggregated")

    @property
    def stg_commune_monthly(self) -> str:
        return self.zone("staging", "stg_commune_monthly")

    @property
    def cur_trends(self) -> str:
        return self.zone("curated", "bi_trends")

    @property
    def cur_departments(self) -> str:
        return self.zone("curated", "bi_departments")

    def warehouse(self, table: str) -> str:
        return self.zone("warehouse", table)

    def report(self, name: str) -> str:
        return self.zone("reports", name)

    def state(self, stage: str) -> str:
        return self.zone("_state", stage)
