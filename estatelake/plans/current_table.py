"""A stored "current figures" table that deliveries are merged into.

Each merge writes a complete new snapshot folder ``v=<n>`` and only then a
commit marker for ``n``; readers take the newest committed snapshot. A stop
during a merge therefore leaves the previous snapshot in force, and redoing
the merge of version ``n`` overwrites the unfinished folder. Because the merge
(latest delivery per key, exact repeats collapsed) is idempotent, replaying a
delivery leaves the table unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.revisions import merge_revisions
from estatelake.sources.landed import try_read_parquet


@dataclass(frozen=True)
class CurrentTable:
    path: str

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def latest_version(self, spark: SparkSession) -> int | None:
        commits = try_read_parquet(spark, self._commits)
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The newest committed snapshot, or the given committed ``version``."""
        v = self.latest_version(spark) if version is None else version
        return None if v is None else spark.read.parquet(self._version_path(v))

    def merge(self, spark: SparkSession, batch: DataFrame) -> int:
        """Merge ``batch`` into the newest snapshot and commit the next version; returns it.

        Any number of batch jobs and streams may take turns on one table. A
        replayed batch only repeats rows that the table has, which leaves it
        unchanged. An empty batch writes nothing once a first version exists.
        """
        latest = self.latest_version(spark)
        if latest is not None and batch.isEmpty():
            return latest
        version = 0 if latest is None else latest + 1
        merged = merge_revisions(self.read(spark, latest), batch)
        merged.write.mode("overwrite").parquet(self._version_path(version))
        spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(self._commits)
        return version
