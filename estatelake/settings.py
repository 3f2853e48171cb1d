"""Session settings sized to the input, for running the jobs on a large cluster.

The jobs do not change session settings themselves; a deployment applies
these once when it creates the session. The rule: start with enough shuffle
partitions that a full-row shuffle of the input gives partitions of about
``target_partition_bytes``, and let adaptive execution coalesce the many
small partitions that the aggregating jobs produce, split skewed join
partitions, and turn joins into broadcasts when a side's actual size is small.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * MB,
                   max_partitions: int = 200_000, broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    """Settings for jobs over ``input_bytes`` of landed data."""
    n = min(max(math.ceil(input_bytes / target_partition_bytes), 200), max_partitions)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Broadcasts happen only below these sizes: planned from size
        # estimates, and at run time from the measured size of a finished stage.
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each runtime SQL setting on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
