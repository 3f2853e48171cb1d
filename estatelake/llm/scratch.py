"""Cut the lineage of intermediate results in the checkpoint folder that executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.lake import run_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it from there."""
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh shared folder for files that a job writes itself."""
    shared_dir(spark)
    return run_dir(spark, purpose)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
