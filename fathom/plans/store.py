"""Versioned snapshots with a completion marker.

A snapshot is a folder of tables. The marker `_published` is written last, by a
Spark job like any table, so it works on any file system the cluster uses.
Readers treat a folder without the marker as absent, which makes a crashed or
retried job harmless: its half-written folder is simply never read.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_published"


def mark_published(spark: SparkSession, path: str, **info) -> None:
    """Write the completion marker of the snapshot at `path` (the last write of a job)."""
    row = {"published": True, **{k: str(v) for k, v in info.items()}}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(os.path.join(path, MARKER))


def is_published(spark: SparkSession, path: str) -> bool:
    """True when the snapshot at `path` carries its completion marker."""
    try:
        return spark.read.json(os.path.join(path, MARKER)).where(F.col("published")).limit(1).count() == 1
    except AnalysisException:
        return False


def write_tables(spark: SparkSession, path: str, tables: dict[str, DataFrame], **info) -> str:
    """Write every table of a snapshot, then its marker. Returns `path`."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, name))
    mark_published(spark, path, **info)
    return path


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of a published snapshot."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"snapshot at {path} is not published")
    return spark.read.parquet(os.path.join(path, name))
