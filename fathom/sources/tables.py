"""Scans of the crawl tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fathom import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under the folder `root` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one crawl table from `root` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def sites_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "url_bases")


def frontier(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scraped_urls")


def captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "http_responses")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indexed_pages")


def queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_queries")


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 1):
    """A streaming scan of table `name` under `root`, `files_per_batch` files per
    micro-batch. A table stored as a single file is watched through its folder."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
