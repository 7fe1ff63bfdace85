"""Readers for the input tables.

Each table is one Parquet dataset under a root folder, named after the table
(``<root>/listing_lines.parquet``).  Readers stay lazy so that Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; fails if it is missing."""
    return spark.read.parquet(table_path(root, name))


def listing_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical line of a listing file: source_file, line_no, line."""
    return read_table(spark, root, "listing_lines").select("source_file", "line_no", "line")


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` over all cores when it has fewer partitions than cores.

    A large input already has far more splits than cores and is returned
    unchanged, so no shuffle is added at scale.  Hashing on a key keeps the
    placement deterministic if a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.xxhash64(*key))


def listing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing log of listing files: source_file, snapshot_date, landed_at."""
    return read_table(spark, root, "listing_files").select("source_file", "snapshot_date", "landed_at")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of stored report folders of earlier runs."""
    return read_table(spark, root, "report_lines").select(
        "run_id", "report_dir", "file_name", "line_no", "line"
    )


def report_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's report catalog: report_dir, title, unit_label, value_kind, position."""
    return read_table(spark, root, "report_catalog").select(
        "report_dir", "title", "unit_label", "value_kind", "position"
    )
