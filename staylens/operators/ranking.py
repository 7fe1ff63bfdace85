"""Ranking a whole table without gathering it in one task.

A window without PARTITION BY moves every row to a single task.  Instead the
table is range-partitioned and sorted by Spark, each partition's row count
and first row id are aggregated into a table with one row per partition, and
each row's rank is its partition's offset plus its position within the
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import materialize


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank following ``order``, which must be a total order."""
    cols = df.columns
    # Written once, so the partition ids and row ids stay fixed for both reads below.
    sorted_rows = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # One row per partition: bounded by the partition count, not the data.
    parts = sorted_rows.groupBy("_part").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows")
    )
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_part", "_first_id", F.coalesce(before, F.lit(0)).alias("_offset"))
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("int")
    return ranked.select(*cols, rank.alias(rank_col))
