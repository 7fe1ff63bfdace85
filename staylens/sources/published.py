"""Publishing whole folders, once: the building block of idempotent batch and stream writes.

A folder is written under ``<parent>/_attempts/`` and moved to its final
name only after Spark committed every file.  If the final folder already
exists it was completed earlier (for instance by a stream batch that is
being replayed after a restart) and is kept as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.sources import storage


def publish_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> bool:
    """Run ``write(path)`` into a private attempt folder and move it to ``folder``.

    Returns False without writing when ``folder`` already exists.
    """
    if storage.exists(spark, folder):
        return False
    parent, _, name = folder.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    try:
        write(attempt)
    except Exception:
        storage.remove_folder(spark, attempt)
        raise
    if storage.exists(spark, folder):
        storage.remove_folder(spark, attempt)
        return False
    storage.rename(spark, attempt, folder)
    return True


def publish_parquet(df: DataFrame, folder: str) -> bool:
    """Publish a DataFrame as a Parquet folder, once."""
    return publish_once(df.sparkSession, folder, lambda path: df.write.parquet(path))


def publish_written(df: DataFrame, written: str, folder: str) -> bool:
    """Publish a folder that ``df`` was written to before, once; without that folder ``df`` is written now."""
    spark = df.sparkSession
    move = storage.exists(spark, written)
    return publish_once(spark, folder, lambda path: storage.rename(spark, written, path) if move else df.write.parquet(path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def published_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids published under ``root``, in increasing order."""
    return sorted(
        int(n.split("=", 1)[1]) for n in storage.list_names(spark, root) if n.startswith("batch=")
    )


def batch_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest batch published before ``batch_id``; as a rule the one before it, found without listing all others."""
    if batch_id == 0 or storage.exists(spark, batch_folder(root, batch_id - 1)):
        return batch_id - 1 if batch_id else None
    return max((i for i in published_batches(spark, root) if i < batch_id), default=None)


def read_latest_batch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The most recently published batch folder under ``root``; empty if none."""
    ids = published_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, ids[-1]))


def read_all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The union of every published batch folder under ``root``; empty if none."""
    ids = published_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])
