"""Starting a streaming query whose batches are handled by a function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_query(
    df: DataFrame, out_dir: str, name: str, mode: str, sink: Callable[[DataFrame, int], None], trigger: dict | None
) -> StreamingQuery:
    """Start the query with its progress under ``out_dir``; by default it handles what is there and stops."""
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .queryName(f"{name}_{abs(hash(out_dir)) % 10**8}")
        .foreachBatch(sink)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
