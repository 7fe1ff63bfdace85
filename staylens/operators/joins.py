"""Materialized intermediates, and joins against a side whose size is checked before it is broadcast.

``materialize`` writes a DataFrame once as Parquet into the shared folder
named by ``spark.checkpoint.dir`` and reads it back: the result is computed
by one job, its lineage is cut, and later reads are columnar and carry real
size statistics.  (An eager ``checkpoint()`` of an uncached DataFrame would
compute it twice: once to count it and once to write it.)

A broadcast join avoids shuffling the large side, but only a side that is
known to be small may be sent to every executor.  ``join_small`` first
materializes the small side, counts it, and broadcasts it only when it holds
at most ``max_rows`` rows and its estimated size stays under
``BROADCAST_MAX_BYTES``; beyond that, or when the session turned broadcasts
off, the join is left to Spark's shuffle join, with adaptive execution
splitting skewed partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.storage import remove_folder, shared_root

# Default bounds for broadcasting a lookup table: rows, and estimated bytes.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into the shared folder and read it back, cutting its lineage."""
    return Intermediates(df.sparkSession).put(df)


class Intermediates:
    """Tables that a job writes on its way and can drop as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, str] = {}

    def put(self, df: DataFrame) -> DataFrame:
        """Compute a DataFrame once into the shared folder and read it back, cutting its lineage."""
        path = f"{shared_root(self._spark)}/staylens/_materialized/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``put`` returned; other tables are left alone."""
        if path := self._paths.pop(id(stored), None):
            remove_folder(self._spark, path)


def _may_broadcast(small: DataFrame, max_rows: int) -> bool:
    """True when the side has at most ``max_rows`` rows and a bounded estimated size.

    A session that turned broadcasts off (autoBroadcastJoinThreshold = -1)
    never broadcasts.
    """
    conf = small.sparkSession._jsparkSession.sessionState().conf()
    if conf.autoBroadcastJoinThreshold() < 0:
        return False
    rows = small.count()
    row_bytes = int(small._jdf.schema().defaultSize()) + 16
    return rows <= max_rows and rows * row_bytes <= BROADCAST_MAX_BYTES


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    materialize_small: bool = True,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if its row count is bounded.

    ``materialize_small`` writes the small side once before counting it, which
    pays off when it is computed from a large input; a side derived from a
    small table (the landing log, a calendar) is cheaper to recompute.
    """
    if materialize_small:
        small = materialize(small)
    if _may_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
