"""Reports per snapshot date that close for good once a date's lateness window has passed.

A file is on time when it lands at most ``LATENESS_HOURS`` after midnight (UTC) starting
its snapshot date.  While a date is open, each batch adds its on-time files to the
date's sums and publishes the result.  As soon as a file has landed beyond a date's
limit, nothing can be on time for it any more: its result is written once, to ``closed``,
and its sums are left out of the state.  Late files never change a result; the
ledger names them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import report_parts as R
from staylens.operators.joins import Intermediates
from staylens.sources import published as P
from staylens.sources.storage import remove_folder
from staylens.streaming import ledger as L
from staylens.streaming.queries import start_query

_REPORTS_DDL = "snapshot_date date, report string, key string, value double"
_LINES_DDL = "snapshot_date date, accepted_lines bigint"


def _closing_sink(
    spark: SparkSession,
    out_dir: str,
    state_ddl: str,
    add: Callable[[DataFrame, DataFrame | None], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    lateness_hours: int,
):
    """A batch function that adds on-time rows to the open dates and closes those whose time is over.

    Rows carry landed_at, snapshot_date and status.  ``add`` adds them to the state, if there is one, and
    keeps the newest landed_at of what it adds up, so a batch is read once.  The state of the batch before is all that
    a replayed batch needs; older ones that this run wrote are removed.
    """
    written: list[str] = []

    def folder(table: str, batch_id: int) -> str:
        return P.batch_folder(f"{out_dir}/{table}", batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = P.batch_before(spark, f"{out_dir}/state", batch_id)
        on_time = (F.col("status") == "on_time") & F.col("snapshot_date").isNotNull()
        # All other rows only tell when they landed: they count for no date.
        counted = [F.when(on_time, F.col(c)).alias(c) for c in batch.columns if c not in ("landed_at", "status")]
        state = None if earlier is None else spark.read.schema(state_ddl).parquet(folder("state", earlier))
        store = Intermediates(spark)
        stored = store.put(add(batch.select("landed_at", *counted), state))
        limit = F.unix_micros(L.lateness_deadline("snapshot_date", lateness_hours))
        newest, first_limit = stored.agg(F.max(F.unix_micros("landed_at")), F.min(limit)).first()
        still_open = merged = stored.where(F.col("snapshot_date").isNotNull()).drop("landed_at")
        if newest is not None and first_limit is not None and first_limit < newest:
            P.publish_parquet(finish(merged.where(limit < F.lit(newest))), folder("closed", batch_id))
            still_open = merged.where(limit >= F.lit(newest))
        P.publish_parquet(finish(still_open), folder("published", batch_id))
        if P.publish_parquet(still_open, folder("state", batch_id)):
            written.append(folder("state", batch_id))
        store.drop(stored)
        while len(written) > 2:
            remove_folder(spark, written.pop(0))

    return sink


def _read(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Closed dates, and the latest result of the open ones."""
    closed = P.read_all_batches(spark, f"{out_dir}/closed", schema)
    still_open = P.read_latest_batch(spark, f"{out_dir}/published", schema)
    # A date that closes while this is read is in both.
    return closed.unionByName(still_open.join(closed.select("snapshot_date").distinct(), "snapshot_date", "left_anti"))


def start_reports_by_snapshot(
    spark: SparkSession, ingest_dir: str, out_dir: str, lateness_hours: int = L.LATENESS_HOURS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the five dashboard reports of every snapshot date up to date from the listings that count."""
    sink = _closing_sink(spark, out_dir, R.PARTS_DDL, R.report_parts, R.reports_from_parts, lateness_hours)
    # A batch is read with all columns of its stream, so the stream has only those that the reports need.
    listings = L.counted_listings(spark, ingest_dir).select(
        "landed_at", "snapshot_date", "status", "neighborhood", "room_type", "host_name", "price")
    return start_query(listings, out_dir, "reports_by_snapshot", "append", sink, trigger)


def read_reports_by_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """(snapshot_date, report, key, value) of all dates, closed and open."""
    return _read(spark, out_dir, _REPORTS_DDL)


def start_accepted_lines_by_snapshot(
    spark: SparkSession, ingest_dir: str, out_dir: str, lateness_hours: int = L.LATENESS_HOURS, trigger: dict | None = None
) -> StreamingQuery:
    """Count the accepted lines of on-time files per snapshot date, from the ledger alone."""

    def total(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        rows = rows.select("snapshot_date", "accepted_lines", "landed_at")
        rows = rows if earlier is None else rows.unionByName(earlier, allowMissingColumns=True)
        return rows.groupBy("snapshot_date").agg(
            F.sum("accepted_lines").alias("accepted_lines"), F.max("landed_at").alias("landed_at"))

    sink = _closing_sink(spark, out_dir, _LINES_DDL, total, lambda rows: rows, lateness_hours)
    return start_query(L.ledger_entries(spark, ingest_dir), out_dir, "accepted_lines_by_snapshot", "append", sink, trigger)


def read_accepted_lines_by_snapshot(spark: SparkSession, ingest_dir: str, out_dir: str) -> DataFrame:
    """Accepted lines of on-time files, and apart from them those of late files, for every date in the ledger."""
    entries = L.read_delivery_ledger(spark, ingest_dir).where(F.col("snapshot_date").isNotNull())
    late_lines = F.coalesce(F.sum(F.when(F.col("status") == "late", F.col("accepted_lines"))), F.lit(0))
    late = entries.groupBy("snapshot_date").agg(late_lines.cast("long").alias("late_lines"))
    return late.join(_read(spark, out_dir, _LINES_DDL), "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("accepted_lines", F.lit(0)).cast("long").alias("accepted_lines"), "late_lines")
