"""Running reports and the current-listings table, kept up to date as listing files land.

Every job here follows the listings that ``ledger.start_ingest_listing_files`` stores, where
each file counts once however often it is delivered.  Counts and sums are kept in
Spark's state store; each batch publishes the whole report in a folder of its own, written
once, so a batch that is run again after a stop leaves exactly one copy.  A job may be stopped
at any point and started again on the same folders.

Each ``start_*`` function returns the running ``StreamingQuery``; the default trigger
handles what is there and stops (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schema as S
from staylens.functions.parsing import non_empty, parse_price_int
from staylens.operators import snapshots as H
from staylens.operators.current_table import merge_into_table, read_current_table
from staylens.sources import published as P
from staylens.streaming.ledger import counted_listings
from staylens.streaming.queries import start_query

REPORT_SCHEMAS = {
    "count_listings_by_neighborhood": "neighborhood string, listing_count bigint",
    "average_price_by_room_type": "room_type string, avg_price double",
    "top_hosts": "host_name string, listing_count bigint, rank int",
}


def _report_publisher(out_dir: str, shape=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape else batch
        P.publish_parquet(rows, P.batch_folder(f"{out_dir}/published", batch_id))

    return sink


def start_count_listings_by_neighborhood(
    spark: SparkSession, ingest_dir: str, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep lines-per-neighborhood up to date; the full report is published after each batch."""
    listings = counted_listings(spark, ingest_dir)
    counts = listings.where(non_empty("neighborhood")).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listing_count")
    )
    return start_query(counts, out_dir, "count_listings_by_neighborhood", "complete", _report_publisher(out_dir), trigger)


def start_average_price_by_room_type(
    spark: SparkSession, ingest_dir: str, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the mean whole-number price per room type up to date from running sums and counts.

    An unreadable price in a kept line fails the stream.
    """
    listings = counted_listings(spark, ingest_dir)
    priced = listings.where(non_empty("room_type")).select("room_type", parse_price_int("price").cast("long").alias("p"))
    sums = priced.groupBy("room_type").agg(F.sum("p").alias("price_sum"), F.count("p").alias("priced_lines"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("room_type", (F.col("price_sum") / F.col("priced_lines")).alias("avg_price"))

    return start_query(sums, out_dir, "average_price_by_room_type", "complete", _report_publisher(out_dir, shape), trigger)


def start_top_hosts(
    spark: SparkSession, ingest_dir: str, out_dir: str, k: int = S.TOP_K, trigger: dict | None = None
) -> StreamingQuery:
    """Keep counts for every host name and publish the top k after each batch."""
    order = [F.col("listing_count").desc(), F.col("host_name").asc()]
    top = (
        counted_listings(spark, ingest_dir)
        .where(non_empty("host_name"))
        .groupBy("host_name")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .orderBy(*order)
        .limit(k)
    )

    def shape(batch: DataFrame) -> DataFrame:
        # The batch holds the k ranked rows.
        return batch.withColumn("rank", F.row_number().over(Window.orderBy(*order)))

    return start_query(top, out_dir, "top_hosts", "complete", _report_publisher(out_dir, shape), trigger)


def read_published_report(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """The latest report published by a running-report stream."""
    return P.read_latest_batch(spark, f"{out_dir}/published", REPORT_SCHEMAS[report])


def start_upsert_current_listings(
    spark: SparkSession, ingest_dir: str, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge each batch of listings into the current-listings table.

    Batch ``n`` writes version ``n + 1``, only the buckets that it touches; a
    replayed batch finds its version already written and skips it.  The
    merge keeps the newest snapshot per listing whatever the landing order.
    Files that were never logged have no snapshot date and stay out.
    """
    table_dir = f"{out_dir}/table"
    # A batch is read with all columns of its stream, so the stream has only those that the table keeps.
    dated = counted_listings(spark, ingest_dir).where(F.col("snapshot_date").isNotNull() & non_empty("id"))
    updates = H.state_rows(dated.withColumnRenamed("id", "listing_id"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The merge picks the newest line of a listing itself, so lines go in as they are.
        merge_into_table(spark, batch, table_dir, version=batch_id + 1)

    return start_query(updates, out_dir, "upsert_current_listings", "append", sink, trigger)


def read_current_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the table kept by ``start_upsert_current_listings``."""
    return read_current_table(spark, f"{out_dir}/table")
