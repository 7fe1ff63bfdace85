"""The delivery ledger: which delivery of a listing file counts, decided once for every stream.

Deliveries
    A folder receives small Parquet files of announcements, one row per delivery:
    source_file, landed_at, snapshot_date and the path that holds the delivered lines
    (a Parquet file or folder of source_file, line_no, line; null if it has none).
    Announcements are taken in the order in which they appear.

What is kept, each in one folder per batch under ``out_dir``
    ``ledger``    one row per delivery, with its number, status and accepted lines
    ``listings``  accepted lines of the deliveries that count, with the delivery's dates and status
    ``rejects``   their malformed lines
    ``files``     how often each file was delivered so far; the newest batch holds all files

The first delivery of a file counts and every later one is a repeat, whatever its
path, so repeats are never even read.  Reports follow ``listings`` and need no rule of
their own.  A batch folder appears whole and is never rewritten, so a batch that is run
again after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens import schema as S
from staylens.operators import ingest as I
from staylens.sources import published as P
from staylens.sources import storage
from staylens.streaming.queries import start_query

LATENESS_HOURS = 720

DELIVERIES_DDL = "source_file string, landed_at timestamp, snapshot_date date, path string"
LEDGER_DDL = (
    "source_file string, delivery_no bigint, landed_at timestamp, snapshot_date date, status string, accepted_lines bigint"
)
COUNTED_DDL = f"{S.LISTINGS_DDL}, landed_at timestamp, snapshot_date date, status string"
_REJECTS_DDL = "source_file string, line_no bigint, line string, field_count int"
_FILES_DDL = "source_file string, deliveries bigint"


def lateness_deadline(snapshot_date: str, hours: int) -> F.Column:
    """Midnight UTC starting the snapshot date, plus ``hours``; independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(snapshot_date)).cast("long") * 86400 + hours * 3600)


def number_deliveries(deliveries: DataFrame, files: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Add delivery_no and status to new deliveries, given how often each file was delivered before.

    A file's new deliveries are numbered by landed_at, then snapshot_date.  Status is ``repeat`` for
    all but its first, else ``unlogged`` without a landing time, ``late`` beyond the lateness limit, or ``on_time``.
    """
    # Stacked, not joined: Spark's driver would set aside memory pages for a lookup table in every batch.
    stacked = deliveries.withColumn("deliveries", F.lit(None).cast("long")).unionByName(files, allowMissingColumns=True)
    is_new, file = F.col("deliveries").isNull(), Window.partitionBy("source_file")
    order = file.orderBy(is_new.desc(), F.asc_nulls_last("landed_at"), F.asc_nulls_last("snapshot_date"), "path")
    number = F.coalesce(F.max("deliveries").over(file), F.lit(0)) + F.row_number().over(order)
    status = (
        F.when(F.col("delivery_no") > 1, "repeat")
        .when(F.col("landed_at").isNull(), "unlogged")
        .when(F.col("landed_at") > lateness_deadline("snapshot_date", lateness_hours), "late")
        .otherwise("on_time")
    )
    numbered = stacked.withColumn("delivery_no", number.cast("long")).where(is_new)
    return numbered.drop("deliveries").withColumn("status", status)


def _add_dates(listings: DataFrame, counted: list[dict]) -> DataFrame:
    """Listings of the given deliveries with landed_at, snapshot_date and status, looked up in a constant map.

    Malformed lines, the only ones with a ``line``, stay in whatever delivery they name.
    """
    entries = []
    for r in counted:
        entries += [F.lit(r["source_file"]), F.struct(
            F.lit(r["landed_at"]).cast("timestamp"), F.lit(r["snapshot_date"]).cast("date"), F.lit(r["status"]))]
    dates = F.create_map(*entries).cast("map<string, struct<landed_at: timestamp, snapshot_date: date, status: string>>")
    dated = listings.withColumn("_dates", F.element_at(dates, F.col("source_file"))).where(
        F.col("_dates").isNotNull() | F.col("line").isNotNull())
    return dated.select(*listings.columns, "_dates.*")


def start_ingest_listing_files(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str,
    lateness_hours: int = LATENESS_HOURS,
    trigger: dict | None = None,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Enter deliveries in the ledger as they are announced, and store the lines of those that count."""
    stream = (
        spark.readStream.schema(DELIVERIES_DDL)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(deliveries_dir)
    )

    def folder(table: str, batch_id: int) -> str:
        return P.batch_folder(f"{out_dir}/{table}", batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = P.batch_before(spark, f"{out_dir}/files", batch_id)
        files = spark.createDataFrame([], _FILES_DDL)
        if earlier is not None:
            files = spark.read.schema(_FILES_DDL).parquet(folder("files", earlier))
        # The announcements of a batch are as few as the trigger lets in, and their paths are needed here.
        # Held as rows, they are read once and cost no further job and no task for every shuffle partition.
        arrived = batch.toArrow()
        names = arrived["source_file"].to_pylist()
        announced = number_deliveries(
            spark.createDataFrame(arrived), files.where(F.col("source_file").isin(names)), lateness_hours).toArrow()
        numbered = spark.createDataFrame(announced).coalesce(1)
        counted = [r for r in announced.to_pylist() if r["status"] != "repeat"]
        paths = [r["path"] for r in counted if r["path"] is not None]
        parsed = f"{out_dir}/_parsed/{uuid.uuid4().hex}"

        def publish_listings() -> None:
            """Store listings and malformed lines in one pass over the delivered lines, and publish the listings."""
            published = all(storage.exists(spark, folder(t, batch_id)) for t in ("listings", "rejects"))
            if paths and not published:
                # Both files of a task stay open; otherwise it would sort its lines to write one file after the other.
                batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
                lines = batch.sparkSession.read.schema(S.LISTING_LINES_SCHEMA).parquet(*paths)
                both = _add_dates(I.accepted_listings(lines, with_malformed=True), counted)
                both.withColumn("malformed", F.col("line").isNotNull()).write.partitionBy("malformed").parquet(parsed)
            P.publish_written(spark.createDataFrame([], COUNTED_DDL), f"{parsed}/malformed=false", folder("listings", batch_id))

        def publish_ledger() -> None:
            stored = spark.read.schema(COUNTED_DDL).parquet(folder("listings", batch_id))
            # The delivery that counts is the file's first.
            accepted = stored.select(
                "source_file", F.lit(1).alias("delivery_no"), "landed_at", "snapshot_date", "status", F.lit(1).alias("n"))
            delivery = ["source_file", "delivery_no", "landed_at", "snapshot_date", "status"]
            entries = numbered.select(*delivery, F.lit(0).alias("n")).unionByName(accepted).groupBy(*delivery).agg(
                F.sum("n").alias("accepted_lines"))
            P.publish_parquet(entries, folder("ledger", batch_id))

        def publish_rejects() -> None:
            lines = spark.createDataFrame([], S.LISTING_LINES_SCHEMA)
            if storage.exists(spark, f"{parsed}/malformed=true"):
                lines = spark.read.schema(S.LISTING_LINES_SCHEMA).parquet(f"{parsed}/malformed=true")
            P.publish_parquet(I.malformed_rows(lines), folder("rejects", batch_id))

        def publish_files() -> None:
            latest = numbered.select("source_file", F.col("delivery_no").alias("deliveries"))
            known = files.unionByName(latest).groupBy("source_file").agg(F.max("deliveries").alias("deliveries"))
            P.publish_parquet(known, folder("files", batch_id))

        # A batch has few files, so its tables are written side by side.
        beside = inheritable_thread_target(spark)
        try:
            with ThreadPoolExecutor(1) as pool:
                others = [pool.submit(beside(publish_files))]
                publish_listings()
                others.append(pool.submit(beside(publish_rejects)))
                publish_ledger()
                for other in others:
                    other.result()
        finally:
            storage.remove_folder(spark, parsed)

    return start_query(stream, out_dir, "ingest_listing_files", "append", sink, trigger)


def _follow(spark: SparkSession, ingest_dir: str, table: str, schema: str) -> DataFrame:
    # Every trigger takes all batches published since the last one, so none is ever seen in part.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{ingest_dir}/{table}/batch=*")


def counted_listings(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """A stream of the accepted lines that count, each once, with their delivery's landed_at, snapshot_date and status."""
    return _follow(spark, ingest_dir, "listings", COUNTED_DDL)


def ledger_entries(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """A stream of the ledger's rows."""
    return _follow(spark, ingest_dir, "ledger", LEDGER_DDL)


def read_delivery_ledger(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """One row per delivery so far: its number, dates, status, and the accepted lines that count through it."""
    return P.read_all_batches(spark, f"{ingest_dir}/ledger", LEDGER_DDL)


def read_ingested_listings(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """All accepted lines that count."""
    return P.read_all_batches(spark, f"{ingest_dir}/listings", S.LISTINGS_DDL)


def read_ingested_rejects(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """The malformed lines of the deliveries that count."""
    return P.read_all_batches(spark, f"{ingest_dir}/rejects", _REJECTS_DDL)
