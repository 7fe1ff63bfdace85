"""Report jobs and the report batch.

A batch parses the listing lines once into a stored listings table (see
``ingest_listings``) and computes every dashboard report from that table, so
each report reads only the Parquet columns it needs and costs one small
shuffle.  Each report is published as a whole folder of ``(key,value)``
lines; a report that fails (an unreadable price) does not stop the others,
and the batch then raises, naming every failed report.

``resume_report_batch`` makes the batch restartable: a report folder that is
already complete is kept as it is, a missing one is produced, and an
incomplete one (left by a writer that stopped) is moved aside into
``_incomplete/`` and produced again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens import schema as S
from staylens.operators import reports as R
from staylens.operators.ingest import LineCounts, accepted_listings, count_while_reading, ingest_listings, read_listings
from staylens.sources import storage
from staylens.sources.report_folders import ReportFolderExists, publish_report, read_tuple_text


@dataclass(frozen=True)
class ReportSpec:
    """How one dashboard report is computed and written."""

    name: str
    key: str
    value: str
    compute: Callable[[DataFrame], DataFrame]
    ranked: bool = False


REPORT_SPECS: dict[str, ReportSpec] = {
    S.AVG_PRICE_BY_NEIGHBORHOOD: ReportSpec(
        S.AVG_PRICE_BY_NEIGHBORHOOD, "neighborhood", "avg_price", R.avg_price_by_neighborhood
    ),
    S.AVG_PRICE_BY_ROOM_TYPE: ReportSpec(
        S.AVG_PRICE_BY_ROOM_TYPE, "room_type", "avg_price", R.avg_price_by_room_type
    ),
    S.COUNT_BY_NEIGHBORHOOD: ReportSpec(
        S.COUNT_BY_NEIGHBORHOOD, "neighborhood", "listing_count", R.count_listings_by_neighborhood
    ),
    S.COUNT_BY_PRICE_RANGE: ReportSpec(
        S.COUNT_BY_PRICE_RANGE, "price_range", "listing_count", R.count_listings_by_price_range
    ),
    S.TOP_HOSTS: ReportSpec(
        S.TOP_HOSTS,
        "host_name",
        "listing_count",
        lambda listings: R.top_hosts_by_listings(listings).orderBy("rank"),
        ranked=True,
    ),
}


class ReportBatchFailed(RuntimeError):
    """Some reports could not be produced; the others were written.

    ``failed`` maps each failed report to its error and ``produced`` holds the
    rows of the reports that were written.
    """

    def __init__(self, failed: dict[str, str], produced: DataFrame):
        names = ", ".join(sorted(failed))
        super().__init__(f"reports failed: {names}")
        self.failed = failed
        self.produced = produced


def write_report(spark: SparkSession, spec: ReportSpec, listings: DataFrame, folder: str) -> None:
    """Compute one report and publish its folder; refuses an existing folder."""
    publish_report(
        spark, spec.compute(listings), folder, spec.key, spec.value, single_file=spec.ranked
    )


def read_report(spark: SparkSession, spec: ReportSpec, folder: str) -> DataFrame:
    """A published report folder read back as typed rows of that report."""
    rows = read_tuple_text(spark, folder)
    value = F.col("value").cast("long") if spec.value == "listing_count" else F.col("value")
    typed = rows.select(F.col("key").alias(spec.key), value.alias(spec.value))
    if spec.ranked:
        order = [F.col(spec.value).desc(), F.col(spec.key).asc()]
        # A ranked report holds at most k rows.
        typed = typed.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return typed


def count_report_groups(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per named report: its number of rows in (report, key, value) rows, and whether it can be shown.

    A report without rows gets 0 and is unavailable.
    """
    counts = rows.groupBy("report").agg(F.count(F.lit(1)).alias("group_count"))
    wanted = rows.sparkSession.createDataFrame([(n,) for n in names], "report string")
    out = wanted.join(counts, "report", "left")
    n = F.coalesce(F.col("group_count"), F.lit(0)).cast("long")
    return out.select("report", n.alias("group_count"), (n > 0).alias("available"))


def read_report_rows(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """A published report folder as (report, key, value) rows."""
    return read_tuple_text(spark, folder).select(F.lit(name).alias("report"), "key", "value")


def catalog_reports(catalog: DataFrame) -> list[str]:
    """The report folder names of the catalog, in display order.

    The catalog is a configuration table with one row per report job, read whole.
    """
    rows = catalog.select("report_dir", "position").collect()
    return [r.report_dir for r in sorted(rows, key=lambda r: (r.position, r.report_dir))]


def _ingest_once(spark: SparkSession, lines: DataFrame, out_dir: str) -> str:
    """The stored listings table of a batch folder, written only if not yet complete."""
    dest = f"{out_dir}/_listings"
    if storage.is_complete(spark, dest):
        return dest
    if storage.exists(spark, dest):
        storage.rename(spark, dest, f"{out_dir}/_incomplete/_listings-{uuid.uuid4().hex[:12]}")
    attempt = f"{out_dir}/_attempts/_listings-{uuid.uuid4().hex[:12]}"
    ingest_listings(lines, attempt)
    storage.rename(spark, attempt, dest)
    return dest


def _produce(
    spark: SparkSession, listings: DataFrame, out_dir: str, names: list[str], resume: bool
) -> tuple[list[str], dict[str, str]]:
    todo, failed = [], {}
    for name in names:
        folder = f"{out_dir}/{name}"
        if name not in REPORT_SPECS:
            failed[name] = "no job computes this report"
            continue
        if resume and storage.exists(spark, folder):
            if storage.is_complete(spark, folder):
                continue
            storage.rename(spark, folder, f"{out_dir}/_incomplete/{name}-{uuid.uuid4().hex[:12]}")
        todo.append(name)

    def run(name: str) -> tuple[str, str | None]:
        try:
            write_report(spark, REPORT_SPECS[name], listings, f"{out_dir}/{name}")
            return name, None
        except Exception as err:  # a failed report must not stop the others
            return name, f"{type(err).__name__}: {str(err).splitlines()[0] if str(err) else ''}"

    # Reports are independent Spark jobs over one stored table; submitting
    # them together lets the scheduler overlap their small stages.
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        for name, err in pool.map(run, todo):
            if err is not None:
                failed[name] = err
    produced = [n for n in names if n in REPORT_SPECS and n not in failed]
    return produced, failed


def _union_reports(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    frames = [read_report_rows(spark, n, f"{out_dir}/{n}") for n in names]
    if not frames:
        return spark.createDataFrame([], S.REPORT_ROWS_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_all_reports(
    spark: SparkSession, lines: DataFrame, out_dir: str, reports: list[str] | None = None
) -> DataFrame:
    """Produce every report from one parse of the lines, one folder each.

    Refuses to start if any target folder exists.  Returns the written reports
    as (report, key, value) rows, or raises ``ReportBatchFailed`` naming the
    reports that failed after the others were written.
    """
    names = list(reports or S.REPORTS)
    existing = [n for n in names if storage.exists(spark, f"{out_dir}/{n}")]
    if existing:
        raise ReportFolderExists(f"report folders already exist: {', '.join(existing)}")
    listings = read_listings(spark, _ingest_once(spark, lines, out_dir))
    produced, failed = _produce(spark, listings, out_dir, names, resume=False)
    result = _union_reports(spark, out_dir, produced)
    if failed:
        raise ReportBatchFailed(failed, result)
    return result


def resume_report_batch(
    spark: SparkSession, lines: DataFrame, out_dir: str, reports: list[str] | None = None
) -> DataFrame:
    """Run or finish a report batch in ``out_dir``, keeping completed folders.

    Safe to call again after a stop at any point: it ends in the state of one
    clean run.  Returns the union of the report folders as read back.
    """
    names = list(reports or S.REPORTS)
    listings = read_listings(spark, _ingest_once(spark, lines, out_dir))
    produced, failed = _produce(spark, listings, out_dir, names, resume=True)
    result = _union_reports(spark, out_dir, produced)
    if failed:
        raise ReportBatchFailed(failed, result)
    return result


def run_report_job(spark: SparkSession, lines: DataFrame, name: str, out_dir: str) -> tuple[DataFrame, LineCounts]:
    """One whole report job: parse the lines, aggregate them and write the report folder.

    Nothing else is written, so several jobs can share ``out_dir`` and a job that
    failed can be run again.  Returns the report read back from its folder and the
    line counts, taken from the same scan.
    """
    spec = REPORT_SPECS[name]
    folder = f"{out_dir}/{name}"
    if storage.exists(spark, folder):
        raise ReportFolderExists(f"report folder already exists: {folder}")
    observed, counts = count_while_reading(lines)
    write_report(spark, spec, accepted_listings(observed), folder)
    return read_report(spark, spec, folder), counts()
