"""Dashboard reports for many raw CSV files at once, each file on its own.

Every report of every file is a job by itself.  One that fails, usually on a
price it can't read, leaves nothing behind and stops no other; the failures are
named at the end, and the same call can be made again once the cause is mended.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import schema as S
from staylens.operators.ingest import accepted_listings
from staylens.operators.joins import Intermediates, join_small
from staylens.plans.batch import REPORT_SPECS, write_report
from staylens.plans.results import read_report_folder, read_report_folders
from staylens.sources import storage
from staylens.sources.report_folders import ReportFolderExists
from staylens.sources.text_files import read_listing_text

# Files worked on at the same time; each needs its parsed columns on shared storage while it lasts.
FILES_AT_ONCE = 4
_COLUMNS = ("host_name", "neighborhood", "room_type", "price")


class MarketReportsFailed(RuntimeError):
    """Some reports of some files could not be produced; all others were written.

    ``failed`` maps (file path, report) to the error.
    """

    def __init__(self, failed: dict[tuple[str, str], str]):
        super().__init__("reports failed: " + ", ".join(f"{report} of {path}" for path, report in sorted(failed)))
        self.failed = failed


def report_folder(root: str, path: str, report: str) -> str:
    """Where the report of a CSV file lies under the output root: in a folder named after the file."""
    return f"{root.rstrip('/')}/{PurePosixPath(path).stem}/{report}"


def publish_market_reports(
    spark: SparkSession, paths: Iterable[str], root: str, reports: Iterable[str] = S.REPORTS, resume: bool = False
) -> list[str]:
    """Write the named reports of each CSV file under one root and return their folders.

    Finished folders are never replaced: they are an error before anything is written, or, with
    ``resume``, are kept while what is missing is made.  Files must differ in name.  Each file is parsed
    once.  Raises ``MarketReportsFailed`` after everything else was written.
    """
    paths, reports = list(paths), list(reports)
    if len({PurePosixPath(p).stem for p in paths}) < len(paths):
        raise ValueError("files of one batch must have different names")
    done = {(p, r) for p in paths for r in reports if storage.exists(spark, report_folder(root, p, r))}
    if done and not resume:
        raise ReportFolderExists("report folders already exist: " + ", ".join(sorted(report_folder(root, *d) for d in done)))
    failed: dict[tuple[str, str], str] = {}

    def publish(path: str) -> None:
        missing = [r for r in reports if (path, r) not in done]
        store = Intermediates(spark)
        try:
            listings = store.put(accepted_listings(read_listing_text(spark, path)).select(*_COLUMNS)) if missing else None
        except Exception as error:  # a file that can't be read must not stop the others
            failed.update({(path, r): _first_line(error) for r in missing})
            return
        for report in missing:
            try:
                write_report(spark, REPORT_SPECS[report], listings, report_folder(root, path, report))
            except Exception as error:
                failed[path, report] = _first_line(error)
        store.drop(listings)

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        list(pool.map(publish, paths))
    if failed:
        raise MarketReportsFailed(failed)
    return [report_folder(root, p, r) for p in paths for r in reports]


def _first_line(error: Exception) -> str:
    return f"{type(error).__name__}: {(str(error).splitlines() or [''])[0]}"


def read_market_report(spark: SparkSession, root: str, path: str, report: str) -> DataFrame:
    """One report of one CSV file as key and value, read by name; no rows where it doesn't exist."""
    return read_report_folder(spark, report_folder(root, path, report))


def read_market_reports(spark: SparkSession, root: str, paths: Iterable[str], reports: Iterable[str] = S.REPORTS) -> DataFrame:
    """The named reports of many CSV files as path, report, key and value; no rows for those that don't exist.

    One scan reads all folders, so a task reads many small reports and the plan doesn't grow with the files.
    """
    paths, reports = list(paths), list(reports)
    folders = []
    for path in paths:
        held = set(storage.list_names(spark, report_folder(root, path, "").rstrip("/")))
        folders += [report_folder(root, path, r) for r in reports if r in held]
    # Part files lie at <root>/<file's name>/<report>/<part>; their URIs are percent-encoded, where a plus is a plus.
    part = F.split("file_path", "/")
    name = F.url_decode(F.replace(F.get(part, F.size(part) - 3), F.lit("+"), F.lit("%2B")))
    rows = read_report_folders(spark, folders).select(
        name.alias("name"), F.get(part, F.size(part) - 2).alias("report"), "key", "value")
    names = spark.createDataFrame([(PurePosixPath(p).stem, p) for p in paths], "name string, path string")
    return join_small(rows, names, "name", materialize_small=False).select("path", "report", "key", "value")
