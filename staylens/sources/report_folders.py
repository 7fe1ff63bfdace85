"""Report folders: ``(key,value)`` text lines in ``part-*`` files.

Writing refuses to overwrite an existing folder.  A folder is published
whole: it is written under a private attempt folder and moved into place
only after Spark has committed every file, so readers never see a partial
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staylens.functions.results import tuple_key_exact, tuple_text, tuple_value_exact
from staylens.sources import storage
from staylens.sources.published import publish_once


class ReportFolderExists(FileExistsError):
    """Raised instead of overwriting a report folder."""


def report_text(report: DataFrame, key: str, value: str) -> DataFrame:
    """One ``(key,value)`` text line per report row, in the report's order."""
    return report.select(tuple_text(key, value).alias("value"))


def write_tuple_text(
    report: DataFrame,
    path: str,
    key: str,
    value: str,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write a report as ``(key,value)`` lines without header or escaping.

    ``single_file`` keeps the rows in one part file in their current order,
    which ranked reports need.
    """
    text = report_text(report, key, value)
    if single_file:
        text = text.coalesce(1)
    text.write.mode(mode).text(path)


def publish_report(
    spark: SparkSession,
    report: DataFrame,
    folder: str,
    key: str,
    value: str,
    single_file: bool = False,
) -> None:
    """Write a report folder whole, refusing to replace an existing one.

    The rows are written under ``<parent>/_attempts/<name>-<id>`` and the
    committed folder is then moved to its final name.
    """
    if storage.exists(spark, folder):
        raise ReportFolderExists(f"report folder already exists: {folder}")
    written = publish_once(
        spark, folder, lambda path: write_tuple_text(report, path, key, value, single_file=single_file)
    )
    if not written:
        raise ReportFolderExists(f"report folder appeared while writing: {folder}")


def read_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report folder written by this library back into (key, value).

    Keys come back exactly, parentheses and commas included; only ``part-*``
    files are read.  A missing folder reads as no rows.
    """
    try:
        lines = spark.read.option("pathGlobFilter", "part-*").option("lineSep", "\n").text(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "key string, value double")
        raise
    return lines.where(F.col("value") != "").select(
        tuple_key_exact("value").alias("key"), tuple_value_exact("value").alias("value")
    )
