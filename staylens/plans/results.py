"""Stored report results: decoding, availability, dashboard feed, run-to-run changes, exports.

Stored report folders arrive as text lines (``report_lines``: run_id,
report_dir, file_name, line_no, line) or as folders on storage.  They are
decoded the way the dashboard service reads them: only ``part-*`` files,
blank lines and lines without a comma skipped, parentheses deleted, the
first piece trimmed as the key and the numeric prefix of the second piece as
the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staylens.functions.results import decode_result_key, decode_result_value, is_decodable_result_line

def read_report_results(report_lines: DataFrame) -> DataFrame:
    """Decoded (key, value) rows of every stored report line; duplicates kept."""
    return report_lines.where(
        F.col("file_name").startswith("part-") & is_decodable_result_line("line")
    ).select(
        "run_id",
        "report_dir",
        "file_name",
        "line_no",
        decode_result_key("line").alias("key"),
        decode_result_value("line").alias("value"),
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the ``part-*`` files of one report folder on storage into (key, value).

    A missing folder gives no rows, as the dashboard shows nothing for it.
    """
    try:
        # Only a line feed ends a line: keys may hold other line breaks.
        lines = spark.read.option("pathGlobFilter", "part-*").option("lineSep", "\n").text(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "key string, value double")
        raise
    return _decoded(lines)


def read_report_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Decode many report folders in one scan into (file_path, key, value).

    All folders must exist.  ``file_path`` is the URI of the part file that holds the row.
    """
    if not folders:
        return spark.createDataFrame([], "file_path string, key string, value double")
    lines = spark.read.option("pathGlobFilter", "part-*").option("lineSep", "\n").text(folders)
    return _decoded(lines.select(F.col("_metadata.file_path").alias("file_path"), "value"), "file_path")


def _decoded(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.where(is_decodable_result_line("value")).select(
        *keep, decode_result_key("value").alias("key"), decode_result_value("value").alias("value")
    )


def catalog_pairs(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (run, catalog report) pair: runs from the results, reports from the catalog.

    The catalog is a small configuration table; its names become a literal
    array, so each run row simply expands to one row per report and no
    cross join is planned.
    """
    rows = catalog.select("report_dir").collect()
    names = F.array(*[F.lit(r.report_dir) for r in rows]) if rows else F.array().cast("array<string>")
    runs = results.select("run_id").distinct()
    return runs.select("run_id", F.explode(names).alias("report_dir"))


def report_availability(report_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run and catalog report: the number of decoded rows and whether it can be shown."""
    results = read_report_results(report_lines)
    counts = results.groupBy("run_id", "report_dir").agg(F.count(F.lit(1)).alias("group_count"))
    runs = catalog_pairs(report_lines, catalog)
    out = runs.join(counts, ["run_id", "report_dir"], "left")
    n = F.coalesce(F.col("group_count"), F.lit(0)).cast("long")
    return out.select("run_id", "report_dir", n.alias("group_count"), (n > 0).alias("available"))


def dashboard_feed(report_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalog report, the rows of its latest available run with title and unit."""
    avail = report_availability(report_lines, catalog).where("available")
    latest = avail.groupBy("report_dir").agg(F.max("run_id").alias("run_id"))
    results = read_report_results(report_lines)
    rows = results.join(latest, ["report_dir", "run_id"])
    cat = catalog.select("report_dir", "title", "unit_label", "position")
    return rows.join(cat, "report_dir").select(
        "position", "report_dir", "title", "unit_label", "run_id", "key", "value"
    )


def report_changes_between_runs(report_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog report, each available run's values next to the previous available run's.

    A key's value in a run comes from its row with the largest file_name, then
    line_no.  Keys present in either run give a row; change is null when
    either value is.
    """
    avail = report_availability(report_lines, catalog).where("available").select("report_dir", "run_id")
    # The window runs over available runs per report: one row per batch run.
    prev = F.lag("run_id").over(Window.partitionBy("report_dir").orderBy("run_id"))
    pairs = avail.withColumn("previous_run_id", prev).where(F.col("previous_run_id").isNotNull())
    results = read_report_results(report_lines)
    values = results.groupBy("report_dir", "run_id", "key").agg(
        F.max_by("value", F.struct("file_name", "line_no")).alias("value")
    )
    cur = pairs.join(values, ["report_dir", "run_id"]).select(
        "report_dir", "run_id", "previous_run_id", "key", F.col("value").alias("current_value"),
        F.lit(True).alias("in_current"),
    )
    old = pairs.join(
        values.withColumnRenamed("run_id", "previous_run_id"), ["report_dir", "previous_run_id"]
    ).select(
        "report_dir", "run_id", "previous_run_id", "key", F.col("value").alias("previous_value"),
        F.lit(True).alias("in_previous"),
    )
    both = cur.join(old, ["report_dir", "run_id", "previous_run_id", "key"], "full_outer")
    return both.select(
        "report_dir",
        "run_id",
        "key",
        "previous_run_id",
        "previous_value",
        "current_value",
        (F.col("current_value") - F.col("previous_value")).alias("change"),
    )


def _finite_or_null(c):
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def export_report_json(results: DataFrame, dest: str) -> None:
    """Write JSON records {key, value} per run and report, one folder each.

    Non-finite and null values are written as JSON null; keys keep any
    Unicode text.  The layout is ``dest/run_id=<id>/report_dir=<name>/``.
    """
    out = results.select(
        "run_id", "report_dir", "key", _finite_or_null(F.col("value")).alias("value")
    )
    out.write.mode("errorifexists").option("ignoreNullFields", False).partitionBy(
        "run_id", "report_dir"
    ).json(dest)


def read_exported_json(spark: SparkSession, dest: str) -> DataFrame:
    """Read the JSON records of ``export_report_json`` back, tagged with run and report."""
    schema = "key string, value double, run_id bigint, report_dir string"
    return spark.read.schema(schema).json(dest).select("run_id", "report_dir", "key", "value")


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}


def export_report_csv(results: DataFrame, dest: str) -> None:
    """Write one CSV file with a ``Key,Value`` header per run and report.

    Fields holding a comma, quote or line break are quoted with quotes doubled;
    no white space is trimmed; null and non-finite values are empty fields.
    Rows of one run and report go to one task so that each gets one file.
    """
    out = results.select(
        "run_id",
        "report_dir",
        F.col("key").alias("Key"),
        _finite_or_null(F.col("value")).alias("Value"),
    )
    writer = out.repartition("run_id", "report_dir").write.mode("errorifexists")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.partitionBy("run_id", "report_dir").csv(dest)


def read_exported_csv(spark: SparkSession, dest: str) -> DataFrame:
    """Read the CSV files of ``export_report_csv`` back: key exactly, value as a number."""
    schema = "Key string, Value string, run_id bigint, report_dir string"
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(dest)
    )
    value = F.when(F.col("Value") != "", F.col("Value").try_cast("double"))
    return df.select("run_id", "report_dir", F.coalesce(F.col("Key"), F.lit("")).alias("key"), value.alias("value"))


def export_json_records(report: DataFrame, key: str, value: str, dest: str) -> None:
    """Write one computed report as JSON records {key, value}; non-finite values become null.

    Unlike stored folders, a computed report keeps its keys intact.
    """
    out = report.select(F.col(key).cast("string").alias("key"), _finite_or_null(F.col(value).cast("double")).alias("value"))
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(dest)


def export_csv(report: DataFrame, key: str, value: str, dest: str) -> None:
    """Write one computed report as a single CSV file with the header Key,Value.

    A report holds one row per key, so one task writing one file is the point,
    not a bottleneck.
    """
    out = report.select(
        F.col(key).cast("string").alias("Key"), _finite_or_null(F.col(value).cast("double")).alias("Value")
    ).coalesce(1)
    writer = out.write.mode("errorifexists")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(dest)
