"""Parsing raw listing lines into accepted listings and rejects.

A line is a header when it starts with ``id``; every other line is split at
every comma after its trailing commas are removed (quotes are ordinary
characters).  Lines with exactly 16 fields are accepted listings; the rest
are rejected and kept, with their field count, in a rejects table.

All functions take a DataFrame of raw lines with the columns
``source_file, line_no, line`` and return a DataFrame; none of them collects.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.parsing import field_count, is_header, split_fields
from staylens.functions.results import is_blank
from staylens.schema import FIELD_COUNT, LISTING_FIELDS, LISTINGS_SCHEMA
from staylens.sources import storage

LISTING_COLUMNS = ("source_file", "line_no") + LISTING_FIELDS


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Every line except headers (lines starting with 'id', case-sensitive)."""
    return lines.where(~is_header("line"))


def keep_well_formed(split: DataFrame, fields: str = "_f", with_malformed: bool = False) -> DataFrame:
    """Rows whose split line has exactly 16 fields.

    ``with_malformed`` keeps the others too, without their fields; only they keep their ``line``.
    """
    well_formed = F.size(fields) == FIELD_COUNT
    if not with_malformed:
        return split.where(well_formed)
    return split.withColumns({fields: F.when(well_formed, F.col(fields)), "line": F.when(~well_formed, F.col("line"))})


def project_listing_fields(split: DataFrame, fields: str = "_f", *others: str) -> DataFrame:
    """source_file, line_no and the 16 named fields of split lines, by position; then any other columns named."""
    return split.select(
        "source_file", "line_no", *[F.col(fields)[i].alias(name) for i, name in enumerate(LISTING_FIELDS)], *others
    )


def line_field_counts(lines: DataFrame) -> DataFrame:
    """Field count of every non-header line and whether it is accepted."""
    counted = drop_header_lines(lines).select(
        "source_file", "line_no", field_count("line").alias("field_count")
    )
    return counted.withColumn("accepted", F.col("field_count") == FIELD_COUNT)


def malformed_rows(lines: DataFrame) -> DataFrame:
    """Rejects table: every non-header line that does not have 16 fields."""
    return (
        drop_header_lines(lines)
        .select("source_file", "line_no", "line", field_count("line").alias("field_count"))
        .where(F.col("field_count") != FIELD_COUNT)
    )


def accepted_listings(lines: DataFrame, with_malformed: bool = False) -> DataFrame:
    """One row per accepted line: source_file, line_no and the 16 text fields.

    The line is split once into an array column and the fields are taken from
    it, so the split is not repeated per field.  ``with_malformed`` adds the
    malformed lines, so that one pass can store both: their text is in the column
    ``line``, which is null for accepted lines, and their fields are null.
    """
    text = ["line"] if with_malformed else []
    split = drop_header_lines(lines).select("source_file", "line_no", *text, split_fields("line").alias("_f"))
    return project_listing_fields(keep_well_formed(split, with_malformed=with_malformed), "_f", *text)


def count_input_lines(lines: DataFrame) -> DataFrame:
    """Number of physical input lines, headers and blank lines included."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def ingest_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: header, accepted, rejected and blank lines, and accepted lines without keys."""
    n = field_count("line")
    header = is_header("line")
    accepted = ~header & (n == FIELD_COUNT)
    fields = F.split(F.expr("trim(TRAILING ',' FROM line)"), ",")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    def empty_field(i):
        return accepted & (F.get(fields, i) == "")

    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        count_if(header).alias("header_lines"),
        count_if(accepted).alias("accepted_lines"),
        count_if(~header & (n != FIELD_COUNT)).alias("rejected_lines"),
        count_if(is_blank("line")).alias("blank_lines"),
        count_if(empty_field(LISTING_FIELDS.index("host_name"))).alias("empty_host_name"),
        count_if(empty_field(LISTING_FIELDS.index("neighborhood"))).alias("empty_neighborhood"),
        count_if(empty_field(LISTING_FIELDS.index("room_type"))).alias("empty_room_type"),
    )


@dataclass(frozen=True)
class LineCounts:
    """How many lines a job read, by what they are."""

    input_lines: int
    header_lines: int
    accepted_lines: int
    rejected_lines: int


def count_while_reading(lines: DataFrame) -> tuple[DataFrame, Callable[[], LineCounts]]:
    """The same lines, and a function that returns their counts once a job has read them."""
    obs = Observation("line_counts")
    header, full = is_header("line"), field_count("line") == FIELD_COUNT
    count = lambda cond: F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0))
    observed = lines.observe(
        obs, F.count(F.lit(1)).alias("input_lines"), count(header).alias("header_lines"),
        count(~header & full).alias("accepted_lines"), count(~header & ~full).alias("rejected_lines"),
    )
    return observed, lambda: LineCounts(**{k: int(v) for k, v in obs.get.items()})


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest run stored its tables, and its line counts."""

    path: str
    input_lines: int
    header_lines: int
    accepted_lines: int
    rejected_lines: int

    @property
    def listings_path(self) -> str:
        return f"{self.path}/status=accepted"

    @property
    def rejects_path(self) -> str:
        return f"{self.path}/status=rejected"


def ingest_listings(lines: DataFrame, dest: str, mode: str = "errorifexists") -> IngestResult:
    """Parse the lines once and store accepted listings and rejects.

    One scan of the input writes one Parquet dataset partitioned by
    ``status``: ``status=accepted`` holds the listings table and
    ``status=rejected`` the rejects table (line and field count).  The count
    of all input lines is recorded with an observation of the same scan and
    stored next to the tables in ``_metrics.json``.
    """
    split = lines.select("source_file", "line_no", "line", split_fields("line").alias("_f"))
    status = (
        F.when(is_header("line"), F.lit("header"))
        .when(F.size("_f") == FIELD_COUNT, F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    classified = split.withColumn("status", status)
    obs = Observation("ingest_listings")
    observed = classified.observe(
        obs,
        F.count(F.lit(1)).alias("input_lines"),
        F.sum(F.when(F.col("status") == "header", 1).otherwise(0)).alias("header_lines"),
        F.sum(F.when(F.col("status") == "accepted", 1).otherwise(0)).alias("accepted_lines"),
        F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rejected_lines"),
    )
    # Fields come from the array column computed once per line; conditional
    # expressions would otherwise repeat the split for every field.
    is_acc = F.col("status") == "accepted"
    rows = observed.where(F.col("status") != "header").select(
        "source_file",
        "line_no",
        *[F.when(is_acc, F.col("_f")[i]).alias(name) for i, name in enumerate(LISTING_FIELDS)],
        F.when(~is_acc, F.col("line")).alias("line"),
        F.when(~is_acc, F.size("_f")).alias("field_count"),
        "status",
    )
    rows.write.mode(mode).partitionBy("status").parquet(dest)
    m = obs.get
    result = IngestResult(
        path=dest,
        input_lines=int(m.get("input_lines") or 0),
        header_lines=int(m.get("header_lines") or 0),
        accepted_lines=int(m.get("accepted_lines") or 0),
        rejected_lines=int(m.get("rejected_lines") or 0),
    )
    metrics = {k: getattr(result, k) for k in ("input_lines", "header_lines", "accepted_lines", "rejected_lines")}
    storage.write_text_file(lines.sparkSession, f"{dest}/_metrics.json", json.dumps(metrics) + "\n")
    return result


def read_ingest_metrics(spark: SparkSession, dest: str) -> dict[str, int]:
    """Line counts recorded by an ingest run."""
    return json.loads(storage.read_text_file(spark, f"{dest}/_metrics.json"))


def read_listings(spark: SparkSession, dest: str) -> DataFrame:
    """The stored listings table of an ingest run."""
    return _read_status(spark, dest, "accepted").select(*LISTING_COLUMNS)


def read_rejects(spark: SparkSession, dest: str) -> DataFrame:
    """The stored rejects table of an ingest run: source_file, line_no, line, field_count."""
    return _read_status(spark, dest, "rejected").select("source_file", "line_no", "line", "field_count")


def _read_status(spark: SparkSession, dest: str, status: str) -> DataFrame:
    schema = T.StructType(
        LISTINGS_SCHEMA.fields
        + [T.StructField("line", T.StringType()), T.StructField("field_count", T.IntegerType())]
    )
    path = f"{dest}/status={status}"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
