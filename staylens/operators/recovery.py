"""Recovering listing records that the plain comma split rejects.

Titles with commas are written in double quotes, and some hold a line break, so
the record stands on two lines.  Here a comma separates fields only where an
even number of quotes comes before it.  A rejected line that can't be read alone is tried
together with the rejected line after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ingest import malformed_rows
from staylens.operators.joins import materialize
from staylens.schema import FIELD_COUNT, LISTING_FIELDS

RECORD_START = "^[0-9]+,"
# Stands in for the commas that separate fields; text files hold no such character.
_BREAK = "\0"


def quoted_fields(record: Column) -> Column:
    """The fields of a record, split only at commas outside double quotes."""
    parts = F.transform(F.split(record, '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_BREAK))).otherwise(part))
    return F.split(F.array_join(parts, '"'), _BREAK)


def unquoted(field: Column) -> Column:
    """A field without the quotes around it, with doubled quotes inside as one; other fields are exact."""
    wrapped = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(wrapped, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def _readable(record: str, fields: str) -> Column:
    """True for a record that starts with an id and has all fields; empty ones after the last are ignored."""
    more = F.slice(fields, FIELD_COUNT + 1, 1 << 20)
    return F.col(record).rlike(RECORD_START) & (F.size(fields) >= FIELD_COUNT) & F.forall(more, lambda f: f == "")


def recover_rejected_listings(lines: DataFrame, dest: str) -> DataFrame:
    """Store the recovered records and the lines that stay unreadable under ``dest``; returns the records.

    A record has its file, the number of its first line, how many lines it takes (1 or 2) and the 16
    fields.  Two lines make a record if the first is unreadable alone and the second starts no record
    of its own.  Repeated records are kept, and accepted lines are never touched.
    """
    spark = lines.sparkSession
    rejected = malformed_rows(lines).select("source_file", "line_no", "line", quoted_fields(F.col("line")).alias("fields"))
    rejected = materialize(rejected.withColumn("alone", _readable("line", "fields")))
    rest = rejected.where("not alone")
    second = rest.where(~F.col("line").rlike(RECORD_START)).select("source_file", (F.col("line_no") - 1).alias("line_no"), F.col("line").alias("next"))
    pairs = rest.join(second, ["source_file", "line_no"]).select("source_file", "line_no", F.concat_ws("\n", "line", "next").alias("line"))
    pairs = pairs.withColumn("fields", quoted_fields(F.col("line"))).where(_readable("line", "fields"))
    single = rejected.where("alone").select("source_file", "line_no", F.lit(1).alias("line_count"), "fields")
    both = single.union(pairs.select("source_file", "line_no", F.lit(2).alias("line_count"), "fields"))
    named = [unquoted(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(LISTING_FIELDS)]
    both.select("source_file", "line_no", "line_count", *named).write.parquet(f"{dest}/recovered")
    recovered = read_recovered_listings(spark, dest)
    taken = recovered.select("source_file", F.explode(F.sequence(F.col("line_no"), F.col("line_no") + F.col("line_count") - 1)).alias("line_no"))
    rejected.join(taken, ["source_file", "line_no"], "left_anti").select("source_file", "line_no", "line").write.parquet(f"{dest}/unreadable")
    return recovered


def read_recovered_listings(spark: SparkSession, dest: str) -> DataFrame:
    """The records stored by ``recover_rejected_listings``."""
    return spark.read.parquet(f"{dest}/recovered")


def read_unreadable_lines(spark: SparkSession, dest: str) -> DataFrame:
    """source_file, line_no and line of the rejected lines that belong to no recovered record."""
    return spark.read.parquet(f"{dest}/unreadable")
