"""Reading raw listing CSV files as text: one row per physical line.

``read_listing_files`` returns the shape of the ``listing_lines`` table
(source_file, line_no, line) straight from files on storage, keeping header
lines, blank lines and repeated lines.  Spark splits large files across
tasks, so line numbers are assigned without gathering a file in one task:

1. every row gets an id that increases along its split
   (``monotonically_increasing_id``) and is stored with it, since a second scan
   of the files could split them elsewhere;
2. one row per split (file, split start) holds its line count and first id;
3. a window over that small table, per file and ordered by split start, gives
   each split's offset: the lines in the splits before it;
4. a row's line number is its split's offset plus its position in the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.joins import join_small, materialize


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as (source_file, line_no, line) with null numbers.

    For jobs that don't look at line numbers: nothing is stored and the files are read once.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def read_listing_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of every text file under ``path`` as (source_file, line_no, line).

    ``source_file`` is the file's path relative to ``root`` (default: ``path``),
    so files keep the names they had in their landing folder.  Fails if the
    path is missing.
    """
    base = (root or path).rstrip("/") + "/"
    raw = materialize(spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    ))
    splits = raw.groupBy("_path", "_split").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    # One row per split: the window sees the splits of one file, never its lines.
    before = F.sum("_lines").over(
        Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("_path", "_split", "_first_id", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = join_small(raw, offsets, ["_path", "_split"])
    line_no = F.col("_offset") + F.col("_id") - F.col("_first_id") + 1
    source = F.regexp_replace(F.col("_path"), "^(file:)?/*", "/")
    rel_base = F.regexp_replace(F.lit(base), "^(file:)?/*", "/")
    relative = F.when(F.startswith(source, rel_base), F.substring(source, F.length(rel_base) + 1, 1 << 30)).otherwise(source)
    return numbered.select(relative.alias("source_file"), line_no.cast("long").alias("line_no"), "line")
