"""Removing boilerplate lines that appear on many distinct sites.

A HyperLogLog sketch of sites per line hash, merged by aggregation, estimates
how far each line has spread.  Lines well above the threshold are boilerplate;
lines near it get an exact distinct count.  They go from every document, however
little is left of it.  Lines that spread only because a whole document was copied
stay in the copies, which are left to deduplication of whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import materialize

MIN_SITES = 8
# Registers of a sketch as a power of two: a standard error of about 6.5 %.
SKETCH_BITS = 8
# Estimates within this share of the threshold are checked exactly; four standard errors.
NEAR = 0.26
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _bare(line):
    return F.btrim(line, F.lit(WHITE_SPACE))


def _filled(text):
    """The lines of a text that aren't blank, without white space at their ends."""
    return F.filter(F.transform(F.split(text, "\n"), _bare), lambda x: x != "")


def _body_key(filled):
    """Identifies a text by the sequence of its lines: copies have the same, and lose the same lines."""
    return F.struct(F.xxhash64(filled).alias("a"), F.hash(filled).alias("b"), F.size(filled).alias("n"))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """line_key of every line found on at least ``min_sites`` distinct sites; ``lines`` holds line_key and site."""
    sites = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    sites = materialize(sites.where(F.col("sites") >= min_sites * (1 - NEAR)))
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = lines.join(sites.where(~sure).select("line_key"), "line_key", "left_semi")
    exact = near.groupBy("line_key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return sites.where(sure).select("line_key").union(exact.select("line_key"))


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The input's rows and columns, with lines removed from ``text`` that many sites share.

    ``source`` names a document's site; null sources count as one site.  Lines are
    compared without white space at their ends, and blank lines stay.  A text that
    stands in several documents loses only lines that as many other texts hold too; any
    other text loses all its shared lines, even if nothing is left.  Null and
    empty texts pass unchanged, repeated rows lose the same lines, and an empty
    table gives an empty table.
    """
    lines = docs.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), _filled(F.col("text")).alias("filled"))
    lines = lines.select("site", _body_key(F.col("filled")).alias("body"), F.posexplode("filled").alias("at", "line"))
    lines = materialize(lines.select("body", "site", "at", F.xxhash64("line").alias("line_key")))
    found = lines.join(spread_lines(lines, min_sites), "line_key", "left_semi")
    # One row for each place in a text, with the number of documents that hold the text.
    places = materialize(found.groupBy("body", "at").agg(F.first("line_key").alias("line_key"), F.count("*").alias("docs")))
    copied = F.col("docs") > 1
    carried = spread_lines(places.select("line_key", F.col("body.a").alias("site")), min_sites)
    gone = places.where(~copied).select("body", "at").union(
        places.where(copied).join(carried, "line_key", "left_semi").select("body", "at"))
    marked = gone.groupBy("body").agg(F.collect_list("at").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("filled", _filled(F.col("doc.text")))
    rows = rows.select("doc", _body_key(F.col("filled")).alias("body")).join(marked, "body", "left").select(
        "doc", "gone", F.when(F.col("gone").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    rows = rows.withColumn("filled", F.when(F.col("gone").isNotNull(), F.filter(every, lambda i: _bare(F.get("lines", i)) != "")))
    stay = F.sort_array(F.array_except(every, F.transform("gone", lambda i: F.get("filled", i))))
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    new_text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)
    return rows.select(*(new_text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
