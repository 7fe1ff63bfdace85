"""Data-quality checks on listing keys and on the report pipeline."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.parsing import non_empty
from staylens.operators import reports as R
from staylens.operators.ingest import IngestResult, count_input_lines, read_listings


@F.pandas_udf(T.StringType())
def key_normal_form(keys: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then lower-cased."""
    return keys.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def neighborhood_spelling_variants(listings: DataFrame) -> DataFrame:
    """Neighborhood texts that differ only in case, surrounding spaces or accent encoding.

    Lines are first counted per exact text; the normal form is then computed
    on those few distinct texts only.
    """
    counts = R.count_by(listings, "neighborhood")
    normal = counts.withColumn("normal_form", key_normal_form("neighborhood"))
    # The window runs over distinct neighborhood texts sharing one normal form.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (
        normal.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("neighborhood", "normal_form", "listing_count")
    )


def reconcile_report_totals(spark: SparkSession, lines: DataFrame, ingest: IngestResult) -> DataFrame:
    """Check that the count reports and line counts account for every input and accepted line.

    ``ingest`` is a finished ingest run of ``lines``; the reports are computed
    from its stored listings table and compared with direct counts.
    """
    listings = read_listings(spark, ingest.path)
    totals = listings.agg(
        F.count(F.lit(1)).alias("accepted"),
        F.sum(F.when(non_empty("neighborhood"), 1).otherwise(0)).alias("with_neighborhood"),
        F.sum(F.when(non_empty("host_name"), 1).otherwise(0)).alias("with_host"),
    )

    def total(check: str, report: DataFrame) -> DataFrame:
        return report.agg(F.coalesce(F.sum("listing_count"), F.lit(0)).cast("long").alias("left")).select(
            F.lit(check).alias("check"), "left"
        )

    lefts = (
        total("neighborhood_counts", R.count_listings_by_neighborhood(listings))
        .unionByName(total("band_counts", R.count_listings_by_price_range(listings)))
        .unionByName(total("host_counts", R.count_listings_by_host(listings)))
        .unionByName(
            count_input_lines(lines).select(F.lit("line_counts").alias("check"), F.col("line_count").alias("left"))
        )
    )
    parsed = ingest.header_lines + ingest.accepted_lines + ingest.rejected_lines
    rights = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("neighborhood_counts").alias("check"), F.col("with_neighborhood").alias("right")),
                F.struct(F.lit("band_counts").alias("check"), F.col("accepted").alias("right")),
                F.struct(F.lit("host_counts").alias("check"), F.col("with_host").alias("right")),
                F.struct(F.lit("line_counts").alias("check"), F.lit(parsed).cast("long").alias("right")),
            )
        ).alias("c")
    ).select("c.check", F.col("c.right").cast("long").alias("right"))
    # Both sides hold one row per check.
    out = lefts.join(rights, "check")
    return out.withColumn("passed", F.col("left") == F.col("right"))
