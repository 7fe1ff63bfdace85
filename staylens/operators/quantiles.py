"""Exact and approximate price quantiles, and outlier flags by median absolute deviation.

Exact quantiles use Spark's ``percentile`` aggregate, whose partial buffer is
a map from price to count: each task ships one entry per distinct price
and group, not its rows, so a neighborhood holding a third of all lines is
still merged from small partial results.  Approximate quantiles use
``percentile_approx`` with an accuracy of 10,000 (rank error 0.01%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import non_empty, parse_price_int
from staylens.operators.joins import join_small, materialize

QUARTILES = [0.25, 0.5, 0.75, 0.9]
APPROX_ACCURACY = 10_000


def _priced(listings: DataFrame, key: str) -> DataFrame:
    kept = listings.where(non_empty(key))
    return kept.select(key, parse_price_int("price").alias("price"), "source_file", "line_no")


def median_price_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Exact median whole-number price per neighborhood (mean of the two middle values)."""
    priced = _priced(listings, "neighborhood")
    return priced.groupBy("neighborhood").agg(
        F.percentile("price", 0.5).alias("median_price"),
        F.count(F.lit(1)).alias("listing_count"),
    )


def price_quantiles_by_room_type(listings: DataFrame) -> DataFrame:
    """Exact quartiles, 90th percentile, minimum and maximum price per room type.

    Quantile q sits at position (n-1)q of the sorted prices, interpolated
    linearly between its neighbours.
    """
    priced = _priced(listings, "room_type")
    q = F.percentile("price", QUARTILES)
    out = priced.groupBy("room_type").agg(
        q.alias("q"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    return out.select(
        "room_type",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        "min_price",
        "max_price",
    )


def approx_median_price_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Median price per neighborhood within a 0.01% rank error; exact line counts."""
    priced = _priced(listings, "neighborhood")
    return priced.groupBy("neighborhood").agg(
        F.percentile_approx("price", 0.5, APPROX_ACCURACY).alias("approx_median"),
        F.count(F.lit(1)).alias("listing_count"),
    )


def approx_price_quantiles_by_room_type(listings: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile per room type within a 0.01% rank error."""
    priced = _priced(listings, "room_type")
    q = F.percentile_approx("price", QUARTILES, APPROX_ACCURACY)
    out = priced.groupBy("room_type").agg(q.alias("q"))
    return out.select(
        "room_type", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]
    )


def flag_price_outliers(listings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Lines whose price is more than ``threshold`` median absolute deviations from the median.

    Median m and deviation d are per neighborhood.  Both depend only on the
    multiset of prices, so they are computed from a histogram of (neighborhood,
    price) counts; the lines are then read once more and joined with the
    per-neighborhood statistics.  When d is 0 every price different from m is
    flagged.
    """
    priced = _priced(listings, "neighborhood").where(F.col("price").isNotNull())
    # One row per (neighborhood, distinct price): computed once, read three times.
    hist = materialize(priced.groupBy("neighborhood", "price").agg(F.count(F.lit(1)).alias("n")))
    med = hist.groupBy("neighborhood").agg(F.percentile("price", 0.5, F.col("n")).alias("median_price"))
    dev = hist.join(med, "neighborhood").select(
        "neighborhood", F.abs(F.col("price") - F.col("median_price")).alias("dev"), "n"
    )
    mad = dev.groupBy("neighborhood").agg(F.percentile("dev", 0.5, F.col("n")).alias("mad"))
    stats = med.join(mad, "neighborhood")
    dist = F.abs(F.col("price") - F.col("median_price"))
    far = F.when(F.col("mad") == 0, F.col("price") != F.col("median_price")).otherwise(
        dist > threshold * F.col("mad")
    )
    return join_small(priced, stats, "neighborhood").where(far).select(
        "source_file", "line_no", "neighborhood", "price", "median_price", "mad"
    )
