"""Dashboard reports and their finer-grained companions.

Every function takes accepted listings (text fields, as produced by
``accepted_listings`` or read from a stored listings table) and returns a
small aggregated DataFrame.  Keys are compared exactly and an empty or null
key leaves a row out of that report only.  Each grouped report is a single
hash aggregation with a map-side partial phase, so a key holding a large
share of the rows never concentrates raw rows in one task.

Prices stay text in the listings table and each report reads them with its
own rule: the decimal rule for the neighborhood means, the whole-number
rule for the room-type means and the price bands.  A price that its rule
cannot read fails the report (only reports that read the price).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    non_empty,
    parse_price_double,
    parse_price_int,
    price_band,
    price_double_or_null,
    price_int_or_null,
)
from staylens.operators.ranking import rank_rows
from staylens.schema import TOP_K


def drop_empty_keys(listings: DataFrame, *keys: str) -> DataFrame:
    """Rows whose key columns are all non-empty; a null key counts as empty."""
    cond = None
    for k in keys:
        c = non_empty(k)
        cond = c if cond is None else cond & c
    return listings.where(cond)



def mean_price_by(listings: DataFrame, *keys: str, whole_number: bool = False) -> DataFrame:
    """Unrounded mean price and line count per key.

    With ``whole_number`` the price is read by the whole-number rule and summed
    as a 64-bit integer, so the sum is exact; otherwise it is read as a
    decimal number.  The price is read once, in its own projection.
    """
    if whole_number:
        price = parse_price_int("price").cast("long")
    else:
        price = parse_price_double("price")
    priced = drop_empty_keys(listings, *keys).select(*keys, price.alias("_p"))
    return priced.groupBy(*keys).agg(
        (F.sum("_p") / F.count("_p")).alias("avg_price"), F.count(F.lit(1)).alias("listing_count")
    )


def _banded(listings: DataFrame, *keys: str) -> DataFrame:
    # Lines without a price have no band; the price is read once before banding.
    priced = listings.where(F.col("price").isNotNull()).select(*keys, parse_price_int("price").alias("_p"))
    return priced.select(*keys, price_band("_p").alias("price_range"))


def count_by(listings: DataFrame, *keys: str) -> DataFrame:
    """Number of lines per key; the price is never read."""
    return drop_empty_keys(listings, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("listing_count"))


def avg_price_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Mean price per neighborhood, price read as a decimal number."""
    return mean_price_by(listings, "neighborhood").select("neighborhood", "avg_price")


def avg_price_by_room_type(listings: DataFrame) -> DataFrame:
    """Mean price per room type, price read as a whole number."""
    return mean_price_by(listings, "room_type", whole_number=True).select("room_type", "avg_price")


def count_listings_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Number of lines per neighborhood."""
    return count_by(listings, "neighborhood")


def label_price_range(listings: DataFrame) -> DataFrame:
    """Every line with its whole-number price and price band."""
    priced = listings.select("source_file", "line_no", parse_price_int("price").alias("price"))
    return priced.withColumn("price_range", price_band("price"))


def count_listings_by_price_range(listings: DataFrame) -> DataFrame:
    """Number of lines per price band; bands without lines are absent."""
    return _banded(listings).groupBy("price_range").agg(F.count(F.lit(1)).alias("listing_count"))


def count_listings_by_host(listings: DataFrame) -> DataFrame:
    """Number of lines per host name; hosts sharing a name merge."""
    return count_by(listings, "host_name")


def _host_order():
    return [F.col("listing_count").desc(), F.col("host_name").asc()]


def top_hosts_by_listings(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k host names with the most lines, ranked; ties go to the smaller name.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition, never a full sort.
    """
    top = count_listings_by_host(listings).orderBy(*_host_order()).limit(k)
    w = Window.orderBy(*_host_order())
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(w))


def sort_hosts_by_listings(listings: DataFrame) -> DataFrame:
    """All host names by number of lines, highest first, with a unique rank."""
    return rank_rows(count_listings_by_host(listings), _host_order(), "rank")


def avg_price_by_neighborhood_and_room_type(listings: DataFrame) -> DataFrame:
    """Mean price (decimal rule) and line count per (neighborhood, room type)."""
    return mean_price_by(listings, "neighborhood", "room_type")


def avg_price_by_sub_neighborhood(listings: DataFrame) -> DataFrame:
    """Mean price (decimal rule) and line count per (neighborhood, sub-neighborhood)."""
    return mean_price_by(listings, "neighborhood", "sub_neighborhood")


def count_listings_by_neighborhood_and_price_range(listings: DataFrame) -> DataFrame:
    """Lines per (neighborhood, price band)."""
    banded = _banded(drop_empty_keys(listings, "neighborhood"), "neighborhood")
    return banded.groupBy("neighborhood", "price_range").agg(F.count(F.lit(1)).alias("listing_count"))


def room_type_share_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Share of each room type among the lines of each neighborhood."""
    counts = count_by(listings, "neighborhood", "room_type")
    # The window runs over the aggregated pairs: a few rows per neighborhood.
    total = F.sum("listing_count").over(Window.partitionBy("neighborhood"))
    return counts.withColumn("share", F.col("listing_count") / total)


def top_hosts_by_neighborhood(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k host names with the most lines within each neighborhood, ranked.

    The rank filter lets Spark keep only k rows per neighborhood in each
    partition before the shuffle, so no neighborhood's host list is gathered
    in full.
    """
    counts = count_by(listings, "neighborhood", "host_name")
    w = Window.partitionBy("neighborhood").orderBy(*_host_order())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_hosts_by_host_id(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k host ids with the most lines, ranked, with their most frequent name.

    Ties in count go to the smaller host id; the name is the most frequent
    non-empty host_name of that id, ties to the smallest, null if none.
    """
    kept = drop_empty_keys(listings, "host_id")
    order = [F.col("listing_count").desc(), F.col("host_id").asc()]
    top = kept.groupBy("host_id").agg(F.count(F.lit(1)).alias("listing_count")).orderBy(*order).limit(k)
    # The window runs over the k kept rows.
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    names = (
        kept.where(non_empty("host_name"))
        .join(F.broadcast(top.select("host_id")), "host_id", "left_semi")  # k rows
        .groupBy("host_id", "host_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host_id")
        .agg(F.min_by("host_name", F.struct(-F.col("n"), F.col("host_name"))).alias("host_name"))
    )
    return top.join(F.broadcast(names), "host_id", "left").select(
        "host_id", "host_name", "listing_count", "rank"
    )


def host_name_collisions(listings: DataFrame) -> DataFrame:
    """Host names used by two or more host ids, which name-based reports merge."""
    kept = drop_empty_keys(listings, "host_name", "host_id")
    per_id = kept.groupBy("host_name", "host_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("host_name")
        .agg(F.count(F.lit(1)).alias("host_id_count"), F.sum("n").alias("listing_count"))
        .where(F.col("host_id_count") >= 2)
    )


def price_token_outcomes(listings: DataFrame) -> DataFrame:
    """How each line's price text reads under the whole-number and decimal rules."""
    return listings.select(
        "source_file",
        "line_no",
        F.col("price").alias("price_text"),
        price_int_or_null("price").alias("price_int"),
        price_double_or_null("price").alias("price_double"),
    )


def count_listings_by_room_type(listings: DataFrame) -> DataFrame:
    """Number of lines per room type, the count companion of the room-type mean."""
    return count_by(listings, "room_type")


def availability_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Mean days available in the next year, and the share of fully booked lines, per neighborhood.

    availability_365 is read by the whole-number rule; lines whose value is not
    a whole number between 0 and 365 are counted in listing_count but left out
    of the mean and the share.
    """
    days = price_int_or_null("availability_365")
    kept = drop_empty_keys(listings, "neighborhood").select(
        "neighborhood", F.when(days.between(0, 365), days).alias("_d")
    )
    return kept.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count("_d").alias("rated_lines"),
        F.avg("_d").alias("avg_available_days"),
        (F.sum(F.when(F.col("_d") == 0, 1).otherwise(0)) / F.count("_d")).alias("fully_booked_share"),
    )
