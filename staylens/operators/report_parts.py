"""The five dashboard reports per snapshot date as sums that can be added up.

``report_parts`` turns listings into one small row per date, report and key.  Parts of
different files or batches are merged by adding their numbers, in any order, and
``reports_from_parts`` reads the finished reports from them.  A stream can therefore
keep the reports of a date without keeping its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens import schema as S
from staylens.functions.parsing import price_band, price_double_or_null, price_int_or_null

PARTS_DDL = "snapshot_date date, report string, key string, amount double, units bigint, unreadable bigint"
_KEYS = ("snapshot_date", "report", "key")
_MEANS = (S.AVG_PRICE_BY_NEIGHBORHOOD, S.AVG_PRICE_BY_ROOM_TYPE)


def _part(report: str, key: Column, price: Column | None = None, counted: Column | None = None) -> Column:
    """One listing's share in a report: a price to average, or a line to count whose price may have to be readable."""
    read = price if price is not None else counted
    unreadable = F.lit(0) if read is None else (read.isNull() & F.col("price").isNotNull()).cast("int")
    units = F.lit(1) if price is None else price.isNotNull().cast("int")
    amount = F.lit(None) if price is None else price
    return F.struct(
        F.lit(report).alias("report"), key.alias("key"), amount.cast("double").alias("amount"),
        units.cast("long").alias("units"), unreadable.cast("long").alias("unreadable"))


def report_parts(dated: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The parts of listings with a snapshot_date, added to ``earlier`` parts, in one pass and one shuffle.

    Listings with a landed_at pass on the newest one of each part.
    """
    landed = [c for c in dated.columns if c == "landed_at"]
    rows = dated.select(
        "snapshot_date", *landed, "neighborhood", "room_type", "host_name", "price",
        price_double_or_null("price").alias("decimal"), price_int_or_null("price").alias("whole"))
    parts = F.array(
        _part(S.AVG_PRICE_BY_NEIGHBORHOOD, F.col("neighborhood"), price=F.col("decimal")),
        _part(S.AVG_PRICE_BY_ROOM_TYPE, F.col("room_type"), price=F.col("whole")),
        _part(S.COUNT_BY_NEIGHBORHOOD, F.col("neighborhood")),
        _part(S.COUNT_BY_PRICE_RANGE, price_band("whole"), counted=F.col("whole")),
        _part(S.TOP_HOSTS, F.col("host_name")),
    )
    flat = rows.select("snapshot_date", *landed, F.inline(parts))
    # A line without a band still tells that its price can't be read.
    kept = flat.where((F.col("key") != "") | (F.col("report") == S.COUNT_BY_PRICE_RANGE))
    return merge_parts(kept if earlier is None else kept.unionByName(earlier, allowMissingColumns=True))


def merge_parts(parts: DataFrame) -> DataFrame:
    """Add up the parts of the same date, report and key; of their landed_at, if they have one, the newest stays."""
    landed = [F.max(c).alias(c) for c in parts.columns if c == "landed_at"]
    return parts.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in ("amount", "units", "unreadable")], *landed)


def reports_from_parts(parts: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(snapshot_date, report, key, value) of merged parts.

    A report that met an unreadable price on a date has no rows for that date.
    """
    value = F.when(F.col("report").isin(*_MEANS), F.try_divide("amount", F.col("units"))).otherwise(F.col("units"))
    columns = [*_KEYS, value.cast("double").alias("value")]
    failed = F.sum("unreadable").over(Window.partitionBy("snapshot_date", "report"))
    hosts = F.col("report") == S.TOP_HOSTS
    others = parts.where(~hosts).withColumn("failed", failed).where((F.col("failed") == 0) & F.col("key").isNotNull())
    order = Window.partitionBy("snapshot_date").orderBy(F.col("units").desc(), F.col("key").asc())
    top = parts.where(hosts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return others.select(*columns).unionByName(top.select(*columns))
