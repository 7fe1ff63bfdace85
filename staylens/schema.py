"""Names and constants shared by every job.

The listing files are positional CSV: field meaning depends only on position,
so the 16 names below are what the parser and the reports agree on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 listing fields, by position in a data line.
LISTING_FIELDS: tuple[str, ...] = (
    "id",
    "name",
    "host_id",
    "host_name",
    "neighborhood",
    "sub_neighborhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "host_listings_count",
    "availability_365",
)
FIELD_COUNT = len(LISTING_FIELDS)

# A line starting with these two characters (case-sensitive) is a header line.
HEADER_PREFIX = "id"

# Price bands of the price-range report: label and inclusive upper bound.
# The last band has no upper bound and starts above the previous bound.
PRICE_BANDS: tuple[tuple[str, int | None], ...] = (
    ("0-50", 50),
    ("51-100", 100),
    ("101-200", 200),
    ("200+", None),
)

# Folder names of the five dashboard reports, in display order.
AVG_PRICE_BY_NEIGHBORHOOD = "avg_price_by_neighborhood"
AVG_PRICE_BY_ROOM_TYPE = "avg_price_by_room_type"
COUNT_BY_NEIGHBORHOOD = "count_listings_by_neighborhood"
COUNT_BY_PRICE_RANGE = "count_listings_by_price_range"
TOP_HOSTS = "top_hosts_by_listings"
REPORTS: tuple[str, ...] = (
    AVG_PRICE_BY_NEIGHBORHOOD,
    AVG_PRICE_BY_ROOM_TYPE,
    COUNT_BY_NEIGHBORHOOD,
    COUNT_BY_PRICE_RANGE,
    TOP_HOSTS,
)

# Number of hosts kept by the top-hosts report.
TOP_K = 10

LISTING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in LISTING_FIELDS]
)

LISTINGS_DDL = "source_file string, line_no bigint, " + ", ".join(f"{n} string" for n in LISTING_FIELDS)

REPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
