"""Clusters of listings: re-posted units and geographic areas.

Re-posted units
    Two listing ids are linked when a line of each has the same host_id,
    the same name key (trimmed, inner white space collapsed) and coordinates
    within 0.001 in both latitude and longitude.  Coordinates are compared as
    exact decimals.  Candidate pairs come from a grid of 0.001-wide cells:
    points of one cell are always within range of each other, so a cell is
    linked as a star to its smallest id instead of pair by pair, and only
    points of adjacent cells are compared, as a semi-join that stops at the
    first match.  Clusters are the connected components of the links, found
    by iterative minimum-label propagation with a reliable checkpoint after
    each round.

Geographic areas
    k-means over the listings' latest coordinates (longitude scaled by the
    cosine of the latitude so that distances are roughly isotropic), with
    per-cluster supply and mean price.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import non_empty, price_double_or_null
from staylens.operators.components import connected_components
from staylens.operators.joins import materialize

CELL = 0.001
COORD_TYPE = "decimal(38,12)"


def name_key(name) -> F.Column:
    """The name with surrounding white space removed and inner runs collapsed to one space."""
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def _coord(text: str) -> F.Column:
    # A decimal number as the JVM reads it (surrounding white space and a d/f
    # suffix allowed), as an exact decimal; NaN and Infinity read as null,
    # which is harmless since they are never within range of anything.
    return F.regexp_replace(F.col(text), r"^\s+|[dDfF]?\s*$", "").try_cast(COORD_TYPE)


def unit_points(listings: DataFrame) -> DataFrame:
    """Distinct (listing id, host, name key, coordinates) points with their grid cell."""
    kept = listings.where(non_empty("id") & non_empty("host_id") & non_empty("name"))
    pts = kept.select(
        F.col("id").alias("listing_id"),
        "host_id",
        name_key(F.col("name")).alias("name_key"),
        _coord("latitude").alias("lat"),
        _coord("longitude").alias("lon"),
    ).distinct()
    # Filtering after the points are written keeps the coordinate reading out of the scan filter.
    pts = materialize(pts).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # Exact decimal arithmetic keeps every point of a cell within range of the others.
    per_degree = F.lit(round(1 / CELL))
    return pts.withColumn("cell_lat", F.floor(F.col("lat") * per_degree).cast("long")).withColumn(
        "cell_lon", F.floor(F.col("lon") * per_degree).cast("long")
    )


def unit_links(points: DataFrame) -> DataFrame:
    """Edges (a, b) between listing ids whose points link, enough to give the same components.

    * Points of one cell are within range of each other: each is linked to the
      cell's smallest id.
    * A cell sharing an edge with the point's cell lies in the same latitude row
      or longitude column, so one coordinate is always within range and the
      other only has to reach the neighbour's nearest extreme: a join with one
      row of extremes per cell decides it.
    * Only a corner neighbour needs the points themselves, found by a semi-join
      that stops at the first point in range.
    """
    group = ["host_id", "name_key", "cell_lat", "cell_lon"]
    cells = points.groupBy(*group).agg(
        F.min("listing_id").alias("rep"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    star = points.join(cells.select(*group, "rep"), group).select(
        F.col("listing_id").alias("a"), F.col("rep").alias("b")
    )
    delta = F.lit(CELL).cast(COORD_TYPE)

    def shifted(di: int, dj: int) -> DataFrame:
        return points.select(
            "listing_id", "host_id", "name_key", "lat", "lon",
            (F.col("cell_lat") + di).alias("t_lat"), (F.col("cell_lon") + dj).alias("t_lon"),
        )

    target = cells.withColumnRenamed("cell_lat", "t_lat").withColumnRenamed("cell_lon", "t_lon")
    keys = ["host_id", "name_key", "t_lat", "t_lon"]
    reaches = {
        (1, 0): F.col("min_lat") - F.col("lat") <= delta,
        (-1, 0): F.col("lat") - F.col("max_lat") <= delta,
        (0, 1): F.col("min_lon") - F.col("lon") <= delta,
        (0, -1): F.col("lon") - F.col("max_lon") <= delta,
    }
    edge_links = [
        shifted(di, dj).join(target, keys).where(cond).select(F.col("listing_id").alias("a"), F.col("rep").alias("b"))
        for (di, dj), cond in reaches.items()
    ]

    corners = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
    probe = points.select(
        "listing_id", "host_id", "name_key", "lat", "lon",
        F.explode(F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in corners])).alias("o"),
        "cell_lat", "cell_lon",
    ).select(
        "listing_id", "host_id", "name_key", "lat", "lon",
        (F.col("cell_lat") + F.col("o.di")).alias("t_lat"),
        (F.col("cell_lon") + F.col("o.dj")).alias("t_lon"),
    )
    q = points.select(
        F.col("host_id").alias("q_host"), F.col("name_key").alias("q_name"),
        F.col("cell_lat").alias("q_cl"), F.col("cell_lon").alias("q_cn"),
        F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"),
    )
    cond = (
        (probe.host_id == q.q_host)
        & (probe.name_key == q.q_name)
        & (probe.t_lat == q.q_cl)
        & (probe.t_lon == q.q_cn)
        & (F.abs(probe.lat - q.q_lat) <= delta)
        & (F.abs(probe.lon - q.q_lon) <= delta)
    )
    near = probe.join(q, cond, "left_semi")
    corner_links = near.join(target.select(*keys, "rep"), keys).select(
        F.col("listing_id").alias("a"), F.col("rep").alias("b")
    )
    edges = star
    for e in edge_links + [corner_links]:
        edges = edges.unionByName(e)
    return edges.where(F.col("a") != F.col("b")).distinct()


def relisted_unit_clusters(listings: DataFrame) -> DataFrame:
    """Listing ids that are re-posts of one unit, with the cluster's smallest id and size."""
    labels = connected_components(unit_links(unit_points(listings)), "a", "b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("listing_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def listing_location_clusters(listings: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Each listing id's geographic cluster (k-means), with the cluster's supply and mean price.

    A listing's position and price come from its line with the largest
    (source_file, line_no); listings without readable coordinates are left out.
    """
    kept = listings.where(non_empty("id"))
    latest = kept.groupBy(F.col("id").alias("listing_id")).agg(
        F.max_by(F.struct("latitude", "longitude", "price"), F.struct("source_file", "line_no")).alias("s")
    )
    pts = latest.select(
        "listing_id",
        price_double_or_null(F.col("s.latitude")).alias("latitude"),
        price_double_or_null(F.col("s.longitude")).alias("longitude"),
        price_double_or_null(F.col("s.price")).alias("price"),
    ).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
        & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    pts = materialize(pts.withColumn("x", F.col("longitude") * F.cos(F.radians("latitude"))))
    features = VectorAssembler(inputCols=["latitude", "x"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(features)
    assigned = model.transform(features).select("listing_id", "latitude", "longitude", "price", "cluster_id")
    finite = F.when(~F.isnan("price") & (F.abs("price") != F.lit(float("inf"))), F.col("price"))
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_listings"),
        F.avg(finite).alias("cluster_avg_price"),
        F.avg("latitude").alias("cluster_latitude"),
        F.avg("longitude").alias("cluster_longitude"),
    )
    # One row per cluster: k rows.
    return assigned.join(F.broadcast(stats), "cluster_id").select(
        "listing_id", "latitude", "longitude", "cluster_id", "cluster_latitude", "cluster_longitude",
        "cluster_listings", "cluster_avg_price",
    )
