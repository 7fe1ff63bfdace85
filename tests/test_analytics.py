"""Jobs without result SQL, checked against brute force, exact answers or held-out accuracy."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.functions.parsing import price_int_or_null
from staylens.operators import clusters as C
from staylens.operators import ingest as I
from staylens.operators import quantiles as Q
from staylens.operators import sketches as K
from staylens.sources import tables


@pytest.fixture(scope="module")
def accepted(spark, data_root):
    return I.accepted_listings(tables.listing_lines(spark, f"{data_root}/sf0.01")).cache()


def _rank_ok(values, estimate, q, eps=0.01):
    xs = sorted(values)
    n = len(xs)
    positions = [i + 1 for i, x in enumerate(xs) if x == estimate]
    return any(abs(i - q * n) <= max(eps * n, 1) for i in positions)


def test_approx_quantiles_within_rank_error(accepted):
    prices = defaultdict(list)
    for r in accepted.where("room_type <> ''").select("room_type", price_int_or_null("price").alias("p")).collect():
        prices[r.room_type].append(r.p)
    for r in Q.approx_price_quantiles_by_room_type(accepted).collect():
        vals = [r.p25, r.p50, r.p75, r.p90]
        assert vals == sorted(vals)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], vals):
            assert _rank_ok(prices[r.room_type], v, q), (r.room_type, q)


def test_approx_median_within_rank_error(accepted):
    prices = defaultdict(list)
    for r in accepted.where("neighborhood <> ''").select("neighborhood", price_int_or_null("price").alias("p")).collect():
        prices[r.neighborhood].append(r.p)
    rows = Q.approx_median_price_by_neighborhood(accepted).collect()
    assert {r.neighborhood for r in rows} == set(prices)
    for r in rows:
        assert r.listing_count == len(prices[r.neighborhood])
        assert _rank_ok(prices[r.neighborhood], r.approx_median, 0.5)


def test_approx_distinct_hosts_within_five_percent(accepted):
    exact = {r.neighborhood: r.n for r in accepted.where("neighborhood <> '' and host_id <> ''")
             .groupBy("neighborhood").agg(F.countDistinct("host_id").alias("n")).collect()}
    got = {r.neighborhood: r.distinct_hosts for r in K.approx_distinct_hosts_by_neighborhood(accepted).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_hosts_bounds(accepted):
    counts = Counter(r.host_name for r in accepted.where("host_name <> ''").select("host_name").collect())
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[:10][-1]
    rows = K.approx_top_hosts(accepted).collect()
    names = {r.host_name for r in rows}
    assert len(rows) <= 10
    for name, c in counts.items():
        if c > c10 + 0.001 * n:
            assert name in names
    for r in rows:
        assert counts[r.host_name] >= c10 - 0.001 * n
        assert abs(r.est_count - counts[r.host_name]) <= 0.001 * n
    ordered = sorted(rows, key=lambda r: (-r.est_count, r.host_name))
    assert [r.rank for r in ordered] == list(range(1, len(rows) + 1))


def test_misra_gries_is_exact_below_capacity_and_bounded_above(spark):
    # Made-up host names: one heavy name among many light ones.
    names = ["heavy"] * 500 + [f"light{i}" for i in range(2000)]
    df = spark.createDataFrame([(n,) for n in names], "host_name string").repartition(4)
    rows = {r.host_name: r.est_count for r in K.approx_top_hosts(df, k=3, counters=64).collect()}
    assert "heavy" in rows and 500 - len(names) / 65 <= rows["heavy"] <= 500


def test_sample_size_and_membership(accepted):
    n = accepted.count()
    sample = K.sample_listings(accepted, seed=11)
    rows = sample.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    keys = [(r.source_file, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    assert sample.join(accepted, list(accepted.columns), "left_anti").count() == 0
    again = K.sample_listings(accepted, seed=11).collect()
    assert sorted(again) == sorted(rows)


def _brute_force_clusters(rows):
    """Connected components by comparing every pair of points of one host and title."""
    points = defaultdict(set)
    for r in rows:
        try:
            lat, lon = Decimal(r.latitude.strip()), Decimal(r.longitude.strip())
        except Exception:
            continue
        if not lat.is_finite() or not lon.is_finite():
            continue
        points[(r.host_id, " ".join(r.name.split()))].add((r.id, lat, lon))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pts in points.values():
        pts = sorted(pts)
        for i, (a, la, oa) in enumerate(pts):
            for b, lb, ob in pts[i + 1:]:
                if a != b and abs(la - lb) <= Decimal("0.001") and abs(oa - ob) <= Decimal("0.001"):
                    parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def test_relisted_clusters_match_brute_force_on_built_rows(spark):
    # Made-up listings: a chain of three re-posts, an exact 0.001 step, a
    # different host, a title with doubled spaces and an unreadable coordinate.
    rows = [
        ("1", "Sunny loft", "h1", "40.00000", "-73.00000"),
        ("2", "Sunny  loft ", "h1", "40.00090", "-73.00000"),
        ("3", "Sunny loft", "h1", "40.00180", "-73.00050"),
        ("4", "Sunny loft", "h2", "40.00000", "-73.00000"),
        ("5", "Sunny loft", "h1", "40.00500", "-73.00000"),
        ("6", "Sunny loft", "h1", "40.00600", "-73.00000"),
        ("7", "Sunny loft", "h1", "abc", "-73.00000"),
        ("8", "Dark den", "h3", "40.10000", "-73.20000"),
        ("9", "Dark den", "h3", "40.10100", "-73.20100"),
        ("10", "Dark den", "h3", "40.10201", "-73.20000"),
    ]
    cols = ["id", "name", "host_id", "latitude", "longitude"]
    df = spark.createDataFrame(rows, cols).withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(1))
    got = {r.listing_id: (r.cluster_id, r.cluster_size) for r in C.relisted_unit_clusters(df).collect()}
    want = _brute_force_clusters(df.collect())
    assert got == want
    assert got["1"] == ("1", 3) and got["5"] == ("5", 2) and got["8"] == ("8", 2) and "10" not in got


def test_relisted_clusters_match_brute_force_on_tables(spark, data_root):
    listings = I.accepted_listings(tables.listing_lines(spark, f"{data_root}/sf0.001"))
    kept = listings.where("id <> '' and host_id <> '' and name <> ''").collect()
    got = {r.listing_id: (r.cluster_id, r.cluster_size) for r in C.relisted_unit_clusters(listings).collect()}
    assert got == _brute_force_clusters(kept)


def test_location_clusters_cover_listings(spark, data_root):
    out = jobs.listing_location_clusters(spark, f"{data_root}/sf0.001")
    rows = out.collect()
    ids = [r.listing_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    sizes = Counter(r.cluster_id for r in rows)
    assert all(sizes[r.cluster_id] == r.cluster_listings for r in rows)


@pytest.mark.parametrize("spread", [40, 160])
def test_relisted_clusters_match_brute_force_on_random_points(spark, spread):
    import random

    rng = random.Random(spread)
    rows = []
    for i in range(400):
        host = rng.choice(["h1", "h2"])
        title = rng.choice(["Loft", "Loft ", "Studio"])
        # Made-up coordinates on a 0.0001 grid inside a few 0.001 cells, so
        # boundaries, exact 0.001 steps and corners all occur.
        lat = f"{40 + rng.randrange(0, spread) / 10000:.4f}"
        lon = f"{-73 - rng.randrange(0, spread) / 10000:.4f}"
        rows.append((str(1000 + i), title, host, lat, lon))
    cols = ["id", "name", "host_id", "latitude", "longitude"]
    df = spark.createDataFrame(rows, cols).withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(1))
    got = {r.listing_id: (r.cluster_id, r.cluster_size) for r in C.relisted_unit_clusters(df).collect()}
    want = _brute_force_clusters(df.collect())
    assert got == want
    assert len({c for c, _ in want.values()}) > 1
