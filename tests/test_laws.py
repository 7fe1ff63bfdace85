"""Laws that tie the jobs together, and plans that must stay scalable."""

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators import ingest as I
from staylens.operators import reports as R
from staylens.sources import tables


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_line_counts_add_up(spark, root):
    lines = tables.listing_lines(spark, root)
    total = I.count_input_lines(lines).first().line_count
    headers = lines.where(F.col("line").startswith("id")).count()
    assert headers + I.malformed_rows(lines).count() + I.accepted_listings(lines).count() == total
    quality = I.ingest_quality_by_file(lines).agg(F.sum("line_count"), F.sum("rejected_lines")).first()
    assert quality[0] == total and quality[1] == I.malformed_rows(lines).count()


def test_report_totals_reconcile(spark, root):
    assert all(r.passed for r in jobs.reconcile_report_totals(spark, root).collect())


def test_band_counts_sum_to_accepted_lines(spark, root):
    listings = I.accepted_listings(tables.listing_lines(spark, root))
    total = R.count_listings_by_price_range(listings).agg(F.sum("listing_count")).first()[0]
    assert total == listings.count()
    labelled = R.label_price_range(listings).groupBy("price_range").count()
    assert sorted(labelled.collect()) == sorted(R.count_listings_by_price_range(listings).collect())


def test_cross_table_sums_to_neighborhood_counts(spark, root):
    listings = I.accepted_listings(tables.listing_lines(spark, root))
    cross = R.count_listings_by_neighborhood_and_price_range(listings).groupBy("neighborhood").agg(
        F.sum("listing_count").alias("listing_count"))
    assert sorted(cross.collect()) == sorted(R.count_listings_by_neighborhood(listings).collect())


def test_repartitioning_changes_no_count(spark, root):
    lines = tables.listing_lines(spark, root)
    a = R.count_listings_by_host(I.accepted_listings(lines)).collect()
    b = R.count_listings_by_host(I.accepted_listings(lines.repartition(13))).collect()
    assert sorted(a) == sorted(b)


def test_turnover_law(spark, root):
    rows = sorted(jobs.listing_turnover_by_snapshot(spark, root).collect())
    for prev, cur in zip(rows, rows[1:]):
        assert cur.active == prev.active + cur.added - cur.removed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, root, scratch):
    lines = tables.listing_lines(spark, root)
    result = I.ingest_listings(lines, scratch)
    listings = I.read_listings(spark, result.path)
    plan = _plan(R.avg_price_by_room_type(listings))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<room_type:string,price:string>" in plan
    assert plan.count("Exchange") == 1
    assert "TakeOrderedAndProject" in _plan(R.count_listings_by_host(listings).orderBy(F.desc("listing_count")).limit(10))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, root):
    listings = I.accepted_listings(tables.listing_lines(spark, root))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(R.top_hosts_by_neighborhood(listings))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_ingest_reads_the_lines_once_without_a_shuffle(spark, root, scratch):
    lines = tables.listing_lines(spark, root)
    result = I.ingest_listings(lines, f"{scratch}/ingest")
    assert result.input_lines == result.header_lines + result.accepted_lines + result.rejected_lines
    # Parsing is one scan and no exchange: every line is handled where it is read.
    plan = _plan(I.accepted_listings(lines))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_spread_leaves_inputs_with_enough_splits_alone(spark):
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism + 3).withColumn("k", F.col("id"))
    assert tables.spread(df, "k") is df
    small = spark.range(0, 1000, numPartitions=1).withColumn("k", F.col("id"))
    spread = tables.spread(small, "k")
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
