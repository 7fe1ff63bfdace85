"""Results must not depend on how rows are partitioned or on which join strategy runs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators.joins import join_small
from staylens.operators.ranking import rank_rows


def test_rank_rows_across_many_partitions(spark):
    # Made-up host counts with ties, spread over many partitions.
    rows = [(f"h{i % 97:03d}-{i}", (i * 7919) % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "host_name string, listing_count long").repartition(17)
    order = [F.col("listing_count").desc(), F.col("host_name").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_rows(df, order, "rank")
        got = {r.host_name: r.rank for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {r.host_name: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))


def test_join_small_gives_the_same_rows_with_and_without_broadcast(spark):
    big = spark.createDataFrame([(i % 10, i) for i in range(500)], "k int, v int")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(0, 10, 2)] + [(None, "null key")], "k int, name string")
    broadcast = join_small(big, small, "k")
    shuffled = join_small(big, small, "k", max_rows=0)
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == 250


def test_join_small_respects_broadcasts_turned_off(spark):
    big = spark.createDataFrame([(i % 10, i) for i in range(100)], "k int, v int")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(10)], "k int, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_small(big, small, "k", materialize_small=False)
        assert "BroadcastExchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
