"""Approximate answers in bounded memory: distinct counts, heavy hitters and samples.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, far inside a 5% error budget.
* The most frequent host names use the Misra-Gries summary: each partition
  streams its Arrow batches through at most ``counters`` counters, so memory
  per task is bounded whatever the number of distinct names, and the
  per-partition summaries are merged by a small aggregation.  Every estimate
  undercounts by at most N / (counters + 1).
* Samples are independent Bernoulli draws per line, repeatable by seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import non_empty
from staylens.schema import TOP_K

DISTINCT_RSD = 0.01
HEAVY_HITTER_COUNTERS = 4096


def approx_distinct_hosts_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Estimated distinct host ids per neighborhood."""
    kept = listings.where(non_empty("neighborhood") & non_empty("host_id"))
    return kept.groupBy("neighborhood").agg(
        F.approx_count_distinct("host_id", DISTINCT_RSD).alias("distinct_hosts")
    )


def approx_distinct_listings_by_snapshot(dated: DataFrame) -> DataFrame:
    """Estimated distinct listing ids per snapshot date."""
    kept = dated.where(non_empty("id"))
    return kept.groupBy("snapshot_date").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_listings")
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["host_name"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count and keep positives.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"host_name": summary.index.astype(object), "est_count": summary.values})

    return summarize


def approx_top_hosts(listings: DataFrame, k: int = TOP_K, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Estimated k most frequent host names with approximate counts and rank."""
    names = listings.where(non_empty("host_name")).select("host_name")
    summaries = names.mapInPandas(_misra_gries(counters), "host_name string, est_count long")
    merged = summaries.groupBy("host_name").agg(F.sum("est_count").alias("est_count"))
    order = [F.col("est_count").desc(), F.col("host_name").asc()]
    top = merged.orderBy(*order).limit(k)
    # The window runs over the k kept rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def sample_listings(listings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction``; repeatable by seed."""
    return listings.sample(withReplacement=False, fraction=fraction, seed=seed)
