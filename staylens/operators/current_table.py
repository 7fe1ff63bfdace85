"""The current-listings table on storage: one row per listing id, updated in place of being rebuilt.

Listings are dealt into buckets by a hash of their id.  A merge reads and writes
only the buckets that hold an updated listing and publishes them as a new version;
its manifest says in which version each bucket was last written.  A version appears
whole or not at all, so a merge that was stopped can simply be made again.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import Intermediates
from staylens.operators.snapshots import STATE_COLUMNS, empty_state, merge_listing_state, snapshot_states, state_rows
from staylens.sources import storage
from staylens.sources.published import publish_once

# Buckets of a new table.  Each is written by one task, so large tables want one for every 128 MB.
BUCKETS = 16
_MANIFEST = "_buckets.json"


def _folder(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/version={version:08d}"


def _latest(spark: SparkSession, table_dir: str) -> tuple[int, dict]:
    """The newest version and its manifest; 0 and an empty one for a new table."""
    names = [n for n in storage.list_names(spark, table_dir) if n.startswith("version=")]
    if not names:
        return 0, {"buckets": None, "written": {}}
    return int(names[-1].removeprefix("version=")), json.loads(storage.read_text_file(spark, f"{table_dir}/{names[-1]}/{_MANIFEST}"))


def _read(spark: SparkSession, table_dir: str, written: dict[str, int]) -> DataFrame:
    paths = [f"{_folder(table_dir, version)}/bucket={bucket}" for bucket, version in written.items()]
    empty = empty_state(spark)
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def merge_into_table(spark: SparkSession, updates: DataFrame, table_dir: str, version: int | None = None, buckets: int = BUCKETS) -> bool:
    """Merge rows in table shape into the stored table; False if ``version`` (by default the next) exists already.

    ``updates`` may hold any number of snapshots and files at once.  They are read twice, once for their
    buckets alone, so rows that are costly to make should be stored first.  The number of buckets is
    that of the table's first merge.
    """
    latest, manifest = _latest(spark, table_dir)
    version = version or latest + 1
    if storage.exists(spark, _folder(table_dir, version)):
        return False
    buckets = manifest["buckets"] or buckets
    bucket: Column = F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int")
    touched = [str(r.bucket) for r in updates.select(bucket.alias("bucket")).distinct().collect()]  # one row per bucket
    before = _read(spark, table_dir, {b: v for b, v in manifest["written"].items() if b in touched})
    merged = merge_listing_state(before, updates).withColumn("bucket", bucket)
    manifest = {"buckets": buckets, "written": manifest["written"] | dict.fromkeys(touched, version)}

    def write(path: str) -> None:
        merged.repartition("bucket").write.partitionBy("bucket").parquet(path)
        storage.write_text_file(spark, f"{path}/{_MANIFEST}", json.dumps(manifest))

    return publish_once(spark, _folder(table_dir, version), write)


def merge_snapshots(spark: SparkSession, dated: DataFrame, table_dir: str) -> DataFrame:
    """Merge all dated listings, of however many snapshots, into the stored table at once; returns the table."""
    store = Intermediates(spark)
    states = store.put(state_rows(snapshot_states(dated)))
    merge_into_table(spark, states, table_dir)
    store.drop(states)
    return read_current_table(spark, table_dir)


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state of every listing; no rows for a table that doesn't exist yet."""
    return _read(spark, table_dir, _latest(spark, table_dir)[1]["written"]).select(*STATE_COLUMNS)
