"""Streaming jobs over deliveries that the tests make, across restarts, repeats and late files."""

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators import ingest as I
from staylens.operators import reports as R
from staylens.sources import published, storage
from staylens.streaming import jobs as SJ
from staylens.streaming import ledger, snapshots
from tests.fixtures import EDGE_CASE_FILE, file_rows

SCHEMA = "source_file string, line_no bigint, line string"
MAY, JUNE = dt.date(2025, 5, 1), dt.date(2025, 6, 1)


def _files():
    lines = EDGE_CASE_FILE.split("\n")
    # Two made-up listing files of the edge-case rows.
    return file_rows("\n".join(lines[:12]), "listings/a.csv"), file_rows("\n".join([lines[0]] + lines[12:]), "listings/b.csv")


def _deliver(spark, root, rows, source_file, landed_at, snapshot_date, name):
    """Write the lines of a delivery under a path of their own and announce it; no rows means no path."""
    path = None
    if rows:
        path = f"{root}/lines/{name}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    row = [(source_file, landed_at, snapshot_date, path)]
    spark.createDataFrame(row, ledger.DELIVERIES_DDL).coalesce(1).write.mode("append").parquet(f"{root}/deliveries")


def _ingest(spark, root):
    ledger.start_ingest_listing_files(spark, f"{root}/deliveries", f"{root}/ingest").awaitTermination()
    return f"{root}/ingest"


def test_repeats_under_other_paths_change_nothing_across_restarts(spark, scratch):
    first, second = _files()
    out = f"{scratch}/counts"
    _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, 2), MAY, "a")
    ingested = _ingest(spark, scratch)
    SJ.start_count_listings_by_neighborhood(spark, ingested, out).awaitTermination()
    _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, 3), MAY, "a-again")
    _deliver(spark, scratch, second, "listings/b.csv", None, None, "b")
    _deliver(spark, scratch, None, "listings/empty.csv", dt.datetime(2025, 7, 1), MAY, "empty")
    _ingest(spark, scratch)
    SJ.start_count_listings_by_neighborhood(spark, ingested, out).awaitTermination()

    lines = spark.createDataFrame(first + second, SCHEMA)
    listings = I.accepted_listings(lines)
    a, b = (I.accepted_listings(spark.createDataFrame(rows, SCHEMA)).count() for rows in (first, second))
    entries = ledger.read_delivery_ledger(spark, ingested)
    got = {(r.source_file, r.delivery_no): (r.status, r.accepted_lines) for r in entries.collect()}
    assert got == {
        ("listings/a.csv", 1): ("on_time", a), ("listings/a.csv", 2): ("repeat", 0),
        ("listings/b.csv", 1): ("unlogged", b), ("listings/empty.csv", 1): ("late", 0)}
    assert sorted(ledger.read_ingested_listings(spark, ingested).collect()) == sorted(listings.collect())
    assert sorted(ledger.read_ingested_rejects(spark, ingested).collect()) == sorted(I.malformed_rows(lines).collect())
    counts = SJ.read_published_report(spark, out, "count_listings_by_neighborhood")
    assert sorted(counts.collect()) == sorted(R.count_listings_by_neighborhood(listings).collect())

    SJ.start_top_hosts(spark, ingested, f"{scratch}/top").awaitTermination()
    top = SJ.read_published_report(spark, f"{scratch}/top", "top_hosts")
    assert sorted(top.collect()) == sorted(R.top_hosts_by_listings(listings).collect())
    SJ.start_average_price_by_room_type(spark, ingested, f"{scratch}/rooms").awaitTermination()
    rooms = SJ.read_published_report(spark, f"{scratch}/rooms", "average_price_by_room_type")
    assert dict(rooms.collect()) == dict(R.avg_price_by_room_type(listings).collect())


def test_delivered_lines_are_parsed_once_for_listings_and_rejects(spark, scratch, monkeypatch):
    first, second = _files()
    # Made-up rows: no text at all, a blank line, and lines that name no file or a file that wasn't announced.
    accepted = next(line for _, _, line in first[1:] if I.accepted_listings(spark.createDataFrame([("f", 1, line)], SCHEMA)).count())
    odd = [("listings/odd.csv", 1, None), ("listings/odd.csv", 2, ""), ("listings/odd.csv", 3, accepted), ("listings/odd.csv", 3, accepted),
           (None, 4, "a,b"), (None, 5, accepted), ("listings/other.csv", 6, "a,b"), ("listings/other.csv", 7, accepted)]
    batches = [
        [("a", first), ("odd", odd)], [("b", second)],
        [("rejects", [("listings/rejects.csv", 1, "a,b")])], [("listings", [("listings/listings.csv", 1, accepted)])],
        [("empty", None)]]
    given, malformed_rows = [], I.malformed_rows

    def parse(lines):
        given.append(lines.count())
        return malformed_rows(lines)

    with monkeypatch.context() as patched:
        patched.setattr(I, "malformed_rows", parse)
        for number, files in enumerate(batches):
            for name, rows in files:
                _deliver(spark, scratch, rows, f"listings/{name}.csv", dt.datetime(2025, 5, 2), MAY, name)
            ingested = _ingest(spark, scratch)
            assert len(given) == number + 1

    lines = spark.createDataFrame([row for files in batches for _, rows in files for row in rows or []], SCHEMA)
    by_text = lambda rows: sorted(map(repr, rows))
    listings = I.accepted_listings(lines).where("source_file != 'listings/other.csv'")
    assert by_text(ledger.read_ingested_listings(spark, ingested).collect()) == by_text(listings.collect())
    rejects = malformed_rows(lines).collect()
    assert by_text(ledger.read_ingested_rejects(spark, ingested).collect()) == by_text(rejects)
    assert sum(given) == len(rejects) > 4
    assert storage.list_names(spark, f"{ingested}/_parsed") == []


def test_small_batches_run_few_tasks_however_many_shuffle_partitions_there_are(spark, scratch):
    first, _ = _files()
    _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, 2), MAY, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tracker = spark.sparkContext.statusTracker()

    def tasks(query):
        query.awaitTermination()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
        stages = [tracker.getStageInfo(i) for j in jobs for i in j.stageIds]
        return [s.numCompletedTasks for s in stages if s]

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "150")
        ingest = tasks(ledger.start_ingest_listing_files(spark, f"{scratch}/deliveries", f"{scratch}/ingest"))
        closing = tasks(snapshots.start_accepted_lines_by_snapshot(spark, f"{scratch}/ingest", f"{scratch}/accepted"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(ingest) > 5 and max(ingest) < 150
    assert len(closing) > 2 and max(closing) < 150


def test_a_batch_finds_the_one_before_without_listing_all(spark, scratch, monkeypatch):
    def no_listing(*_):
        raise AssertionError("all batches were listed")

    first, _ = _files()
    with monkeypatch.context() as patched:
        patched.setattr(published, "published_batches", no_listing)
        for day in (2, 3, 4):
            _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, day), MAY, f"a{day}")
            snapshots.start_accepted_lines_by_snapshot(spark, _ingest(spark, scratch), f"{scratch}/accepted").awaitTermination()
    entries = ledger.read_delivery_ledger(spark, f"{scratch}/ingest").collect()
    assert sorted((r.delivery_no, r.status) for r in entries) == [(1, "on_time"), (2, "repeat"), (3, "repeat")]

    for batch_id in (0, 4):
        published.publish_parquet(spark.range(1), published.batch_folder(f"{scratch}/gaps", batch_id))
    assert [published.batch_before(spark, f"{scratch}/gaps", i) for i in (0, 1, 3, 4, 5, 9)] == [None, 0, 0, 0, 4, 4]


def test_a_batch_takes_only_what_is_known_of_its_own_files(spark, scratch):
    first, _ = _files()
    _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, 2), MAY, "a")
    ingested = _ingest(spark, scratch)
    # Stands for the many files of a long-running ingest.
    many = spark.range(200_000).selectExpr("concat('listings/old-', sha2(string(id), 256)) AS source_file", "1L AS deliveries")
    many.write.mode("append").parquet(published.batch_folder(f"{ingested}/files", 0))
    _deliver(spark, scratch, first, "listings/a.csv", dt.datetime(2025, 5, 3), MAY, "a-again")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
        spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
        _ingest(spark, scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    entries = ledger.read_delivery_ledger(spark, ingested).collect()
    assert sorted((r.delivery_no, r.status) for r in entries) == [(1, "on_time"), (2, "repeat")]


def test_lateness_deadline_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([("2025-05-01",)], "d string").select(F.to_date("d").alias("snapshot_date"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append(df.select(F.unix_seconds(ledger.lateness_deadline("snapshot_date", 720)).alias("s")).first().s)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen == [1_746_057_600 + 720 * 3600] * 3
