"""Stored report folders: reading, availability and exports."""

import json
import os


from staylens.plans import results as P
from staylens.sources import storage


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_read_report_folder_uses_part_files_only(spark, scratch):
    folder = f"{scratch}/count_listings_by_host"
    lines = ["(Stay (NYC),3)", "", "   ", "( Ana ,2)", "(Big,1.0E7)", "(Unit,12abc)", "(a,b,4)", "broken", "(After,1)"]
    storage.write_text_file(spark, f"{folder}/part-00000", "\n".join(lines) + "\n")
    storage.write_text_file(spark, f"{folder}/_SUCCESS", "")
    storage.write_text_file(spark, f"{folder}/notes.txt", "(no,1)\n")
    rows = {r.key: r.value for r in P.read_report_folder(spark, folder).collect()}
    assert rows == {"Stay NYC": 3.0, "Ana": 2.0, "Big": 1.0e7, "Unit": 12.0, "a": None, "After": 1.0}
    assert P.read_report_folder(spark, f"{scratch}/missing").count() == 0


def _report_lines(spark):
    # Made-up stored report lines of three runs.
    rows = [
        (1, "avg_price_by_room_type", "part-00000", 1, "(Entire home,100.0)"),
        (1, "avg_price_by_room_type", "part-00000", 2, "(Private room,NaN)"),
        (1, "top_hosts_by_listings", "part-00000", 1, "(Ana,3)"),
        (1, "top_hosts_by_listings", ".part-00000.crc", 1, "crc"),
        (2, "avg_price_by_room_type", "part-00001", 1, "(Entire home,110.0)"),
        (2, "avg_price_by_room_type", "part-00002", 1, "(Entire home,120.0)"),
        (2, "top_hosts_by_listings", "part-00000", 1, " \t "),
        (3, "avg_price_by_room_type", "part-00000", 1, "(Shared room,\"q\",1)"),
        (3, "count_listings_by_host", "part-00000", 1, "(Zed,4)"),
    ]
    return spark.createDataFrame(rows, "run_id bigint, report_dir string, file_name string, line_no bigint, line string")


def _catalog(spark):
    rows = [("avg_price_by_room_type", "Average price by room type", "Price", "mean", 2),
            ("top_hosts_by_listings", "Top hosts", "Listings", "count", 5)]
    return spark.createDataFrame(rows, "report_dir string, title string, unit_label string, value_kind string, position int")


def test_availability_covers_every_run_and_catalog_report(spark):
    got = {(r.run_id, r.report_dir): (r.group_count, r.available)
           for r in P.report_availability(_report_lines(spark), _catalog(spark)).collect()}
    assert got == {
        (1, "avg_price_by_room_type"): (2, True), (1, "top_hosts_by_listings"): (1, True),
        (2, "avg_price_by_room_type"): (2, True), (2, "top_hosts_by_listings"): (0, False),
        (3, "avg_price_by_room_type"): (1, True), (3, "top_hosts_by_listings"): (0, False),
    }


def test_dashboard_feed_takes_latest_available_run(spark):
    rows = P.dashboard_feed(_report_lines(spark), _catalog(spark)).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report_dir, set()).add(r.run_id)
    assert by_report == {"avg_price_by_room_type": {3}, "top_hosts_by_listings": {1}}


def test_changes_between_runs(spark):
    rows = P.report_changes_between_runs(_report_lines(spark), _catalog(spark)).collect()
    got = {(r.run_id, r.key): (r.previous_run_id, r.previous_value, r.current_value, r.change) for r in rows}
    assert got[(2, "Entire home")] == (1, 100.0, 120.0, 20.0)
    assert got[(2, "Private room")] == (1, None, None, None)
    assert got[(3, "Entire home")] == (2, 120.0, None, None)
    assert got[(3, "Shared room")] == (2, None, None, None)


def test_json_and_csv_exports_round_trip(spark, scratch):
    rows = [
        (1, "r", "plain", 1.5), (1, "r", "comma, inside", 2.0), (1, "r", 'quote "q"', 3.0),
        (1, "r", " padded ", None), (1, "r", "Café 靠近", float("nan")), (2, "s", "", float("inf")),
        (2, "s", "dup", 1.0), (2, "s", "dup", 1.0),
    ]
    results = spark.createDataFrame(rows, "run_id bigint, report_dir string, key string, value double")
    expected = sorted(
        (r[0], r[1], r[2], None if r[3] is None or r[3] != r[3] or abs(r[3]) == float("inf") else r[3]) for r in rows
    )
    P.export_report_json(results, f"{scratch}/json")
    assert sorted(tuple(r) for r in P.read_exported_json(spark, f"{scratch}/json").collect()) == expected
    P.export_report_csv(results, f"{scratch}/csv")
    assert sorted(tuple(r) for r in P.read_exported_csv(spark, f"{scratch}/csv").collect()) == expected
    # One CSV file per run and report, starting with the header.
    folder = _local(f"{scratch}/csv/run_id=1/report_dir=r")
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("Key,Value\n") and '"comma, inside"' in text and '"quote ""q"""' in text
    folder = _local(f"{scratch}/json/run_id=1/report_dir=r")
    records = []
    for p in os.listdir(folder):
        if p.startswith("part-"):
            with open(os.path.join(folder, p), encoding="utf-8") as fh:
                records += [json.loads(l) for l in fh if l.strip()]
    assert all(set(r) == {"key", "value"} for r in records)
    assert any(r["value"] is None for r in records)


def test_single_report_exports_keep_keys(spark, scratch):
    from staylens.operators import ingest as I
    from staylens.operators import reports as R
    from tests.fixtures import lines_df

    report = R.top_hosts_by_listings(I.accepted_listings(lines_df(spark)))
    P.export_json_records(report, "host_name", "listing_count", f"{scratch}/json")
    back = {r.key: r.value for r in spark.read.schema("key string, value double").json(f"{scratch}/json").collect()}
    assert back["Stay (NYC)"] == 1.0 and back["Ana"] == 3.0 and len(back) == 10
    P.export_csv(report, "host_name", "listing_count", f"{scratch}/csv")
    folder = _local(f"{scratch}/csv")
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "Key,Value" and "Stay (NYC),1.0" in text and len(text) == 11
