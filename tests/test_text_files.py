"""Reading raw listing files: every physical line, numbered within its file."""

import os

from staylens.__main__ import main
from staylens.operators import ingest as I
from staylens.sources.text_files import read_listing_files
from tests.fixtures import EDGE_CASE_FILE, file_rows


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_lines_and_numbers_survive_split_files(spark, scratch):
    root = _local(scratch)
    second = "\n".join(EDGE_CASE_FILE.split("\n")[:5])
    files = {
        "snapshot=2025-05-01/edge.csv": EDGE_CASE_FILE,
        "snapshot=2025-06-01/short.csv": second,
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    # Tiny splits force every file to be read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r) for r in read_listing_files(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = sorted(row for name, text in files.items() for row in file_rows(text, name))
    assert got == want


def test_raw_files_ingest_like_the_table(spark, scratch):
    root = _local(scratch)
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "edge.csv"), "w", encoding="utf-8") as fh:
        fh.write(EDGE_CASE_FILE + "\n")
    lines = read_listing_files(spark, scratch)
    assert I.count_input_lines(lines).first().line_count == 22
    assert I.accepted_listings(lines).count() == 15
    assert I.malformed_rows(lines).count() == 5


def test_split_size_may_change_before_lines_are_read(spark, scratch):
    root = _local(scratch)
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "long.csv"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 1001)))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
        lines = read_listing_files(spark, scratch)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i, f"line {i}") for i in range(1, 1001)]


def test_reports_from_files_on_the_command_line(spark, scratch, capsys):
    source = os.path.join(_local(scratch), "in")
    os.makedirs(source, exist_ok=True)
    with open(os.path.join(source, "edge.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name\n" + "".join(f"{i},flat,7,Ann,Queens,Astoria,1,2,Private room,90,1,0,,0,1,{i}\n" for i in range(3)))
    out = f"{scratch}/out"
    for report in ("count_listings_by_neighborhood", "top_hosts_by_listings"):
        main(["write-report", f"{source}/edge.csv", report, out])
        capsys.readouterr()
        main(["read-report", f"{out}/{report}"])
        shown = capsys.readouterr().out
        assert ("Queens" if "neighborhood" in report else "Ann") in shown and "3.0" in shown
