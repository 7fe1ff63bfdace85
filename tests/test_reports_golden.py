"""Reports over the edge-case file: exact expected rows, failures and folder behaviour."""

import pytest
from pyspark.errors import PySparkException

from staylens.operators import ingest as I
from staylens.operators import reports as R
from staylens.plans import batch as B
from staylens.sources import storage
from staylens.sources.report_folders import ReportFolderExists
from staylens.sources.storage import list_names
from tests.fixtures import EDGE_CASE_FILE, lines_df, replace_line


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def listings(spark):
    return I.accepted_listings(lines_df(spark)).cache()


def test_line_accounting(spark):
    lines = lines_df(spark)
    assert I.count_input_lines(lines).first().line_count == 22
    counts = {r.line_no: r.field_count for r in I.malformed_rows(lines).collect()}
    assert counts == {14: 17, 15: 15, 16: 2, 17: 15, 18: 1}
    assert I.accepted_listings(lines).count() == 15
    fc = I.line_field_counts(lines)
    assert fc.count() == 20
    assert fc.where("accepted").count() == 15


def test_average_price_by_neighborhood(listings):
    got = as_dict(R.avg_price_by_neighborhood(listings), "neighborhood", "avg_price")
    assert got == pytest.approx({"North": 101 / 3, "South": 401 / 3, "East": 92.0, "West": 100.0, "north": 300.0})


def test_average_price_by_room_type(listings):
    got = as_dict(R.avg_price_by_room_type(listings), "room_type", "avg_price")
    assert got == pytest.approx({"Private room": 60.0, "Entire home": 137.0, "Shared room": 42.0})


def test_count_by_neighborhood(listings):
    got = as_dict(R.count_listings_by_neighborhood(listings), "neighborhood", "listing_count")
    assert got == {"North": 3, "South": 3, "East": 3, "West": 4, "north": 1}


def test_count_by_price_range(listings):
    got = as_dict(R.count_listings_by_price_range(listings), "price_range", "listing_count")
    assert got == {"0-50": 4, "51-100": 5, "101-200": 4, "200+": 2}


def test_count_by_host(listings):
    got = as_dict(R.count_listings_by_host(listings), "host_name", "listing_count")
    assert len(got) == 11 and sum(got.values()) == 14


def test_top_hosts_order_and_tie_break(listings):
    rows = R.top_hosts_by_listings(listings).orderBy("rank").collect()
    assert [(r.host_name, r.listing_count, r.rank) for r in rows] == [
        ("Ana", 3, 1), ("Bo", 2, 2), ("Cy", 1, 3), ("Di", 1, 4), ("Ed", 1, 5),
        ("Flo", 1, 6), ("Kim", 1, 7), ("Lee", 1, 8), ("Max", 1, 9), ("Stay (NYC)", 1, 10),
    ]


def test_sort_hosts_is_a_total_ranking(listings):
    rows = R.sort_hosts_by_listings(listings).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 12))
    top = R.top_hosts_by_listings(listings).orderBy("rank").collect()
    assert [(r.host_name, r.rank) for r in rows[:10]] == [(r.host_name, r.rank) for r in top]


def test_empty_and_header_only_inputs(spark):
    for text in ["", EDGE_CASE_FILE.split("\n")[0]]:
        listings = I.accepted_listings(lines_df(spark, text))
        for report in (R.avg_price_by_neighborhood, R.avg_price_by_room_type, R.count_listings_by_neighborhood,
                       R.count_listings_by_price_range, R.top_hosts_by_listings):
            assert report(listings).count() == 0


def _collect_fails(df):
    with pytest.raises(PySparkException, match="unreadable price"):
        df.collect()


def test_unreadable_price_fails_only_price_reports(spark):
    text = replace_line(EDGE_CASE_FILE, "1,Zero price", "1,Zero price,10,Ana,North,n1,40.1,-73.1,Private room,abc,1,0,,,2,365")
    listings = I.accepted_listings(lines_df(spark, text))
    for report in (R.avg_price_by_neighborhood, R.avg_price_by_room_type, R.count_listings_by_price_range):
        _collect_fails(report(listings))
    assert as_dict(R.count_listings_by_neighborhood(listings), "neighborhood", "listing_count")["North"] == 3
    assert R.top_hosts_by_listings(listings).count() == 10


def test_shifted_fields_make_a_new_key_and_fail_price_reports(spark):
    text = replace_line(EDGE_CASE_FILE, "13,", '13,"Quoted, comma",20,Gus,West,w1,40.1,-73.1,Private room,90,1,0,,,1,')
    listings = I.accepted_listings(lines_df(spark, text))
    assert "Gus" in as_dict(R.count_listings_by_neighborhood(listings), "neighborhood", "listing_count")
    for report in (R.avg_price_by_neighborhood, R.avg_price_by_room_type, R.count_listings_by_price_range):
        _collect_fails(report(listings))


def test_room_type_mean_has_no_32_bit_wrap(spark):
    text = "\n".join([
        "1,a,1,h,N,s,1,1,Villa,2000000000,1,0,,,1,9",
        "2,b,1,h,N,s,1,1,Villa,2000000000,1,0,,,1,9",
    ])
    got = as_dict(R.avg_price_by_room_type(I.accepted_listings(lines_df(spark, text))), "room_type", "avg_price")
    assert got == {"Villa": 2.0e9}


def test_report_job_writes_folder_and_refuses_overwrite(spark, scratch):
    lines = lines_df(spark)
    report, counts = B.run_report_job(spark, lines, "count_listings_by_neighborhood", scratch)
    assert counts.input_lines == 22 and counts.accepted_lines == 15 and counts.rejected_lines == 5
    assert as_dict(report, "neighborhood", "listing_count") == {"North": 3, "South": 3, "East": 3, "West": 4, "north": 1}
    text = sorted(r.value for r in spark.read.text(f"{scratch}/count_listings_by_neighborhood").collect())
    assert text == ["(East,3)", "(North,3)", "(South,3)", "(West,4)", "(north,1)"]
    assert {n for n in list_names(spark, scratch) if not n.startswith("_attempts")} == {"count_listings_by_neighborhood"}
    with pytest.raises(ReportFolderExists):
        B.run_report_job(spark, lines, "count_listings_by_neighborhood", scratch)


def test_failed_report_job_writes_nothing_and_can_run_again(spark, scratch):
    bad = replace_line(EDGE_CASE_FILE, "1,Zero price", "1,Zero price,10,Ana,North,n1,40.1,-73.1,Private room,abc,1,0,,,2,365")
    with pytest.raises(Exception, match="price|abc|cast|CAST"):
        B.run_report_job(spark, lines_df(spark, bad), "avg_price_by_neighborhood", scratch)
    assert {n for n in list_names(spark, scratch) if not n.startswith("_attempts")} == set()
    for name in ("avg_price_by_neighborhood", "avg_price_by_room_type", "count_listings_by_price_range"):
        B.run_report_job(spark, lines_df(spark), name, scratch)


def test_keys_with_unusual_line_ends_come_back_exactly(spark, scratch):
    keys = ["a\u0085b", "c\u2028d", "e\rf"]
    text = "\n".join(f"{i},t,{i},{k},N,s,1,1,Villa,5,1,0,,,1,9" for i, k in enumerate(keys))
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(text.split("\n"), 1)], "source_file string, line_no long, line string")
    report, _ = B.run_report_job(spark, rows, "top_hosts_by_listings", scratch)
    assert {r.host_name for r in report.collect()} == set(keys)


def test_top_hosts_folder_is_in_rank_order(spark, scratch):
    B.run_report_job(spark, lines_df(spark), "top_hosts_by_listings", scratch)
    text = [r.value for r in spark.read.text(f"{scratch}/top_hosts_by_listings").collect()]
    assert text[:3] == ["(Ana,3)", "(Bo,2)", "(Cy,1)"] and text[-1] == "(Stay (NYC),1)"


def test_batch_attempts_every_report_then_names_failures(spark, scratch):
    text = replace_line(EDGE_CASE_FILE, "1,Zero price", "1,Zero price,10,Ana,North,n1,40.1,-73.1,Private room,abc,1,0,,,2,365")
    with pytest.raises(B.ReportBatchFailed) as err:
        B.run_all_reports(spark, lines_df(spark, text), scratch)
    assert set(err.value.failed) == {
        "avg_price_by_neighborhood", "avg_price_by_room_type", "count_listings_by_price_range"
    }
    produced = {r.report for r in err.value.produced.select("report").distinct().collect()}
    assert produced == {"count_listings_by_neighborhood", "top_hosts_by_listings"}
    assert not storage.exists(spark, f"{scratch}/avg_price_by_room_type")


def test_batch_refuses_existing_folders(spark, scratch):
    B.run_all_reports(spark, lines_df(spark), scratch)
    with pytest.raises(ReportFolderExists):
        B.run_all_reports(spark, lines_df(spark), scratch)


def test_resume_keeps_complete_folders_and_replaces_incomplete_ones(spark, scratch):
    lines = lines_df(spark)
    clean = sorted(B.run_all_reports(spark, lines, f"{scratch}/clean").collect())
    out = f"{scratch}/resumed"
    # A stopped run: one report complete, another folder holding one partial
    # file and no _SUCCESS marker, as a writer that stopped midway leaves it.
    B.resume_report_batch(spark, lines, out, ["count_listings_by_neighborhood"])
    storage.write_text_file(spark, f"{out}/top_hosts_by_listings/part-00000", "(Ana,3)\n")
    kept = storage.list_names(spark, f"{out}/count_listings_by_neighborhood")
    resumed = sorted(B.resume_report_batch(spark, lines, out).collect())
    assert resumed == clean
    assert storage.list_names(spark, f"{out}/count_listings_by_neighborhood") == kept
    again = sorted(B.resume_report_batch(spark, lines, out).collect())
    assert again == clean


def test_batch_over_a_header_only_file_writes_empty_folders(spark, scratch):
    lines = lines_df(spark, EDGE_CASE_FILE.split("\n")[0])
    rows = B.run_all_reports(spark, lines, scratch)
    assert rows.count() == 0
    for name in ("avg_price_by_neighborhood", "top_hosts_by_listings"):
        assert storage.is_complete(spark, f"{scratch}/{name}")


def test_count_report_groups_marks_empty_reports(spark, scratch):
    rows = B.run_all_reports(spark, lines_df(spark), scratch)
    names = ["avg_price_by_neighborhood", "top_hosts_by_listings", "count_listings_by_host"]
    got = {r.report: (r.group_count, r.available) for r in B.count_report_groups(rows, names).collect()}
    assert got == {"avg_price_by_neighborhood": (5, True), "top_hosts_by_listings": (10, True),
                   "count_listings_by_host": (0, False)}
