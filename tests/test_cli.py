"""The command-line runner: every job is reachable by name and can write its result."""

from staylens.__main__ import available_jobs, main
from staylens.sources import storage


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"run_all_reports", "median_price_by_neighborhood", "ingest_listings"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_writes_a_job_result(spark, data_root, scratch):
    out = f"{scratch}/by_band"
    main(["count_listings_by_price_range", f"{data_root}/sf0.001", "--output", out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert {r.price_range for r in rows} <= {"0-50", "51-100", "101-200", "200+"} and rows


def test_exports_a_written_report_as_csv(spark, scratch):
    storage.write_text_file(spark, f"{scratch}/report/part-00000", '(Old "Dock",12.5)\n(a\rb,3)\n')
    main(["read-report", f"{scratch}/report", "--csv", f"{scratch}/csv"])
    rows = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{scratch}/csv").collect()
    assert {(r.Key, float(r.Value)) for r in rows} == {('Old "Dock"', 12.5), ("a\rb", 3.0)}
