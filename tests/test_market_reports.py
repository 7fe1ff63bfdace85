"""The report batch over several CSV files: failures stay apart, and a second run finishes the rest."""

import pytest

from staylens import schema as S
from staylens.plans.market_reports import (
    MarketReportsFailed, publish_market_reports, read_market_report, read_market_reports, report_folder,
)
from staylens.sources import storage
from staylens.sources.report_folders import ReportFolderExists

HEADER = "id,name,host_id,host_name,neighborhood,sub,lat,lon,room_type,price,min,n,last,per_month,count,availability_365"


def line(i, neighborhood, price):
    return f"{i},Flat,7,Ann (A),{neighborhood},Sub,1.0,2.0,Room,{price},1,2,2025-01-01,0.5,1,300"


def write_csv(spark, path, *lines):
    storage.write_text_file(spark, path, "\n".join([HEADER, *lines]) + "\n")
    return path


def test_failures_are_named_and_made_up_later(spark, scratch):
    good = write_csv(spark, f"{scratch}/csv/north.csv", line(1, "Dock (old)", 100), line(2, "Dock (old)", 50))
    odd = write_csv(spark, f"{scratch}/csv/south.csv", line(1, "Hill", "99.5"), line(2, "Hill", 40))
    bad = write_csv(spark, f"{scratch}/csv/west.csv", line(1, "Quay", "$120"))
    missing, root = f"{scratch}/csv/none.csv", f"{scratch}/out"
    with pytest.raises(MarketReportsFailed) as raised:
        publish_market_reports(spark, [good, odd, bad, missing], root)
    whole_number = {S.AVG_PRICE_BY_ROOM_TYPE, S.COUNT_BY_PRICE_RANGE}
    assert set(raised.value.failed) == (
        {(odd, r) for r in whole_number} | {(bad, r) for r in whole_number | {S.AVG_PRICE_BY_NEIGHBORHOOD}} | {(missing, r) for r in S.REPORTS})
    for path, report in raised.value.failed:
        assert not storage.exists(spark, report_folder(root, path, report)) and read_market_report(spark, root, path, report).count() == 0
    assert [tuple(r) for r in read_market_report(spark, root, good, S.AVG_PRICE_BY_NEIGHBORHOOD).collect()] == [("Dock old", 75.0)]
    assert [tuple(r) for r in read_market_report(spark, root, odd, S.AVG_PRICE_BY_NEIGHBORHOOD).collect()] == [("Hill", 69.75)]

    with pytest.raises(ReportFolderExists):
        publish_market_reports(spark, [good], root)
    write_csv(spark, missing, line(1, "Mill", 10))
    folders = publish_market_reports(spark, [good, missing], root, resume=True)
    assert len(folders) == 10 and all(storage.is_complete(spark, f) for f in folders)


def test_many_reports_are_read_back_in_one_scan(spark, scratch):
    names = ["north + 1%20.csv", "süd.csv", "east.csv"]
    paths = [write_csv(spark, f"{scratch}/csv/{n}", line(1, f"Dock {i}", 100 + i), line(2, "Hill", "99.5")) for i, n in enumerate(names)]
    root = f"{scratch}/out"
    with pytest.raises(MarketReportsFailed):  # two reports of each file refuse 99.5
        publish_market_reports(spark, paths, root)
    got = read_market_reports(spark, root, [*paths, f"{scratch}/csv/none.csv"])
    want = [(p, r, *row) for p in paths for r in S.REPORTS for row in read_market_report(spark, root, p, r).collect()]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) == 3 * 5
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert read_market_reports(spark, root, [f"{scratch}/csv/none.csv"]).collect() == []
