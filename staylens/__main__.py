"""Run one job from the command line.

    python -m staylens JOB ROOT [--output PATH] [--format parquet|csv|json] [--show N]

ROOT is the folder holding the input tables (``<ROOT>/listing_lines.parquet``
and the others).  The result is shown, or written to ``--output``.

    python -m staylens write-report CSV_PATH REPORT OUTPUT_FOLDER
    python -m staylens publish-reports OUTPUT_FOLDER CSV_FILE... [--resume]
    python -m staylens read-report REPORT_FOLDER [--csv FOLDER]

The first computes one report from raw listing CSV files and writes it as
``<OUTPUT_FOLDER>/<REPORT>``; the second writes all reports of each file; the third
shows a written report or exports it as CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from staylens import jobs
from staylens.plans.batch import REPORT_SPECS, run_report_job
from staylens.plans.market_reports import publish_market_reports
from staylens.plans.results import export_csv, read_report_folder
from staylens.session import build_session
from staylens.sources.text_files import read_listing_text


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def write_report(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="staylens write-report", description="Compute a report from raw CSV files.")
    parser.add_argument("path", help="a listing CSV file, or a folder of them")
    parser.add_argument("report", choices=sorted(REPORT_SPECS))
    parser.add_argument("output", help="folder that receives the report's folder")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    rows, counts = run_report_job(spark, read_listing_text(spark, args.path), args.report, args.output)
    print(counts)
    rows.show(truncate=False)


def publish_reports(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="staylens publish-reports", description="Compute all reports of each of several CSV files.")
    parser.add_argument("output", help="folder that receives a folder of reports for each file")
    parser.add_argument("paths", nargs="+", help="listing CSV files")
    parser.add_argument("--resume", action="store_true", help="keep finished reports and make the missing ones")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    print("\n".join(publish_market_reports(build_session(master=args.master), args.paths, args.output, resume=args.resume)))


def read_report(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="staylens read-report", description="Show a written report.")
    parser.add_argument("folder", help="the report's folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--csv", help="write the report to this folder as CSV with the header Key,Value instead")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    rows = read_report_folder(build_session(master=args.master), args.folder)
    if args.csv:
        export_csv(rows, "key", "value", args.csv)
    else:
        rows.show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    on_files = {"write-report": write_report, "publish-reports": publish_reports, "read-report": read_report}
    if argv and argv[0] in on_files:
        on_files[argv[0]](argv[1:])
        return
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="staylens", description="Run one listing analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = known[args.job](spark, args.root)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
