"""Entry points: one function per job, taking a session and the folder of input tables.

Each function reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
runs the job and returns its result as a DataFrame.  Jobs that write folders
write them under a new run folder in the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens import schema
from staylens.operators import (
    clusters, comparables, current_table, ingest, models, price_history, quality, quantiles, recovery, reports, sketches, snapshots,
)
from staylens.plans import batch, results
from staylens.sources import tables
from staylens.sources.storage import new_run_dir


def _lines_to_store(spark: SparkSession, root: str) -> DataFrame:
    # Jobs that parse and store every line spread a small input over the cores.
    return tables.spread(tables.listing_lines(spark, root), "source_file", "line_no")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted_listings(tables.listing_lines(spark, root))


# Parsing and line counts ---------------------------------------------------


def ingest_listings(spark: SparkSession, root: str) -> DataFrame:
    """Parse all listing lines once; store accepted listings and rejects; return the listings."""
    out = new_run_dir(spark, "ingest_listings")
    result = ingest.ingest_listings(_lines_to_store(spark, root), out)
    return ingest.read_listings(spark, result.path)


def malformed_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.malformed_rows(tables.listing_lines(spark, root))


def line_field_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.line_field_counts(tables.listing_lines(spark, root))


def count_input_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.count_input_lines(tables.listing_lines(spark, root))


def ingest_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_quality_by_file(tables.listing_lines(spark, root))


def recover_rejected_listings(spark: SparkSession, root: str) -> DataFrame:
    """Read rejected lines again with their quotes and line breaks; store and return the records found."""
    return recovery.recover_rejected_listings(tables.listing_lines(spark, root), new_run_dir(spark, "recover_rejected_listings"))


# Whole report jobs -----------------------------------------------------------


def _report_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    report, _ = batch.run_report_job(spark, _lines_to_store(spark, root), name, out)
    return report


def average_price_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per neighborhood, written as the avg_price_by_neighborhood folder."""
    return _report_job(spark, root, schema.AVG_PRICE_BY_NEIGHBORHOOD)


def average_price_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole-number price per room type, written as the avg_price_by_room_type folder."""
    return _report_job(spark, root, schema.AVG_PRICE_BY_ROOM_TYPE)


def count_listings_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Lines per neighborhood, written as the count_listings_by_neighborhood folder."""
    return _report_job(spark, root, schema.COUNT_BY_NEIGHBORHOOD)


def count_listings_by_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Lines per price band, written as the count_listings_by_price_range folder."""
    return _report_job(spark, root, schema.COUNT_BY_PRICE_RANGE)


def top_hosts_by_total_listings(spark: SparkSession, root: str) -> DataFrame:
    """The ten host names with the most lines, written in rank order as top_hosts_by_listings."""
    return _report_job(spark, root, schema.TOP_HOSTS)


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """All catalog reports from one parse of the lines, one folder each."""
    names = batch.catalog_reports(tables.report_catalog(spark, root))
    out = new_run_dir(spark, "run_all_reports")
    return batch.run_all_reports(spark, _lines_to_store(spark, root), out, names)


def resume_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch, then start it again on the same folder: completed folders are kept."""
    names = batch.catalog_reports(tables.report_catalog(spark, root))
    out = new_run_dir(spark, "resume_report_batch")
    lines = _lines_to_store(spark, root)
    batch.resume_report_batch(spark, lines, out, names)
    return batch.resume_report_batch(spark, lines, out, names)


# Reports without folders -------------------------------------------------------


def count_listings_by_host(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_listings_by_host(_accepted(spark, root))


def sort_hosts_by_listings(spark: SparkSession, root: str) -> DataFrame:
    return reports.sort_hosts_by_listings(_accepted(spark, root))


def label_price_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_price_range(_accepted(spark, root))


def price_token_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_token_outcomes(_accepted(spark, root))


def avg_price_by_neighborhood_and_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_price_by_neighborhood_and_room_type(_accepted(spark, root))


def avg_price_by_sub_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_price_by_sub_neighborhood(_accepted(spark, root))


def count_listings_by_neighborhood_and_price_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_listings_by_neighborhood_and_price_range(_accepted(spark, root))


def room_type_share_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.room_type_share_by_neighborhood(_accepted(spark, root))


def top_hosts_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts_by_neighborhood(_accepted(spark, root))


def top_hosts_by_host_id(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts_by_host_id(_accepted(spark, root))


def host_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return reports.host_name_collisions(_accepted(spark, root))


# Quantiles and outliers ------------------------------------------------------


def median_price_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.median_price_by_neighborhood(_accepted(spark, root))


def price_quantiles_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.price_quantiles_by_room_type(_accepted(spark, root))


def approx_median_price_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_median_price_by_neighborhood(_accepted(spark, root))


def approx_price_quantiles_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_price_quantiles_by_room_type(_accepted(spark, root))


def flag_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.flag_price_outliers(_accepted(spark, root))


# Sketches and samples ----------------------------------------------------------


def approx_distinct_hosts_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_hosts_by_neighborhood(_accepted(spark, root))


def approx_distinct_listings_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_listings_by_snapshot(_dated(spark, root))


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_hosts(_accepted(spark, root))


def sample_listings(spark: SparkSession, root: str) -> DataFrame:
    return sketches.sample_listings(_accepted(spark, root))


# Snapshot history ----------------------------------------------------------------


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.dated_listings(_accepted(spark, root), tables.listing_files(spark, root))


def latest_listing_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge every snapshot into a stored current-listings table."""
    return current_table.merge_snapshots(spark, _dated(spark, root), new_run_dir(spark, "latest_listing_state"))


def listing_change_log(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.listing_change_log(_dated(spark, root), tables.listing_files(spark, root))


def listing_turnover_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.listing_turnover_by_snapshot(_dated(spark, root), tables.listing_files(spark, root))


def host_portfolio_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.host_portfolio_by_snapshot(_dated(spark, root))


def host_turnover_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.host_turnover_by_snapshot(_dated(spark, root), tables.listing_files(spark, root))


def duplicate_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.duplicate_listing_ids(tables.listing_lines(spark, root))


def _by_first_delivery(spark: SparkSession, root: str) -> DataFrame:
    return price_history.listings_by_first_delivery(_accepted(spark, root), tables.listing_files(spark, root))


def comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    """The median price of the ten nearest listings of the same room type, for every listing of the latest snapshot."""
    return comparables.comparable_listings(_by_first_delivery(spark, root))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price each listing had, with the dates from and to which it held."""
    return price_history.listing_price_history(_by_first_delivery(spark, root))


def like_for_like_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved per neighborhood, measured on listings found in consecutive snapshots."""
    return price_history.like_for_like_price_index(_by_first_delivery(spark, root), tables.listing_files(spark, root))


def reports_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's reports for every snapshot date."""
    names = batch.catalog_reports(tables.report_catalog(spark, root))
    return snapshots.reports_by_snapshot(_dated(spark, root), names)


# Stored report results ---------------------------------------------------------------


def read_report_results(spark: SparkSession, root: str) -> DataFrame:
    return results.read_report_results(tables.report_lines(spark, root))


def report_availability(spark: SparkSession, root: str) -> DataFrame:
    return results.report_availability(tables.report_lines(spark, root), tables.report_catalog(spark, root))


def dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    return results.dashboard_feed(tables.report_lines(spark, root), tables.report_catalog(spark, root))


def report_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return results.report_changes_between_runs(
        tables.report_lines(spark, root), tables.report_catalog(spark, root)
    )


def export_report_json(spark: SparkSession, root: str) -> DataFrame:
    """Export every stored report as JSON records and return the records read back."""
    out = new_run_dir(spark, "export_report_json")
    results.export_report_json(results.read_report_results(tables.report_lines(spark, root)), out)
    return results.read_exported_json(spark, out)


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export every stored report as Key,Value CSV files and return the records read back."""
    out = new_run_dir(spark, "export_report_csv")
    results.export_report_csv(results.read_report_results(tables.report_lines(spark, root)), out)
    return results.read_exported_csv(spark, out)


# Quality checks, clusters and models ---------------------------------------------


def neighborhood_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.neighborhood_spelling_variants(_accepted(spark, root))


def reconcile_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the lines, then check report totals against line counts."""
    lines = _lines_to_store(spark, root)
    stored = ingest.ingest_listings(lines, new_run_dir(spark, "reconcile_report_totals"))
    return quality.reconcile_report_totals(spark, lines, stored)


def relisted_unit_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.relisted_unit_clusters(_accepted(spark, root))


def listing_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.listing_location_clusters(_accepted(spark, root))


def predict_listing_price(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_listing_price(_dated(spark, root))


def impute_room_type_from_name(spark: SparkSession, root: str) -> DataFrame:
    return models.impute_room_type_from_name(_dated(spark, root))


def count_listings_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_listings_by_room_type(_accepted(spark, root))


def availability_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return reports.availability_by_neighborhood(_accepted(spark, root))
