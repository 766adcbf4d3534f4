"""Data quality checks for API pages, exports, trips and the lake's layers."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.audits import (
    cleansing,
    exports,
    loads,
    pages,
    profile,
    silences,
    trips,
    windows,
)
from meterlake.feeds import REPORTING_WINDOW, YELLOW
from meterlake.operators.sampling import stratified_sample
from meterlake.plans import backfill
from meterlake.plans.layers import build_gold
from meterlake.queries._lakes import build_silver_lake
from meterlake.sources.dataset import Dataset
from meterlake.sources.lake import Lake


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per page for each load, with running and final totals."""
    return loads.page_counts(Dataset(spark, data_dir).all_fetches())


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load fetched all its pages and, if not, the offset to resume from."""
    return loads.check_completeness(Dataset(spark, data_dir).all_fetches())


def malformed_api_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine API values that cannot be cast, and return them with their source location."""
    return pages.quarantine_malformed_values(
        Lake.scratch(spark), Dataset(spark, data_dir).all_fetches()
    )


def page_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in API responses: unexpected, differently spelled and missing keys."""
    return pages.detect_schema_drift(Dataset(spark, data_dir).all_fetches())


def page_boundary_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page boundaries where tied pickup times may have caused duplicate or missing trips."""
    return pages.find_boundary_ties(Dataset(spark, data_dir).all_fetches())


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and malformed values per export and field; quarantine malformed rows."""
    return exports.validate(Lake.scratch(spark), Dataset(spark, data_dir).all_exports())


def api_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the yellow API pages with the yellow export at trip level for each day."""
    dataset = Dataset(spark, data_dir)
    fetches = dataset.fetches(YELLOW)
    export = dataset.export(YELLOW)
    return exports.reconcile_with_api(fetches, export, YELLOW, REPORTING_WINDOW)


def window_boundary_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that would be lost at the boundaries between consecutive extraction windows."""
    dataset = Dataset(spark, data_dir)
    return windows.find_boundary_losses(dataset.audit_trips(), dataset.load_windows())


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed by each day's latest reload."""
    dataset = Dataset(spark, data_dir)
    return backfill.diff_reloads(dataset.audit_trips(), dataset.reloads())


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine audit rows dropped by cleansing, and return them with all rejection reasons."""
    return cleansing.quarantine_rejects(
        Lake.scratch(spark), Dataset(spark, data_dir).audit_trips()
    )


def cleansing_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleansing rule removes, both independently and in sequence."""
    return cleansing.count_rule_failures(Dataset(spark, data_dir).audit_trips())


def cleansing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of cleansing on monthly revenue and passenger metrics."""
    audit_trips = Dataset(spark, data_dir).audit_trips()
    return cleansing.measure_cleansing_impact(
        audit_trips.filter(REPORTING_WINDOW.holds())
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the layers by day to verify that no trips are lost or duplicated."""
    lake = build_silver_lake(spark, data_dir)
    build_gold(lake)
    return cleansing.reconcile_layers(lake)


def suspicious_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips with more than eight passengers, with their frequency per vendor."""
    return trips.find_over_capacity_trips(Dataset(spark, data_dir).clean_trips())


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate audit rows, with the row count of each."""
    return trips.find_duplicate_rows(Dataset(spark, data_dir).audit_trips())


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative payments to the charges they reverse."""
    return trips.reversals(Dataset(spark, data_dir).audit_trips())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose amount is an outlier among trips of similar duration."""
    return trips.find_fare_outliers(Dataset(spark, data_dir).clean_trips())


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's five longest gaps between pickups, which may indicate outages."""
    audit_trips = Dataset(spark, data_dir).audit_trips()
    return silences.find_longest_gaps(audit_trips.filter(REPORTING_WINDOW.holds()))


def core_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every audit column: nulls, distinct values, range and spread."""
    return profile.profile_columns(Dataset(spark, data_dir).audit_trips())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per audit column and month from stored sketches."""
    lake = Lake.scratch(spark)
    profile.store_sketches(lake, Dataset(spark, data_dir).audit_trips())
    return profile.estimate_cardinality(lake)


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent amounts, such as flat fares or readings from a stuck meter."""
    return profile.find_frequent_amounts(Dataset(spark, data_dir).audit_trips())


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of audit rows, stratified by vendor, with weights."""
    audit_trips = Dataset(spark, data_dir).audit_trips()
    return stratified_sample(audit_trips, ["source", "vendor_id"], size, seed)
