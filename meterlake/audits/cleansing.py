"""Reconciliation of the rows that cleansing keeps or rejects."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ReconciliationError
from meterlake.feeds import DROPOFF, PICKUP, YELLOW
from meterlake.functions.clock import date_of, month_label, month_start
from meterlake.functions.structs import named_struct
from meterlake.functions.trips import (
    cleansing_rules,
    is_clean,
    is_rejected,
    is_true,
    truncated_passenger_count,
)
from meterlake.operators.cleansing import get_rejected_rows
from meterlake.operators.conform import aggregate_by_source, tag_source
from meterlake.operators.joins import join_null_safe
from meterlake.plans.changes import read_current_core
from meterlake.sources.lake import Lake, Table
from meterlake.tables import (
    AUDIT_FIELDS,
    GOLD_VENDOR_DAILY,
    GOLD_VENDOR_MONTHLY,
    REASONS,
    silver_table,
)

REJECTED_TRIPS = Table(
    "quarantine",
    "rejected_trips",
    "Core rows that cleansing keeps out of silver, unchanged.",
    (*AUDIT_FIELDS, REASONS),
)


def quarantine_rejects(lake: Lake, audit: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with rejected rows, reconcile row counts, and return it."""
    lake.replace(REJECTED_TRIPS, get_rejected_rows(audit).hint("rebalance"))
    quarantined = lake.read(REJECTED_TRIPS)
    rejected_count = quarantined.agg(F.count("*")).scalar()
    counts = audit.agg(F.count("*").alias("rows"), F.count_if(is_clean()).alias("kept"))
    total_count, clean_count, rejected_count = counts.select(
        "*", rejected_count
    ).first()
    if clean_count + rejected_count != total_count:
        raise ReconciliationError(
            f"{clean_count} kept and {rejected_count} rejected rows out of {total_count}"
        )
    return quarantined


def count_rule_failures(audit: DataFrame) -> DataFrame:
    """Count cleansing failures per source and rule.

    Reports the rows that fail the rule, fail only that rule, fail it first, and remain after it.
    """
    rules = {name: is_true(rule) for name, rule in cleansing_rules().items()}
    predicates = list(rules.values())

    def all_of(conditions: list[Column]) -> Column:
        return reduce(and_, conditions, F.lit(True))

    def build_rule_counts(index: int, name: str) -> Column:
        earlier = predicates[:index]
        current = predicates[index]
        later = predicates[index + 1 :]
        return named_struct(
            {
                "rule_no": index + 1,
                "rule_name": name,
                "rows_failing": F.count_if(~current),
                "rows_failing_alone": F.count_if(~current & all_of(earlier + later)),
                "rows_dropped": F.count_if(~current & all_of(earlier)),
                "rows_left": F.count_if(current & all_of(earlier)),
            }
        )

    rule_counts = F.array(
        *(build_rule_counts(index, name) for index, name in enumerate(rules))
    )
    return aggregate_by_source(audit, rule_counts.alias("rules")).select(
        "source", F.inline("rules")
    )


def measure_cleansing_impact(audit: DataFrame) -> DataFrame:
    """Compare monthly trips, revenue and mean passengers per source before and after cleansing."""
    amount = F.col("total_amount")
    passengers = truncated_passenger_count()
    return (
        audit.groupBy("source", month_start(DROPOFF).alias("dropoff_month"))
        .agg(
            F.count("*").alias("trips_before"),
            F.count_if(is_clean()).alias("trips_after"),
            F.sum(amount).alias("revenue_before"),
            F.sum(F.when(is_clean(), amount)).alias("revenue_after"),
            F.avg(passengers).alias("avg_passengers_before"),
            F.avg(F.when(is_clean(), passengers)).alias("avg_passengers_after"),
        )
        .withColumn("dropoff_month", month_label("dropoff_month"))
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Reconcile row counts across core, silver and gold per source and pickup date.

    Dates found only in silver or gold are included and reported as unbalanced.
    """
    group_cols = ("source", date_of(PICKUP).alias("trip_date"))
    core_counts = (
        read_current_core(lake)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("core_rows"),
            F.count_if(is_rejected()).alias("dropped_rows"),
        )
    )
    silver_counts = (
        lake.read(silver_table(lake))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("silver_rows"))
    )
    gold_counts = tag_source(lake.read(GOLD_VENDOR_DAILY), YELLOW).select(
        "source", "trip_date", F.col("total_trips").alias("gold_trips")
    )
    measures = ("core_rows", "silver_rows", "dropped_rows", "gold_trips")
    is_silver_balanced = F.col("core_rows") == F.col("silver_rows") + F.col(
        "dropped_rows"
    )
    is_gold_balanced = F.coalesce("gold_trips", "silver_rows") == F.col("silver_rows")
    return (
        core_counts.unionByName(silver_counts, allowMissingColumns=True)
        .unionByName(gold_counts, allowMissingColumns=True)
        .groupBy("source", "trip_date")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
        .withColumn(
            "gold_trips", F.when(F.col("source") == YELLOW.name, F.col("gold_trips"))
        )
        .withColumn("is_balanced", is_silver_balanced & is_gold_balanced)
    )


def vendor_days_by_layer(lake: Lake) -> DataFrame:
    """Join core, silver and gold metrics per source, vendor and pickup date."""
    join_keys = ("source", "vendor_id", "trip_date")
    group_cols = (*join_keys[:2], date_of(PICKUP).alias("trip_date"))
    core_counts = (
        read_current_core(lake)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("core_rows"))
    )
    silver_metrics = lake.read(silver_table(lake)).groupBy(*group_cols)
    revenue = F.sum("total_amount").alias("revenue")
    silver_metrics = silver_metrics.agg(F.count("*").alias("silver_rows"), revenue)
    daily = tag_source(lake.read(GOLD_VENDOR_DAILY), YELLOW)
    monthly = lake.read(GOLD_VENDOR_MONTHLY).select(
        "vendor_id", "trip_month", F.col("total_trips").alias("month_trips")
    )
    daily = daily.withColumn("trip_month", month_label("trip_date"))
    gold_metrics = join_null_safe(
        daily, monthly, ["vendor_id", "trip_month"], "left"
    ).drop("trip_month")
    joined = join_null_safe(core_counts, silver_metrics, join_keys, "left").fillna(
        0, ["silver_rows", "revenue"]
    )
    return join_null_safe(joined, gold_metrics, join_keys, "left")
