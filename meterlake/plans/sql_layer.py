"""SQL views and parameterized queries over the lake for business teams."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from meterlake.feeds import DROPOFF, PICKUP, REPORTING_WINDOW, YELLOW, Feed, TripWindow
from meterlake.sources.lake import Lake, quote_sql_string
from meterlake.tables import SILVER_FIELDS, silver_table

# The pickup_month predicates duplicate the timestamp filters to enable partition pruning.
_YELLOW_TRIPS_IN_WINDOW = """
    FROM IDENTIFIER(:silver)
    WHERE source = 'yellow'
      AND pickup_datetime >= :window_start AND dropoff_datetime <= :window_end
      AND pickup_month BETWEEN trunc(date(:window_start), 'month') AND date(:window_end)
"""

MONTHLY_REVENUE_SQL = f"""
    SELECT month(dropoff_datetime) AS month,
           count(*) AS trips,
           sum(total_amount) AS revenue,
           avg(total_amount) AS avg_trip_amount,
           avg(sum(total_amount)) OVER () AS avg_monthly_revenue -- over twelve rows at most
    {_YELLOW_TRIPS_IN_WINDOW}
    GROUP BY month
    ORDER BY month
"""

HOURLY_PASSENGERS_SQL = f"""
    SELECT hour(pickup_datetime) AS hour,
           count(*) AS trips,
           avg(passenger_count) AS avg_passenger_count
    {_YELLOW_TRIPS_IN_WINDOW}
      AND month(pickup_month) = :month
    GROUP BY hour
    ORDER BY hour
"""


def run_sql(
    lake: Lake, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query with `:name` parameters. Values are bound as literals, never parsed as SQL.

    Naive datetimes are passed as strings so Spark compares them with trip timestamps as wall-clock
    times. Otherwise it would interpret them in the machine's local time zone.
    """
    sql_args = {
        name: (
            value.isoformat()
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )
        for name, value in (parameters or {}).items()
    }
    return lake.spark.sql(query, args=sql_args)


def create_business_view(lake: Lake, feed: Feed = YELLOW) -> str:
    """Create a view of a feed's silver trips with the publisher's column names; return its name."""
    view = f"{lake.create_layer('business')}.{feed.name}_trips"
    comments = {column.name: column.comment for column in SILVER_FIELDS}
    silver_names = ("vendor_id", "passenger_count", "total_amount", PICKUP, DROPOFF)
    columns = ", ".join(
        f"{name} COMMENT {quote_sql_string(comments[silver_name])}"
        for name, silver_name in zip(feed.required_fields, silver_names, strict=True)
    )
    lake.spark.sql(f"""
        CREATE OR REPLACE VIEW {view} ({columns})
        COMMENT 'Cleansed trips of the {feed.name} feed, named as the publisher names them.'
        AS SELECT {", ".join(silver_names)}
        FROM {lake.declare(silver_table(lake))}
        WHERE source = {quote_sql_string(feed.name)}
    """)
    return view


def monthly_revenue(lake: Lake, window: TripWindow = REPORTING_WINDOW) -> DataFrame:
    """Return yellow taxi revenue by dropoff month, with per-trip and monthly averages."""
    return run_sql(lake, MONTHLY_REVENUE_SQL, _base_sql_parameters(lake, window))


def hourly_passengers(
    lake: Lake, month: int, window: TripWindow = REPORTING_WINDOW
) -> DataFrame:
    """Return yellow trip counts and average passengers by pickup hour for a calendar month."""
    return run_sql(
        lake,
        HOURLY_PASSENGERS_SQL,
        {**_base_sql_parameters(lake, window), "month": month},
    )


def _base_sql_parameters(lake: Lake, window: TripWindow) -> dict[str, object]:
    silver = lake.declare(silver_table(lake))
    return {"silver": silver, "window_start": window.start, "window_end": window.end}
