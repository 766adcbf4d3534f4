"""Table definitions for the core, silver and gold layers.

Job-specific tables, such as quarantine tables, are defined alongside their job.
"""

from dataclasses import replace

from meterlake.feeds import DROPOFF, FEEDS, PICKUP, Feed
from meterlake.sources.lake import Field, Lake, Table

SOURCE = Field("source", "STRING", "Feed that delivered the trip: yellow or green.")
VENDOR = Field(
    "vendor_id", "STRING", "Who sent the record, exactly as spelled; may be null."
)
PICKUP_TIME = Field(
    PICKUP, "TIMESTAMP_NTZ", "Start of the ride, by the local wall clock."
)
DROPOFF_TIME = Field(
    DROPOFF, "TIMESTAMP_NTZ", "End of the ride, by the local wall clock."
)
AMOUNT = Field(
    "total_amount", "FLOAT", "Everything charged for the ride, cash tips aside."
)
PASSENGERS = Field("passenger_count", "FLOAT", "People on board, as reported.")
REASONS = Field(
    "reasons", "STRING", "Everything that is wrong with the trip, joined by commas."
)

LOAD_ID = Field("load_id", "BIGINT", "Extraction run that asked for the page.")
PAGE_OFFSET = Field(
    "page_offset", "BIGINT", "Records of the load that precede the page."
)
FETCH_ID = Field("fetch_id", "BIGINT", "Request to the trip API.")
HTTP_STATUS = Field("http_status", "INT", "Status of the answer; null if none came.")
BODY = Field("body", "STRING", "The answer as received.", bulky=True)
RECORD_NO = Field(
    "record_no", "INT", "Place of the record in its page, counted from 1."
)
BATCH_NO = Field("batch_no", "BIGINT", "Batch that stored the row, counted from 0.")

TRIP_FIELDS = (VENDOR, PICKUP_TIME, DROPOFF_TIME, AMOUNT, PASSENGERS)
AUDIT_FIELDS = (SOURCE, *TRIP_FIELDS)

SILVER_FIELDS = (
    VENDOR,
    PICKUP_TIME,
    DROPOFF_TIME,
    replace(AMOUNT, type="DOUBLE"),
    Field("passenger_count", "INT", "People on board, truncated to a whole number."),
    SOURCE,
)

_PICKUP_MONTH = Field(
    "pickup_month",
    "DATE",
    "First date of the pickup month.",
    f"trunc(date({PICKUP}), 'month')",
)
_PICKUP_DATE = Field("pickup_date", "DATE", "Date of the pickup.", f"date({PICKUP})")

_IS_ABOVE_AVERAGE = Field(
    "is_above_average",
    "BOOLEAN",
    "Whether total_trips exceeds its mean over the whole table.",
)


def core_fields(feed: Feed) -> tuple[Field, ...]:
    """Return the five trip fields with the feed's source column names."""
    pickup = replace(PICKUP_TIME, name=feed.pickup)
    dropoff = replace(DROPOFF_TIME, name=feed.dropoff)
    return (VENDOR, pickup, dropoff, AMOUNT, PASSENGERS)


def core_table(feed: Feed) -> Table:
    """Return the definition of a feed's core audit table."""
    return Table(
        "core",
        f"{feed.name}_trips",
        f"Trips of the {feed.name} feed as extracted: typed and windowed, but never cleansed.",
        core_fields(feed),
        external=True,
    )


ARRIVED_TRIPS = Table(
    "core",
    "arrived_trips",
    "Trips of all feeds that were delivered on top of the extracted ones, never cleansed.",
    (*AUDIT_FIELDS, Field("delivery_id", "STRING", "Delivery that brought the trip.")),
    external=True,
)

RELOADED_TRIPS = Table(
    "core",
    "reloaded_trips",
    "Whole pickup days that were extracted again. A day's latest reload supersedes its extract.",
    (
        *AUDIT_FIELDS,
        Field("reloaded_at", "TIMESTAMP_NTZ", "When the day was extracted again."),
    ),
    external=True,
)


def silver_table(lake: Lake) -> Table:
    """Return the table of cleansed trips from all feeds, partitioned as configured on the lake."""
    partition_fields = (
        (_PICKUP_MONTH, _PICKUP_DATE) if lake.daily_silver else (_PICKUP_MONTH,)
    )
    return Table(
        "silver",
        "trips",
        "Trips of all feeds with an amount of zero or more, a passenger count and a duration.",
        SILVER_FIELDS + partition_fields,
        partition_by=("source", *(field.name for field in partition_fields)),
    )


GOLD_VENDOR_DAILY = Table(
    "gold",
    "vendor_daily",
    "Clean yellow trips per vendor and pickup date, with the busy days flagged.",
    (
        VENDOR,
        Field("trip_date", "DATE", "Date of the pickups."),
        Field("total_trips", "INT", "Trips that the vendor began on that date."),
        _IS_ABOVE_AVERAGE,
    ),
)

GOLD_CHANGES = Table(
    "gold",
    "vendor_daily_changes",
    "The rows of daily gold that each delivery or backfill changed, as it left them.",
    (
        *GOLD_VENDOR_DAILY.fields,
        Field("change", "STRING", "One of inserted, recounted and reflagged."),
        Field("change_id", "STRING", "Delivery or backfill that made the change."),
    ),
    partition_by=("change_id",),
)

GOLD_VENDOR_MONTHLY = Table(
    "gold",
    "vendor_monthly",
    "Clean yellow trips per vendor and pickup month, with the busy months flagged.",
    (
        VENDOR,
        Field("trip_month", "STRING", "Month of the pickups, as yyyy-MM."),
        Field("total_trips", "BIGINT", "Trips that the vendor began in that month."),
        _IS_ABOVE_AVERAGE,
    ),
)

GOLD_REVENUE_ROLLUP = Table(
    "gold",
    "revenue_rollup",
    "Clean trips, passengers and revenue, with subtotals from vendor up to the whole fleet.",
    (
        Field(
            "level",
            "STRING",
            "Finest column grouped by: vendor, month, source or fleet.",
        ),
        Field("source", "STRING", "Feed of the trips; null at the fleet level."),
        Field(
            "dropoff_month",
            "STRING",
            "Month of the dropoffs as yyyy-MM; null above its level.",
        ),
        Field(
            "vendor_id",
            "STRING",
            "Vendor code; null above its level, and where unknown.",
        ),
        Field("trips", "BIGINT", "Number of trips."),
        Field("passengers", "BIGINT", "People carried."),
        Field("revenue", "DOUBLE", "Sum of the amounts charged."),
    ),
)


def layer_tables(lake: Lake) -> dict[str, Table]:
    """Return the core, silver and gold tables keyed by role, in build order."""
    core_tables = {f"core_{feed.name}": core_table(feed) for feed in FEEDS}
    return {**core_tables, "silver": silver_table(lake), "gold": GOLD_VENDOR_DAILY}
