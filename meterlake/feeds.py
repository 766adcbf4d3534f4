"""Trip feed definitions and the time window used for extraction."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column

from meterlake.functions.clock import as_column, wall_clock

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
TRIP_COLUMNS = ("vendor_id", PICKUP, DROPOFF, "total_amount", "passenger_count")


@dataclass(frozen=True)
class Feed:
    """The trip feed of one taxi fleet. Feeds differ only in their timestamp column prefix."""

    name: str
    prefix: str

    @property
    def pickup(self) -> str:
        return f"{self.prefix}_{PICKUP}"

    @property
    def dropoff(self) -> str:
        return f"{self.prefix}_{DROPOFF}"

    @property
    def required_fields(self) -> tuple[str, ...]:
        """The required source fields, as named in API pages and CSV exports."""
        return (
            "vendorid",
            "passenger_count",
            "total_amount",
            self.pickup,
            self.dropoff,
        )


YELLOW = Feed("yellow", "tpep")
GREEN = Feed("green", "lpep")
FEEDS = (YELLOW, GREEN)


@dataclass(frozen=True)
class TripWindow:
    """A wall-clock time range selecting trips with pickup >= `start` and dropoff <= `end`."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "trip times carry no zone, so a window's bounds must not either"
            )
        if self.start > self.end:
            raise ValueError(
                f"the window starts at {self.start}, after its end at {self.end}"
            )

    def holds(
        self, pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF
    ) -> Column:
        """Return a predicate for trips in the window. Trips with a null timestamp never match."""
        starts_in_window = as_column(pickup) >= wall_clock(self.start)
        return starts_in_window & (as_column(dropoff) <= wall_clock(self.end))

    def touches_month_of(self, timestamp: Column | str) -> Column:
        """Check whether the window overlaps a timestamp's month. Supports predicate pushdown."""
        last_day = self.end.replace(day=monthrange(self.end.year, self.end.month)[1])
        lower_bound = datetime.combine(self.start.replace(day=1), time.min)
        upper_bound = datetime.combine(last_day, time.max)
        return as_column(timestamp).between(
            wall_clock(lower_bound), wall_clock(upper_bound)
        )


# The business reporting period, used as the default by every job that takes a window.
REPORTING_WINDOW = TripWindow(datetime(2023, 1, 1), datetime(2023, 5, 31, 23, 59, 59))
