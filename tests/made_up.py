"""Builders for small test inputs. All data is synthetic, including the corrupted text."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterlake.feeds import FEEDS, TRIP_COLUMNS, YELLOW, Feed
from meterlake.session import create_local_df
from meterlake.sources.pages import FETCH_SCHEMA

TRIP_SCHEMA = (
    "vendor_id STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
    "total_amount FLOAT, passenger_count FLOAT"
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    pickup: str | None = "2023-05-01 12:00",
    minutes: float | None = 10,
    amount: float | None = 20.0,
    passengers: float | None = 1.0,
    vendor: str | None = "1",
) -> tuple:
    """Build a core trip row. The defaults are valid and within the reporting window."""
    start = at(pickup or "2023-05-01 12:00")
    end = None if minutes is None else start + timedelta(minutes=minutes)
    return (vendor, start if pickup else None, end, amount, passengers)


def create_audit_df(
    spark: SparkSession, trips: Iterable[tuple], source: str = "yellow"
) -> DataFrame:
    return create_local_df(
        spark, [(source, *row) for row in trips], f"source STRING, {TRIP_SCHEMA}"
    )


def create_core_df(
    spark: SparkSession, trips: Iterable[tuple], feed: Feed = YELLOW
) -> DataFrame:
    columns = (
        "vendor_id",
        feed.pickup,
        feed.dropoff,
        "total_amount",
        "passenger_count",
    )
    return create_local_df(spark, trips, TRIP_SCHEMA).toDF(*columns)


def record(row: tuple, feed: Feed = YELLOW) -> dict[str, str]:
    """Convert a core row to an API record, omitting null fields."""
    vendor, pickup, dropoff, amount, passengers = row
    values = {
        "vendorid": vendor,
        feed.pickup: pickup and pickup.isoformat(timespec="milliseconds"),
        feed.dropoff: dropoff and dropoff.isoformat(timespec="milliseconds"),
        "total_amount": amount,
        "passenger_count": passengers,
    }
    return {key: str(value) for key, value in values.items() if value is not None}


def create_fetch_log_df(
    spark: SparkSession, responses: Sequence[tuple], page_limit: int = 4
) -> DataFrame:
    """Build the fetch log for one load from (offset, body) or (offset, body, status) tuples.

    A body may be a list of records, which is serialized as JSON.
    """
    rows = []
    for fetch_id, (offset, body, *status) in enumerate(responses, start=1):
        text = json.dumps(body) if isinstance(body, list) else body
        rows.append(
            (
                fetch_id,
                1,
                offset,
                page_limit,
                at("2023-06-01"),
                *(status or [200]),
                text,
            )
        )
    return create_local_df(spark, rows, FETCH_SCHEMA)


def paged(
    spark: SparkSession, trips: Sequence[tuple], feed: Feed = YELLOW, size: int = 4
):
    """Build an error-free fetch log for `trips`, ending in a partial or empty page."""
    records = [record(row, feed) for row in trips]
    offsets = range(0, len(records) + 1, size)
    return create_fetch_log_df(
        spark, [(n, records[n : n + size]) for n in offsets], size
    )


_VENDORS = [
    "1",
    "2",
    "2",
    "2",
    "02",
    " 2",
    "",
    None,
    "UNK",
    "unk",
    "vé-7",
    '7,"b"',
    "🚕",
    "２",
]
_AMOUNTS = [0.0, 0.01, 5.0, 5.0, 14.3, 14.3, 20.0, 1234.5, 9.9e8, -5.0, -14.3, None]
_PASSENGER_COUNTS = [
    1.0,
    1.0,
    1.0,
    2.0,
    3.0,
    0.0,
    -1.0,
    0.5,
    1.9,
    8.0,
    8.5,
    9.0,
    9.9e8,
    None,
]
_DURATIONS_SECONDS = [
    1e-6,
    0.25,
    60,
    300,
    300,
    600,
    1800,
    3600,
    7200,
    86400,
    900000.5,
    4e7,
    0,
    -60,
    None,
]
# Reporting window bounds, both DST transitions, month and load window boundaries, outlier years.
_BASE_TIMESTAMPS = [
    "2023-01-01 00:00",
    "2023-01-08 00:00",
    "2023-01-29 10:00",
    "2023-02-05 10:00",
    "2023-03-12 02:30",
    "2023-04-30 23:30",
    "2023-05-01 12:00",
    "2023-05-02 12:00",
    "2023-05-31 23:59:59",
    "2023-11-05 01:30",
    "0001-01-05 00:00",
    "1582-10-10 12:00",
    "1969-12-31 23:59:59",
    "2001-05-01 00:00",
    "9997-12-31 23:00",
]
_OFFSETS_SECONDS = [
    0,
    0,
    0,
    -1,
    1,
    -0.5,
    1e-6,
    -300,
    -600,
    600,
    1800,
    3600,
    5400.001,
    -86400,
]
_INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "1e3",
    "$5",
    "5.",
    ".5",
    "+5",
    "３",
    "1 2",
    "5\t",
    "1234567890",
]
_EDGE_CASE_NUMBERS = [" 7.125 ", "1,208.15", "007", "-0.005", "0.005", "2.0", "1.999"]
_PAGE_TIMESTAMPS = [
    "",
    "2023-02-30T10:00:00",
    "2023-05-01T24:00:00",
    "2023-05-01 10:00:00",
    "2023-05-01T10:00:00Z",
    "2023-05-01T10:00:00.5",
    " 2023-05-01T10:00:00 ",
]
_EXPORT_TIMESTAMPS = [
    "",
    "02/30/2023 10:00:00 AM",
    "05/01/2023 13:00:00 PM",
    "05/01/2023 00:10:00 AM",
    "5/1/2023 1:05:00 AM",
    "05/01/2023",
    " 05/01/2023 12:05:00 am ",
]
_INVALID_RESPONSES = [
    (200, '{"error": true}'),
    (200, '[{"vendorid": "1"'),
    (200, '[{"vendorid": "1"}] and more'),
    (200, '[{"vendorid": "1"}][]'),
    (200, '[{"vendorid": "1"}, null]'),
    (200, '[{"vendorid": "1"}],[]] and more'),
    (200, '[{"vendorid": "1"}],null]'),
    (200, "[1, 2]"),
    (200, "[{'vendorid': '1'}]"),
    (200, ""),
    (200, None),
    (500, "[]"),
    (None, None),
]
_WINDOWS = [
    (1, "2023-01-01", "2023-01-07 23:59:59"),
    (2, "2023-01-08", "2023-02-05 10:00"),
    (4, "2023-01-01", "2023-01-07 23:59:59"),
    (5, "2023-05-01 12:00", "2023-05-01 12:30"),
    (7, "2023-03-12 02:30", "2023-05-01 12:10"),
    (8, "2023-09-03", "2023-09-09 23:59:59"),
    (9, "2023-05-31", "2023-05-02"),
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_TRIP_TYPES = [
    pa.string(),
    _TIMESTAMP_TYPE,
    _TIMESTAMP_TYPE,
    pa.float32(),
    pa.float32(),
]
_FETCH_TYPES = {
    "fetch_id": pa.int64(),
    "load_id": pa.int64(),
    "page_offset": pa.int64(),
    "page_limit": pa.int32(),
    "fetched_at": _TIMESTAMP_TYPE,
    "http_status": pa.int32(),
    "body": pa.string(),
}


class EdgeCaseDataset:
    """Writes every table of a synthetic dataset with many ties, boundary cases and invalid records."""

    def __init__(self, folder: Path, size: int, seed: int = 0):
        self.folder = folder
        self.size = size
        self.random = random.Random(seed)

    def write(self) -> str:
        files = []
        for feed in FEEDS:
            columns = ["vendor_id", feed.pickup, feed.dropoff, *TRIP_COLUMNS[3:]]
            self._table(
                f"{feed.name}_trips", dict(zip(columns, _TRIP_TYPES)), self._trips()
            )
            source_trips = self._trips()
            self._table(
                f"{feed.name}_api_pages",
                _FETCH_TYPES,
                self._fetches(feed, source_trips),
            )
            header = self._export_header(feed)
            export_rows = [
                self._export_row(row) for row in source_trips[self.size // 10 :]
            ]
            self._table(
                f"{feed.name}_export", dict.fromkeys(header, pa.string()), export_rows
            )
            files += [
                (feed.name, "made_up.csv", text)
                for text in self._files(header, export_rows)
            ]
        string_fields = dict.fromkeys(("feed", "file_name", "csv_text"), pa.string())
        file_rows = [(n, *file) for n, file in enumerate(files)]
        self._table("export_files", {"file_id": pa.int64(), **string_fields}, file_rows)

        trip_fields = {"feed": pa.string(), **dict(zip(TRIP_COLUMNS, _TRIP_TYPES))}
        self._table(
            "trip_arrivals",
            {"arrived_at": _TIMESTAMP_TYPE, **trip_fields},
            self._arrivals(),
        )
        self._table(
            "trip_reloads",
            {"reloaded_at": _TIMESTAMP_TYPE, **trip_fields},
            self._reloads(),
        )
        windows = [(n, at(start), at(end)) for n, start, end in _WINDOWS]
        window_fields = {
            "window_id": pa.int64(),
            "start_date": _TIMESTAMP_TYPE,
            "end_date": _TIMESTAMP_TYPE,
        }
        self._table("load_windows", window_fields, windows)
        return str(self.folder)

    def _table(self, name: str, types: dict[str, pa.DataType], rows: list) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, self.folder / f"{name}.parquet", row_group_size=200)

    def _sometimes(self, default, alternatives: Sequence, probability: float = 0.05):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def _trips(self) -> list[tuple]:
        choice, rows = self.random.choice, []
        for _ in range(self.size):
            pickup = at(choice(_BASE_TIMESTAMPS)) + timedelta(
                seconds=choice(_OFFSETS_SECONDS)
            )
            seconds = choice(_DURATIONS_SECONDS)
            dropoff = None if seconds is None else pickup + timedelta(seconds=seconds)
            timestamps = (self._sometimes(pickup, [None]), dropoff)
            vendor = choice(_VENDORS)
            for _ in range(choice([1, 1, 1, 3])):
                row = (vendor, *timestamps, choice(_AMOUNTS), choice(_PASSENGER_COUNTS))
                rows += [row] * choice([1, 1, 2])
        return rows + [trip(vendor="2")] * (len(rows) // 2)

    def _record(self, row: tuple, feed: Feed) -> dict:
        fields = record(row, feed)
        for key in list(fields):
            edge_cases = (
                _PAGE_TIMESTAMPS
                if "datetime" in key
                else _INVALID_NUMBERS + _EDGE_CASE_NUMBERS
            )
            fields[key] = self._sometimes(fields[key], [*edge_cases, None], 0.03)
        fields |= self._sometimes({}, [{"tip": "1"}, {"Tip": None}])
        return {
            self._sometimes(key, [key.upper()]): value for key, value in fields.items()
        }

    def _fetches(self, feed: Feed, trips: list[tuple]) -> list[tuple]:
        responses, num_loads = [], 8 if trips else 0
        for load_id in range(num_loads):
            limit = self.random.choice([3, 10, 50])
            fault_rate = load_id / 40
            sorted_trips = sorted(
                trips[load_id::num_loads], key=lambda row: row[1] or datetime.min
            )
            for offset in range(
                0, len(sorted_trips) + self.random.choice([-limit, 1, 99]), limit
            ):
                for _ in range(self._sometimes(1, [0, 2, 3], fault_rate)):
                    rows = sorted_trips[
                        offset : offset + self._sometimes(limit, [1], fault_rate / 8)
                    ]
                    body = json.dumps(
                        [self._record(row, feed) for row in rows], indent=load_id % 2
                    )
                    response = self._sometimes(
                        (200, body), _INVALID_RESPONSES, fault_rate
                    )
                    responses.append(
                        (load_id, offset, limit, at("2023-06-01"), *response)
                    )
        if trips:
            responses += [
                (num_loads, 10, 10, at("2023-06-01"), *response)
                for response in _INVALID_RESPONSES
            ]
        self.random.shuffle(responses)
        return [(fetch_id, *response) for fetch_id, response in enumerate(responses)]

    @staticmethod
    def _export_header(feed: Feed) -> list[str]:
        passthrough_columns = [
            "trip_distance",
            "store_and_fwd_flag",
            "pulocationid",
            "payment_type",
        ]
        feed_specific_column = "airport_fee" if feed == YELLOW else "trip_type"
        leading_columns = ["vendorid", feed.pickup, feed.dropoff, "passenger_count"]
        return [
            *leading_columns,
            *passthrough_columns,
            "total_amount",
            feed_specific_column,
        ]

    def _export_row(self, row: tuple) -> list:
        vendor, pickup, dropoff, *numbers = row
        timestamps = [ts and f"{ts:%m/%d/%Y %I:%M:%S %p}" for ts in (pickup, dropoff)]
        amount, passengers = (
            self._sometimes(
                None if number is None else f"{number:,}",
                _INVALID_NUMBERS + _EDGE_CASE_NUMBERS,
            )
            for number in numbers
        )
        *passthrough_values, feed_specific_value = (
            self.random.choice(["1", " N ", "", None]) for _ in range(5)
        )
        timestamps = [self._sometimes(ts, _EXPORT_TIMESTAMPS) for ts in timestamps]
        return [
            vendor,
            *timestamps,
            passengers,
            *passthrough_values,
            amount,
            feed_specific_value,
        ]

    def _files(self, header: list[str], rows: list[list]) -> list[str | None]:
        def format_csv_line(fields: list[str | None]) -> str:
            values = [field or "" for field in fields]
            quoted_values = ['"' + value.replace('"', '""') + '"' for value in values]
            return ",".join(
                quoted if set(value) & set(',"') else self._sometimes(value, [quoted])
                for value, quoted in zip(values, quoted_values)
            )

        files = [None, "", format_csv_line(header)] if rows else []
        for start in range(0, len(rows), 60):
            column_indices = self.random.sample(
                range(len(header)), self.random.choice([7, 10, 10])
            )
            lines = [
                format_csv_line(
                    [
                        self._sometimes(header[n], [header[n].upper()], 0.3)
                        for n in column_indices
                    ]
                )
            ]
            for row in rows[start : start + 60]:
                fields = [row[n] for n in column_indices]
                lines.append(
                    format_csv_line(
                        self._sometimes(fields, [fields[:3], [*fields, "more"], []])
                    )
                )
            line_ending = self.random.choice(["\n", "\r\n"])
            prefix = self.random.choice(
                ["", "\N{ZERO WIDTH NO-BREAK SPACE}", line_ending]
            )
            files.append(
                prefix + line_ending.join(lines) + self.random.choice(["", line_ending])
            )
        return files

    def _arrivals(self) -> list[tuple]:
        delays = [-60, 0, 3600, 3601, 90_000, 90_000.000001, 3e6]
        return [
            (
                (row[1] or at("2023-05-01")).replace(minute=0, second=0, microsecond=0)
                + timedelta(seconds=self.random.choice(delays)),
                self.random.choice(FEEDS).name,
                *row,
            )
            for row in self._trips()
        ]

    def _reloads(self) -> list[tuple]:
        reload_times = [at("2023-07-01"), at("2023-07-01"), at("2023-08-01")]
        rows = [
            (self.random.choice(reload_times), self.random.choice(FEEDS).name, *row)
            for row in self._trips()[: self.size // 8]
        ]
        null_passengers_row = (
            at("2023-09-01"),
            "yellow",
            *trip("2023-03-12 02:30", passengers=None),
        )
        new_date_row = (at("2023-09-01"), "green", *trip("2023-08-15 09:00"))
        return rows and [*rows, null_passengers_row, new_date_row]
