"""The command line: `python -m meterlake COMMAND`, or the same through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MeterlakeError
from meterlake.feeds import FEEDS, REPORTING_WINDOW, Feed, TripWindow
from meterlake.inventory import CORE_TABLES, attach_stored_tables
from meterlake.plans import incremental, layers
from meterlake.plans.backfill import backfill_days
from meterlake.plans.compaction import TARGET_FILE_BYTES, compact
from meterlake.plans.extract import extract_feed
from meterlake.plans.fill import fill_core
from meterlake.plans.merge import ingest_delivery
from meterlake.plans.paged_core import PagedCore, load_resumably
from meterlake.plans.publish import publish_months
from meterlake.plans.sql_layer import create_business_view, run_sql
from meterlake.queries import all_queries
from meterlake.reports.analysis import analyze_files
from meterlake.reports.demand import MAY
from meterlake.session import get_or_create_session
from meterlake.sources.api import TripApi
from meterlake.sources.dataset import ARRIVAL_SCHEMA, Dataset
from meterlake.sources.lake import Lake
from meterlake.sources.pages import FETCH_SCHEMA
from meterlake.streaming import trips as live_trips
from meterlake.streaming.pages import ingest_pages
from meterlake.streaming.runner import Streams, read_landing_stream
from meterlake.streaming.spells import vendor_activity
from meterlake.tables import core_table, silver_table

Arguments = argparse.Namespace

_FEEDS = {feed.name: feed for feed in FEEDS}
_TRIP_STREAMS = {
    "silver": live_trips.silver_trips,
    "gold": live_trips.gold_vendor_daily,
    "hourly-passengers": live_trips.hourly_passengers,
    "monthly-revenue": live_trips.monthly_revenue,
    "feed-health": live_trips.feed_health,
    "vendor-activity": vendor_activity,
}


def _lake_from_args(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.prefix, args.daily_silver)


def _window_from_args(args: Arguments) -> TripWindow:
    return TripWindow(args.start, args.end)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _api(feed: Feed, url: str, args: Arguments) -> TripApi:
    return TripApi(feed, url, args.page_size, args.lanes, args.pause)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Download a feed from its API into core. The token is read from METERLAKE_API_TOKEN."""
    api = _api(_FEEDS[args.feed], args.url, args)
    options = {
        name: getattr(args, name) for name in ("strict", "accept_missing", "replace")
    }
    print(
        extract_feed(
            _lake_from_args(spark, args),
            api,
            args.load_id,
            _window_from_args(args),
            **options,
        )
    )


def build_live(spark: SparkSession, args: Arguments) -> None:
    """Rebuild core, silver and gold from both APIs. Repeat the load id to resume."""
    apis = [_api(feed, getattr(args, f"{feed.name}_url"), args) for feed in FEEDS]
    options = {"strict": args.strict, "accept_missing": args.accept_missing}
    layers.build_from_apis(
        _lake_from_args(spark, args),
        apis,
        args.load_id,
        _window_from_args(args),
        **options,
    )


def refine(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver and all gold tables from the stored core tables."""
    lake = _lake_from_args(spark, args)
    layers.refine(lake, partial(CORE_TABLES[args.core], lake))


def fill(spark: SparkSession, args: Arguments) -> None:
    """Add to core the trips of a dataset's exports that the API's pages lacked."""
    exports = Dataset(spark, args.data).all_exports()
    print(
        fill_core(_lake_from_args(spark, args), exports, _window_from_args(args)),
        "trips added",
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild core, silver and daily gold from a dataset's API pages."""
    fetches = Dataset(spark, args.data).all_fetches()
    options = {"strict": args.strict, "build_id": args.build_id}
    layers.build_layers(
        _lake_from_args(spark, args), fetches, _window_from_args(args), **options
    )


def load_pages(spark: SparkSession, args: Arguments) -> None:
    """Store those of a dataset's API pages that are not stored yet, in resumable batches."""
    core = PagedCore(_lake_from_args(spark, args), _FEEDS[args.feed])
    fetches = Dataset(spark, args.data).fetches(core.feed)
    print(
        load_resumably(core, fetches, _window_from_args(args), args.batches),
        "pages stored",
    )


def load_windows(spark: SparkSession, args: Arguments) -> None:
    """Load a dataset's trips for the windows of its schedule that are not finished yet."""
    lake = _lake_from_args(spark, args)
    feed = _FEEDS[args.feed]
    data = Dataset(spark, args.data)
    count = incremental.load_windows(
        lake, feed, data.core(feed), data.load_windows(), args.at_most
    )
    print(count, "windows loaded")


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Replace the days that a dataset has reloads for, in core, silver and gold."""
    backfill_days(_lake_from_args(spark, args), Dataset(spark, args.data).reloads())


def merge(spark: SparkSession, args: Arguments) -> None:
    """Add a dataset's arrivals to core, silver and gold, once per delivery id."""
    ingest_delivery(
        _lake_from_args(spark, args),
        Dataset(spark, args.data).arrivals(),
        args.delivery_id,
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish silver as one folder per feed and month, and deliver the manifest."""
    lake = _lake_from_args(spark, args)
    _write_or_show(publish_months(lake, lake.read(silver_table(lake))), args)


def compact_core(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a feed's core table into fewer, larger files."""
    print(
        compact(
            _lake_from_args(spark, args), core_table(_FEEDS[args.feed]), args.file_bytes
        )
    )


def stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Ingest the fetches that land in a folder into core."""
    streams = Streams(_lake_from_args(spark, args), args.interval)
    fetches = read_landing_stream(spark, args.landing, FETCH_SCHEMA, args.batch_bytes)
    streams.drain(
        ingest_pages(streams, fetches, _FEEDS[args.feed], _window_from_args(args))
    )


def stream_trips(spark: SparkSession, args: Arguments) -> None:
    """Keep tables current from the trips that land in a folder."""
    streams = Streams(_lake_from_args(spark, args), args.interval)
    arrivals = read_landing_stream(
        spark, args.landing, ARRIVAL_SCHEMA, args.batch_bytes
    )
    streams.drain(
        [query for job in args.jobs for query in _TRIP_STREAMS[job](streams, arrivals)]
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the lake's tables and business views."""
    lake = _lake_from_args(spark, args)
    attach_stored_tables(lake)
    for feed in FEEDS:
        create_business_view(lake, feed)
    _write_or_show(run_sql(lake, args.text, dict(args.param)), args)


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Print the monthly revenue and the hourly passengers from the feeds' CSV files."""
    analysis = analyze_files(
        spark, {feed: getattr(args, feed.name) for feed in FEEDS}, args.month
    )
    analysis.described_revenue.show(truncate=False)
    analysis.formatted_revenue.show(truncate=False)
    analysis.hourly_passengers.show(24)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries on a dataset."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _build_parent_parser(**options: dict) -> argparse.ArgumentParser:
    """Options that several commands share, given as `argparse` keywords by name."""
    parser = argparse.ArgumentParser(add_help=False)
    for name, keywords in options.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **keywords)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    lake = _build_parent_parser(
        lake={"required": True, "help": "root folder of the lake"},
        prefix={"default": "", "help": "text in front of the lake's namespace names"},
        daily_silver={
            "action": "store_true",
            "help": "partition a new lake's silver by day",
        },
    )
    window = _build_parent_parser(
        start={"type": datetime.fromisoformat, "default": REPORTING_WINDOW.start},
        end={"type": datetime.fromisoformat, "default": REPORTING_WINDOW.end},
    )
    result = _build_parent_parser(
        output={
            "help": "write all rows to this new Parquet folder instead of printing some"
        },
        rows={"type": int, "default": 20, "help": "how many rows to print"},
    )
    stream = _build_parent_parser(
        landing={"required": True, "help": "folder in which Parquet files land"},
        interval={
            "help": "keep running, e.g. every '5 minutes'; else stop when caught up"
        },
        batch_bytes={"help": "most input per batch, such as 50g"},
    )
    download = _build_parent_parser(
        load_id={"required": True, "type": int, "help": "a new number for each load"},
        page_size={"type": int, "default": TripApi.page_size},
        lanes={"type": int, "default": TripApi.lanes, "help": "requests at once"},
        pause={"type": float, "default": TripApi.pause_seconds, "help": "in seconds"},
        accept_missing={
            "action": "store_true",
            "help": "end a load at a page that does not come",
        },
    )
    data = _build_parent_parser(
        data={"required": True, "help": "folder of landed tables"}
    )
    feed = _build_parent_parser(feed={"required": True, "choices": list(_FEEDS)})
    strict = _build_parent_parser(
        strict={"action": "store_true", "help": "fail on missing or malformed input"}
    )

    parser = argparse.ArgumentParser(
        prog="meterlake", description="A lakehouse for taxi trips."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(run=run)
        return added

    options = command(extract, lake, feed, window, strict, download)
    options.add_argument("--url", required=True, help="the feed's endpoint")
    options.add_argument(
        "--replace", action="store_true", help="replace core instead of appending"
    )
    options = command(build_live, lake, window, strict, download)
    for name in _FEEDS:
        options.add_argument(f"--{name}-url", required=True, help="the feed's endpoint")
    command(fill, lake, data, window)
    options = command(refine, lake)
    options.add_argument(
        "--core", choices=list(CORE_TABLES), default="plain", help="what to read"
    )
    options = command(build, lake, data, window, strict)
    options.add_argument(
        "--build-id", help="skip the tasks already finished under this id"
    )
    command(load_pages, lake, data, feed, window).add_argument(
        "--batches", type=int, default=8
    )
    command(load_windows, lake, data, feed).add_argument("--at-most", type=int)
    command(backfill, lake, data)
    command(merge, lake, data).add_argument("--delivery-id", required=True)
    command(publish, lake, result)
    options = command(compact_core, lake, feed)
    options.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    command(stream_pages, lake, stream, feed, window)
    command(stream_trips, lake, stream).add_argument(
        "jobs", nargs="+", choices=list(_TRIP_STREAMS)
    )
    options = command(sql, lake, result)
    options.add_argument("text", help="the statement, with :name for each parameter")
    options.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    options = command(analyze)
    for name in _FEEDS:
        options.add_argument(
            f"--{name}", required=True, nargs="+", help="CSV files or folders"
        )
    options.add_argument("--month", type=int, default=MAY)

    queries = all_queries()
    options = command(query, data, result)
    options.add_argument("name", choices=list(queries), metavar="NAME")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run)}" for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a job finds fault with its data."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or get_or_create_session(args.master), args
        )
    except MeterlakeError as error:
        print(f"meterlake: {error}", file=sys.stderr)
        return 1
    return 0
