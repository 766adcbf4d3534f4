"""Build the layers in order: API pages to core, core to silver, silver to gold."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.feeds import FEEDS, PICKUP, REPORTING_WINDOW, Feed, TripWindow
from meterlake.operators.aggregates import preaggregate_trips
from meterlake.operators.cleansing import cleanse
from meterlake.operators.conform import union_all
from meterlake.plans.changes import read_current_core, apply_pending_changes
from meterlake.plans.core import load_core
from meterlake.plans.extract import Endpoint, extract_feed
from meterlake.plans.gold import daily_counts, flag_daily_counts, flag_monthly_counts
from meterlake.plans.journal import Journal
from meterlake.reports.revenue import rollup
from meterlake.session import materialize
from meterlake.sources.lake import Lake, Table
from meterlake.tables import (
    GOLD_REVENUE_ROLLUP,
    GOLD_VENDOR_DAILY,
    GOLD_VENDOR_MONTHLY,
    core_table,
    layer_tables,
    silver_table,
)

log = logging.getLogger(__name__)


def build_silver(
    lake: Lake,
    feeds: Iterable[Feed] = FEEDS,
    core_of: Callable[[Feed], Table] = core_table,
    busy: TripWindow = REPORTING_WINDOW,
) -> DataFrame:
    """Overwrite silver with cleansed core trips, including reloads and deliveries, and return it.

    `core_of` maps a feed to its core table, for lakes that load core by window or by page.
    `busy` marks the months that hold most trips. With monthly partitioning these are written
    without a shuffle, which would create too many files with daily partitioning. The choice of
    `busy` does not affect silver's contents.
    """
    apply_pending_changes(lake)
    silver = silver_table(lake)
    trips = cleanse(read_current_core(lake, feeds, core_of)).select(*silver.columns)
    if lake.daily_silver:
        lake.replace(silver, trips)
    else:
        in_busy_month = busy.touches_month_of(PICKUP)
        lake.replace(
            silver, trips.filter(~in_busy_month), bulk=trips.filter(in_busy_month)
        )
    return lake.read(silver)


def build_gold(lake: Lake, preaggregated: DataFrame | None = None) -> DataFrame:
    """Overwrite daily gold with yellow trip counts from the silver table, and return it.

    Pass `preaggregated` silver trips to avoid scanning the table again.
    """
    silver = lake.read(silver_table(lake)) if preaggregated is None else preaggregated
    lake.replace(GOLD_VENDOR_DAILY, flag_daily_counts(daily_counts(silver)))
    return lake.read(GOLD_VENDOR_DAILY)


def build_monthly_gold(lake: Lake, clean_trips: DataFrame) -> DataFrame:
    """Overwrite monthly gold with yellow trip counts from `clean_trips`, and return it."""
    lake.replace(GOLD_VENDOR_MONTHLY, flag_monthly_counts(daily_counts(clean_trips)))
    return lake.read(GOLD_VENDOR_MONTHLY)


def build_revenue_rollup(lake: Lake, clean_trips: DataFrame) -> DataFrame:
    """Overwrite the dashboard's revenue rollup table, and return it."""
    lake.replace(GOLD_REVENUE_ROLLUP, rollup(clean_trips))
    return lake.read(GOLD_REVENUE_ROLLUP)


def refine(lake: Lake, core_of: Callable[[Feed], Table] = core_table) -> None:
    """Rebuild silver from core, then rebuild every gold table from a single scan of silver."""
    preaggregated = materialize(preaggregate_trips(build_silver(lake, core_of=core_of)))
    lake.replace(
        GOLD_VENDOR_MONTHLY, flag_monthly_counts(build_gold(lake, preaggregated))
    )
    build_revenue_rollup(lake, preaggregated)


def build_layers(
    lake: Lake,
    fetches: Mapping[Feed, DataFrame],
    window: TripWindow = REPORTING_WINDOW,
    *,
    strict: bool = False,
    build_id: str | None = None,
) -> DataFrame:
    """Rebuild core, silver and gold from the feeds' fetch logs, and return daily gold.

    Each task overwrites its table, so reruns are idempotent. The first failure is raised and stops
    the build. Completed tasks are journaled and skipped by a rerun with the same `build_id`.
    Without a `build_id`, every run starts a new build.
    """
    loaders = {
        feed: partial(load_core, lake, feed, df, window, strict=strict, replace=True)
        for feed, df in fetches.items()
    }
    return _build(lake, loaders, window, build_id or uuid.uuid4().hex)


def build_from_apis(
    lake: Lake,
    endpoints: Iterable[Endpoint],
    load_id: int,
    window: TripWindow = REPORTING_WINDOW,
    **extract_options: object,
) -> DataFrame:
    """Like `build_layers`, but extract core from each feed's API sequentially under `load_id`.

    `extract_options` are passed to `extract_feed`. The build ID is "load <load_id>", so rerunning
    the same load resumes where it stopped.
    """
    loaders = {
        api.feed: partial(
            extract_feed, lake, api, load_id, window, replace=True, **extract_options
        )
        for api in endpoints
    }
    return _build(lake, loaders, window, f"load {load_id}")


def _refresh_gold(lake: Lake) -> None:
    """Rebuild daily gold and any other gold tables that already exist."""
    daily_gold = build_gold(lake)
    if lake.is_stored(GOLD_VENDOR_MONTHLY):
        lake.replace(GOLD_VENDOR_MONTHLY, flag_monthly_counts(daily_gold))
    if lake.is_stored(GOLD_REVENUE_ROLLUP):
        build_revenue_rollup(lake, lake.read(silver_table(lake)))


def _build(
    lake: Lake,
    loaders: Mapping[Feed, Callable[[], object]],
    window: TripWindow,
    build_id: str,
) -> DataFrame:
    tasks = {f"core_{feed.name}": loader for feed, loader in loaders.items()}
    tasks["silver"] = partial(build_silver, lake, busy=window)
    tasks["gold"] = partial(_refresh_gold, lake)

    journal = _get_build_journal(lake, build_id)
    completed_steps = journal.steps()
    run_no = next(
        number for number in count(1) if f"start of run {number}" not in completed_steps
    )
    journal.record(f"start of run {run_no}")
    for name, task in tasks.items():
        if name in completed_steps:
            log.info("task %s was finished by run %s", name, completed_steps[name])
            continue
        try:
            task()
        except Exception as error:
            journal.record(f"failure of {name} in run {run_no}", type(error).__name__)
            raise
        journal.record(name, run_no)
        log.info("task %s finished", name)
    return lake.read(GOLD_VENDOR_DAILY)


def get_build_status(lake: Lake, build_id: str) -> DataFrame:
    """Return each build task with the run that completed it, if any, and its table's row count."""
    completed_steps = _get_build_journal(lake, build_id).steps()
    return union_all(
        lake.read(table).agg(
            F.lit(task).alias("task"),
            F.lit(completed_steps.get(task)).cast("int").alias("finished_in_run"),
            F.count("*").alias("table_rows"),
        )
        for task, table in layer_tables(lake).items()
    )


def _get_build_journal(lake: Lake, build_id: str) -> Journal:
    return Journal(lake, f"build {build_id}")
