"""Registry of all table definitions in the lake."""

from collections.abc import Callable

from meterlake import tables
from meterlake.audits import cleansing, exports, pages, profile
from meterlake.feeds import FEEDS, Feed
from meterlake.models import fares
from meterlake.plans import core, extract, fill, incremental, publish
from meterlake.plans.paged_core import PagedCore
from meterlake.sources.lake import Lake, Table
from meterlake.streaming import spells
from meterlake.streaming import trips as live
from meterlake.streaming.pages import live_core_table, unusable_fetches_table

# Each load strategy has its own core table because each needs a different layout for correctness.
CORE_TABLES: dict[str, Callable[[Lake, Feed], Table]] = {
    "plain": lambda lake, feed: tables.core_table(feed),
    "windowed": lambda lake, feed: incremental.windowed_core_table(feed),
    "paged": lambda lake, feed: PagedCore(lake, feed).trips,
    "live": lambda lake, feed: live_core_table(lake, feed).trips,
}

_TABLE_MODULES = (
    tables,
    cleansing,
    exports,
    pages,
    profile,
    fares,
    fill,
    publish,
    live,
    spells,
)


def all_tables(lake: Lake) -> set[Table]:
    """Return the definitions of all tables written by any job."""
    table_defs = {
        item
        for module in _TABLE_MODULES
        for item in vars(module).values()
        if type(item) is Table
    }
    for feed in FEEDS:
        table_defs |= {
            get_core_table(lake, feed) for get_core_table in CORE_TABLES.values()
        }
        table_defs |= {
            core.missing_pages_table(feed),
            extract.fetch_log_table(feed),
            incremental.window_ledger_table(feed),
            PagedCore(lake, feed).ledger,
            live_core_table(lake, feed).ledger,
            unusable_fetches_table(feed),
        }
    return table_defs | {tables.silver_table(lake)}


def attach_stored_tables(lake: Lake) -> list[str]:
    """Register all tables stored under the lake root in the catalog and return their names."""
    return sorted(
        lake.declare(table) for table in all_tables(lake) if lake.is_stored(table)
    )
