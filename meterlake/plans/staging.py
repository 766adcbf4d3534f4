"""Writes that stage their rows in the lake first, so they can be resumed after a crash."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from meterlake.plans.journal import Journal
from meterlake.sources import storage
from meterlake.sources.lake import Lake, Table, with_layout_columns

_LAYER = "staging"
_WRITTEN, _OVERWRITTEN = "written", "overwritten"


def append_once(lake: Lake, table: Table, df: DataFrame, write_id: str) -> bool:
    """Append `df` to `table` exactly once per `write_id`; return whether this call evaluated `df`.

    Files are staged, journaled and then moved into the table. A retry moves any remaining files.
    """
    journal = Journal(lake, f"append {write_id} to {table.layer}.{table.name}")
    staging_root = f"{lake.root}/{_LAYER}/appends"
    if previous_attempt_id := journal.steps().get(_WRITTEN):
        lake.take_in(table, f"{staging_root}/{previous_attempt_id}")
        return False
    attempt_id = uuid.uuid4().hex
    attempt_dir = f"{staging_root}/{attempt_id}"
    lake.write_aside(table, df, attempt_dir)
    journal.record(_WRITTEN, attempt_id)
    lake.take_in(table, attempt_dir)
    storage.remove_folder_if_no_data(lake.spark, attempt_dir)
    return True


def staged(table: Table) -> Table:
    """Return the staging table that holds the rows of the latest change to `table`."""
    return Table(
        _LAYER,
        f"{table.layer}_{table.name}",
        f"Rows on their way into {table.layer}.{table.name}, kept until its next change.",
        tuple(column for column in table.fields if not column.derived_from),
    )


def stage_partitions(
    lake: Lake, table: Table, df: DataFrame, partitions: DataFrame
) -> None:
    """Stage `df` as the new contents of `partitions` in `table`. `df` may read from them."""
    lake.replace(staged(table), df)
    nonempty_partitions = with_layout_columns(table, lake.read(staged(table))).select(
        *table.partition_by
    )
    empty_partitions = partitions.select(*table.partition_by).subtract(
        nonempty_partitions.distinct()
    )
    lake.replace(_emptied(table), empty_partitions)


def apply_staged_partitions(lake: Lake, table: Table) -> None:
    """Overwrite only the most recently staged partitions. This operation is idempotent."""
    staged_df = lake.read(staged(table))
    lake.replace_partitions(table, staged_df)
    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    for partition in lake.read(_emptied(table)).collect():
        lake.replace_partition(
            table, staged_df.drop(*table.partition_by).limit(0), **partition.asDict()
        )


def stage_retained_rows(lake: Lake, table: Table, df: DataFrame) -> None:
    """Stage the rows of `table` that must be retained when their partitions are overwritten.

    They are scanned partition by partition, so their final files are written without a shuffle.
    """
    lake.replace(_kept(table), df.limit(0), bulk=df)


def apply_with_retained_rows(lake: Lake, table: Table, write_id: str) -> None:
    """Overwrite the staged partitions once per `write_id`, then move in the retained rows' files.

    A retry only moves the remaining files, as overwriting again would delete those already moved.
    """
    journal = Journal(lake, f"apply {write_id} to {table.layer}.{table.name}")
    if _OVERWRITTEN not in journal.steps():
        apply_staged_partitions(lake, table)
        journal.record(_OVERWRITTEN)
    lake.take_in(table, lake.location(_kept(table)))


def _kept(table: Table) -> Table:
    return Table(
        _LAYER,
        f"{table.layer}_{table.name}_kept",
        f"Rows of {table.layer}.{table.name} that wait while their partitions are overwritten.",
        table.fields,
        table.partition_by,
    )


def _emptied(table: Table) -> Table:
    return Table(
        _LAYER,
        f"{table.layer}_{table.name}_emptied",
        f"Partitions of {table.layer}.{table.name} for which its latest change staged no rows.",
        tuple(
            replace(c, derived_from=None)
            for c in table.fields
            if c.name in table.partition_by
        ),
    )
