"""Compact the small files that accumulate in a table after many small appends."""

import logging
import math
from dataclasses import dataclass
from datetime import datetime, timezone

from meterlake.errors import ReconciliationError
from meterlake.sources import storage
from meterlake.sources.lake import Lake, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class CompactionReport:
    """Compaction results. `retired_folder` is the table's old location, or None if unchanged."""

    rows: int
    files_before: int
    files_after: int
    retired_folder: str | None


def compact(
    lake: Lake, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite an unpartitioned external table into files of about `target_file_bytes`.

    Data is written to a new directory, and the table location is switched only once row counts
    match, so an interruption leaves the table intact. Old files are not deleted, as running
    queries may still read them. Nothing may append to the table during compaction.
    """
    if table.partition_by or not table.external:
        raise ValueError(f"{lake.name(table)} is not an unpartitioned external table")
    spark = lake.spark
    source_df = lake.read(table)
    old_location = lake.location(table)
    files_before = len(source_df.inputFiles())
    target_file_count = max(
        1, math.ceil(storage.total_bytes(spark, old_location) / target_file_bytes)
    )
    if target_file_count >= files_before:
        return CompactionReport(source_df.count(), files_before, files_before, None)

    new_location = f"{lake.root}/{table.layer}/{table.name}.{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    # Coalesce so that each task concatenates its share of the small files without a shuffle.
    source_df.coalesce(target_file_count).write.format(lake.file_format).save(
        new_location
    )
    compacted_df = (
        spark.read.schema(source_df.schema).format(lake.file_format).load(new_location)
    )
    spark.catalog.refreshTable(lake.name(table))
    expected_count = lake.read(table).count()
    actual_count = compacted_df.count()
    if actual_count != expected_count:
        raise ReconciliationError(
            f"{lake.name(table)} has {expected_count} rows, its copy {actual_count}"
        )
    lake.move_to(table, new_location)

    report = CompactionReport(
        actual_count, files_before, len(compacted_df.inputFiles()), old_location
    )
    log.info("%s: %s", lake.name(table), report)
    return report
