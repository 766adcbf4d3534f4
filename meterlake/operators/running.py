"""Running sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame, group_keys: Sequence[str], order: str, value: str, block: Column
) -> DataFrame:
    """Add the cumulative sum of `value` within each group as `running`, and the group's `total`.

    A plain window would sort a whole group in one task. Instead, `block`, which must be
    non-decreasing in `order`, splits each group into blocks that are summed in parallel. Each block
    starts with an extra carry row holding the sum of the preceding blocks, so only a group's
    block subtotals need to be processed in a single task.

    `order` must be unique within a group. `df` is read twice.
    """
    rows = df.withColumn("block", block)
    group_window = Window.partitionBy(*group_keys).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = (
        rows.groupBy(*group_keys, "block")
        .agg(F.sum(value).alias("block_sum"))
        .select(
            *group_keys,
            "block",
            F.sum("block_sum").over(preceding_window).alias(value),
            F.sum("block_sum").over(full_window).alias("total"),
            F.lit(True).alias("is_carry"),
        )
    )
    running_window = (
        Window.partitionBy("block", *group_keys)
        .orderBy(F.desc_nulls_last("is_carry"), order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                "running": F.sum(value).over(running_window),
                "total": F.first("total").over(running_window),
            }
        )
        .filter(F.col("is_carry").isNull())
        .select(*df.columns, "running", "total")
    )
