"""Match trips to extraction windows that may have duplicates, overlaps and gaps.

Windows are first split into *spans*: disjoint intervals within a day, each covered by a fixed set
of windows. A pickup falls in at most one span, so trips can be matched with an equi-join on the
date without fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import date_of


def split_windows_into_spans(windows: DataFrame, window_end: Column) -> DataFrame:
    """Explode each window into one row per span, adding `day`, `span_from` and `span_until`.

    A window runs from its `start_date` (inclusive) to `window_end` (exclusive).
    """
    day_start = F.col("day").cast("timestamp_ntz")
    daily_windows = (
        windows.withColumn("until", window_end)
        .filter(F.col("start_date") < F.col("until"))
        .withColumn(
            "day", F.explode(F.sequence(date_of("start_date"), date_of("until")))
        )
        .withColumn("opens", F.greatest("start_date", day_start))
        .withColumn("closes", F.least("until", day_start + F.expr("INTERVAL 1 DAY")))
    )
    boundaries = daily_windows.select(
        "day", F.explode(F.array("opens", "closes")).alias("span_from")
    )
    next_boundary = F.lead("span_from").over(
        Window.partitionBy("day").orderBy("span_from")
    )
    spans = boundaries.withColumn("span_until", next_boundary).filter(
        "span_from < span_until"
    )
    return (
        daily_windows.join(spans, "day")
        .filter("opens <= span_from AND span_until <= closes")
        .select(*windows.columns, "day", "span_from", "span_until")
    )


def aggregate_by_span(window_spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per span, with `aggregates` computed over the windows that cover it."""
    return window_spans.groupBy("day", "span_from", "span_until").agg(*aggregates)


def join_spans(trips: DataFrame, spans: DataFrame, pickup_column: str) -> DataFrame:
    """Inner-join each trip to the span that contains its pickup time."""
    in_span = (F.col(pickup_column) >= F.col("span_from")) & (
        F.col(pickup_column) < F.col("span_until")
    )
    return trips.join(spans, (date_of(pickup_column) == F.col("day")) & in_span)
