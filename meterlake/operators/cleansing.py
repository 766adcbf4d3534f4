"""Split audit rows into valid silver trips and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.trips import (
    is_clean,
    is_rejected,
    rejection_reasons,
    truncated_passenger_count,
)


def cleanse(audit_df: DataFrame) -> DataFrame:
    """Return rows that pass every validation rule, cast to the silver column types.

    Trips have no unique key, so they are not deduplicated.
    """
    return audit_df.filter(is_clean()).withColumns(
        {
            "total_amount": F.col("total_amount").cast("double"),
            "passenger_count": truncated_passenger_count(),
        }
    )


def get_rejected_rows(audit_df: DataFrame) -> DataFrame:
    """Return the rows that `cleanse` drops, with their original values and rejection `reasons`."""
    return audit_df.filter(is_rejected()).withColumn("reasons", rejection_reasons())
