"""Column and join helpers that let operators avoid name collisions with input columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.structs import named_struct
from meterlake.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the column `name`, quoted so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(quoted_col(name), F.lit(""))


def row_key(*names: str) -> Column:
    """Hash the given columns into a 16-byte surrogate key.

    This is the join key for attaching results to input rows. Unlike an id, it is never null, and
    it distinguishes different rows that share an id.
    """
    digests = [
        F.coalesce(F.sha2(quoted_col(name).cast("string"), 256), F.lit(""))
        for name in names
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", *digests), 256), 1, 32)).alias(
        "row_key"
    )


def deduplicate_by_row_key(
    df: DataFrame, order_by: Column | str = "row_key"
) -> DataFrame:
    """Keep the first row for each `row_key`. Duplicates are also dropped before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(
    df: DataFrame, columns: Sequence[str], new_columns: dict[str, Column]
) -> DataFrame:
    """Unpack `columns` from `row` and append `new_columns`, replacing any with the same name."""
    fields = {"row": columns, "added": new_columns}
    projection = {
        name.lower(): F.col(struct)[name].alias(name)
        for struct in fields
        for name in fields[struct]
    }
    # In a single projection, a reference in `new_columns` could resolve to an input column.
    return df.select("row", named_struct(new_columns).alias("added")).select(
        *projection.values()
    )


def join_skewed_summary(
    df: DataFrame, summary_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with its per-group aggregates when the join key may be heavily skewed.

    Spark cannot split a hot key when the other side comes directly from an aggregation. Once
    materialized, the summary is broadcast if it is small; otherwise hot keys are split.
    """
    return df.join(materialize(summary_df), on, how)


def shuffle_hash_join(
    texts: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide text rows with their narrow results, using a shuffle hash join at any data size.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting and
    spilling the texts as a sort-merge join would, and Spark can still split hot keys.
    """
    return texts.join(results.hint("shuffle_hash"), on, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reuses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full BIGINT range."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))
