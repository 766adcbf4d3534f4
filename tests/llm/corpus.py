"""Helpers for building and inspecting small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import create_local_df

_SYLLABLES = "ta ke lo mi su ra né zü po di ban tor el qui sha Vo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no\xa0break spaces\x85here \x1c \x00",
    "日本語の文章には空白がありません。😀 İstanbul ß ǅ",
    "line\r\nline\nline\n\nline",
]

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key bytes spans size kept first shard measures secrets fingerprint hash node "
    "root count removed_chunks removed_spans others digest a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lines(seed: object, num_lines: int, words_per_line: int = 6) -> list[str]:
    return [generate_text((seed, i), words_per_line) for i in range(num_lines)]


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id LONG, text STRING",
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of CONFLICTING_COLUMN_NAMES, with its own name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def untouched(row: dict, but: Sequence[str] = ()) -> bool:
    """Return whether the columns from `with_clashing_columns` are unchanged, excluding `but`."""
    return all(
        row[name] == name for name in CONFLICTING_COLUMN_NAMES if name not in but
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[object, dict]:
    return {row[key]: row for row in collect_as_dicts(df)}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
