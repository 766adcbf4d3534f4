"""Queries that apply each operator to a full input table. Each takes (spark, data_dir)."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import warc
from meterlake.llm.line_chunks import remove_repeated_chunks
from meterlake.llm.mixing import cyclic_weights, plan_mix, count_sampled_words
from meterlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from meterlake.llm.quality import evaluate_quality
from meterlake.llm.repeats import remove_duplicate_substrings
from meterlake.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from meterlake.llm.segmentation import sample_segmentations
from meterlake.llm.token_store import TokenStore, write_tokens
from meterlake.session import create_scratch_folder

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SOURCE_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the query `name`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives and return its payload size and digest."""
    folder = create_scratch_folder(spark, "warc")
    warc.write_warc(read_web_pages(spark, data_dir), folder)
    return warc.read_warc(spark, folder).select(
        warc.page_key(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_key(F.col("refers_to")).cast("long").alias("refers_to"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document and decode each as a check."""
    return sample_segmentations(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and report per-document counts and checksums."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and the offsets of the matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return count_sampled_words(plan).withColumnRenamed("key", "doc_id")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to binary shards and read them back through the index."""
    folder = create_scratch_folder(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), folder)
    store = TokenStore.open(spark, folder)
    return store.read(store.keys(spark)).select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    metrics_df = evaluate_quality(read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    coverage_cols = (name for name in metrics_df.columns if name.endswith("_coverage"))
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *coverage_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 80% of their four-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the line chunks in each document that already appeared earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        F.size("removed_chunks").cast("long").alias("n_removed_chunks"),
        "n_removed_lines",
    )
