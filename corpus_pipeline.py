"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir). All stages except the last preserve the input columns.
See the `meterlake.llm` operators for how nulls, duplicate rows and other edge cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.line_chunks import remove_repeated_chunks
from meterlake.llm.mixing import cyclic_weights, mix_sources, plan_mix
from meterlake.llm.near_duplicates import drop_near_duplicates
from meterlake.llm.quality import drop_low_quality
from meterlake.llm.queries import SOURCE_WEIGHTS, read_documents
from meterlake.llm.rows import WORD_PATTERN, unpack_rows
from meterlake.llm.segmentation import sample_segmentations
from meterlake.session import materialize, get_or_create_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and symbol-heavy documents."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update `n_chars` and drop documents that lose all words."""
    metadata = F.struct("*").dropFields("text").alias("others")
    cleaned = remove_repeated_chunks(docs.select("doc_id", "text", metadata))
    is_changed = F.col("n_removed_lines") > 0
    filtered = cleaned.filter(
        ~is_changed | F.col("text").rlike(WORD_PATTERN)
    ).withColumnRenamed("others", "row")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_rows(
        filtered, docs.columns, {"text": F.col("text"), "n_chars": n_chars}
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so that its share of words matches its weight."""
    packed = docs.select(
        "doc_id", "source", "text", F.struct("*").dropFields("text").alias("others")
    )
    mixed = mix_sources(packed, plan_mix(packed, cyclic_weights(SOURCE_WEIGHTS)))
    renamed = mixed.withColumnRenamed("others", "row")
    return unpack_rows(renamed, docs.columns, {"text": F.col("text")})


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per row and decode each to verify it."""
    return sample_segmentations(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`, materializing intermediate results."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(get_or_create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
