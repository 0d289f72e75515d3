"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except the
last preserves its input schema. No stage uses `sf_dir`, the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import language, minhash, packing, quality, suffix_dedup
from wakeline.llm.frames import ensure_parallelism, stored, materialize_result
from wakeline.llm.vocabulary import Vocabulary

# Fifty words of prose take only about 300 bytes, so a byte threshold alone would miss many duplicate passages.
MIN_PASSAGE_WORDS = 51


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that score low for every language."""
    docs = ensure_parallelism(docs)
    return language.filter_by_language_score(docs, language.train(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the current quality policy, including null and empty texts."""
    return quality.filter_by_policy(ensure_parallelism(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return minhash.drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or 51 words, drop texts left empty, and recompute `n_chars`."""
    deduplicated_df = suffix_dedup.deduplicate_text(
        ensure_parallelism(docs), min_words=MIN_PASSAGE_WORDS
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 2,048-token sequence."""
    return packing.unpack_sequences(
        packing.pack_documents(ensure_parallelism(docs), Vocabulary.load())
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read by the next stage."""

    def run_stages() -> DataFrame:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        *upstream_stages, (_, final_stage) = STAGES
        for name, stage in upstream_stages:
            docs = stored(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, "packed-corpus", run_stages)
