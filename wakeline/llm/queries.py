"""Predefined queries that run the operators on a directory of tables, each taking `(spark, data_dir)`.

They return counts and digests instead of full texts and token ids, which makes runs easy to compare.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    bpe,
    chat,
    language,
    minhash,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    topk,
    warc,
)
from wakeline.llm.archive import ContentArchive
from wakeline.llm.frames import ensure_parallelism, stored, materialize_result
from wakeline.llm.vocabulary import Vocabulary
from wakeline.plans.evaluation import allocate_scratch_folder

MIN_PASSAGE_WORDS = 51
QUANTIZATION_STEPS = 256


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def get_reference_sql(query_name: str) -> str:
    """Return the equivalent plain SQL for the named query. The SQL reads views named after the tables."""
    return (files("wakeline.llm") / "sql" / f"{query_name}.sql").read_text()


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failure bits, with results for the base and current policies."""
    metrics = stored(
        quality.build_quality_metrics(read(spark, data_dir, "documents")),
        "quality-ledger",
    )
    evaluated = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE_POLICY.accepts(F.col("failure_bits"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failure_bits", "policy_version"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages by content, export WARC files with revisit records, then read them back and summarize each page."""

    def run_round_trip() -> DataFrame:
        scratch_dir = allocate_scratch_folder(spark, "pages")
        page_id = warc.field(warc.PAGE_ID_FIELD).cast("long")
        archive = ContentArchive(spark, f"{scratch_dir}/archive")
        archive.add(warc.build_response_records(read(spark, data_dir, "pages")))
        warc.write_warc(
            archive.deduplicated_records(rank=page_id), f"{scratch_dir}/warc"
        )
        details = F.struct(
            F.length("payload").cast("long").alias("payload_bytes"),
            warc.base32_sha1(F.col("payload")).alias("payload_digest"),
            page_id.alias("page_id"),
        )
        records = stored(
            warc.read_warc(spark, f"{scratch_dir}/warc").select(
                "header", details.alias("details")
            ),
            "records",
        )
        return warc.resolve_revisits(records, F.col("details")).select(
            page_id.alias("page_id"),
            "original.payload_bytes",
            "original.payload_digest",
            warc.field("WARC-Type").alias("record_type"),
            F.when(
                warc.field("WARC-Type") == "revisit", F.col("original.page_id")
            ).alias("refers_to"),
        )

    return materialize_result(spark, "archived-pages", run_round_trip)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.unpack_sequences(
        packing.pack_documents(read(spark, data_dir, "documents"), Vocabulary.load())
    )
    return pieces.drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One third of the documents (`held_out`) are excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    Fifty words are often shorter than 400 bytes, so `n_passage_bytes` reports how many bytes belong to
    duplicate passages of more than 50 words, whether or not they were removed.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    n_passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.remove_duplicate_substrings(
        docs, passage_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences that appear in an earlier document."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.remove_duplicate_passages(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% Jaccard similarity threshold on five-word shingles."""
    return minhash.cluster_near_duplicates(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return bpe.encode_documents(
        read(spark, data_dir, "documents"), Vocabulary.load(), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def summarize_conversations(df: DataFrame) -> DataFrame:
    """Build prefix trees from `df`, decode them, and return digests of each conversation."""
    vocabulary = Vocabulary.load()
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return chat.decode_conversations(
        chat.build_trees(df, vocabulary), vocabulary
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding, excluding itself, by quantized inner product."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * QUANTIZATION_STEPS)
    # Doubles of magnitude 2^52 or more are already integers and may overflow the long that `floor` returns.
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x)).otherwise(x)
    )
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantized.alias("vector")
    )
    return topk.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
