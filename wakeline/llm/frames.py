"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.evaluation import freeing_scratch, allocate_scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SPLIT_BYTES = 4 * 2**20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Prepare a text table for heavy processing, repartitioning only if it is too small for one split per core.

    Also caps Arrow batches at 4 MB unless already configured. Spark's 64 MB default uses more memory for no benefit.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "4m")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(n_cores) if size_bytes < n_cores * _MIN_SPLIT_BYTES else df


def long_id(name: str = "doc_id") -> Column:
    return F.col(name).cast("long").alias(name)


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def row_key() -> Column:
    """Hash a document's id and text into a key that distinguishes and distributes rows with duplicate or null ids."""
    return F.xxhash64(long_id(), text_bytes()).alias("row_key")


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to their results on `row_key` and a null-safe `doc_id`.

    Results are much smaller than the texts, so they are the build side of a shuffle hash join, which avoids a sort.
    """
    build_side = results.withColumnsRenamed(
        {"doc_id": "found_id", "row_key": "found_key"}
    ).hint("shuffle_hash")
    join_condition = (F.col("row_key") == F.col("found_key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("found_id"))
    return docs.join(build_side, join_condition, how).drop("found_id", "found_key")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared workspace, clean up its shuffle files, and read it back."""
    return materialize_result(df.sparkSession, label, lambda: df)


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step result like `stored`, then delete any intermediate data that `build` stored."""
    path = allocate_scratch_folder(spark, label)
    with freeing_scratch(spark), freeing_shuffles(spark):
        df = build()
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in this context, unless the session already configures it.

    Spark otherwise keeps the files until garbage collection, so local disks would have to hold every step at once.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
