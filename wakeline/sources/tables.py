"""Batch and streaming readers for Parquet tables with declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.schemas import TABLES, require_columns

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_validated_parquet(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet from `path` and validate its columns against the schema of `table_name`.

    `read_table` fills missing columns with nulls, which is unsafe for data that will be merged.
    """
    rows = spark.read.parquet(str(path))
    require_columns(rows, TABLES[table_name], str(path))
    return rows.select(*TABLES[table_name].names)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the same table as `read_table`, as a streaming DataFrame."""
    return stream_parquet(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file, or the files in a directory as they arrive.

    Micro-batches are limited to `files_per_batch` files or, by default, a size the cluster can comfortably
    cache. A large backlog is therefore processed incrementally, with a checkpoint after each batch.
    """
    default_rate_limit = {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
        * _BATCH_BYTES_PER_CORE
    }
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else default_rate_limit
    )
    # The default `maxFileAge` would skip late-arriving files modified over a week before the newest file.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", **rate_limit, **options
    )
    # Spark can only stream a single file if its path is a glob pattern.
    return reader.parquet(re.sub(r"\.parquet/?$", ".{parquet}", str(path))).select(
        *schema.names
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
