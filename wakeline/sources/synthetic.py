"""Generate synthetic players for load testing a source collection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.settings import SettingsError, require_settings

# Number of possible values for generated user numbers, levels and scores.
USER_NUMBERS = 1_000_000
LEVELS = 100
SCORES = 1_000_000

_DOCUMENT_SCHEMA = """seq_no bigint, _id string, username string, level int, score bigint,
    created_at string, updated_at string"""
_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def generate_players(
    spark: SparkSession, count: int, seed: int, run_time: datetime
) -> DataFrame:
    """Generate `count` players, numbered from 1.

    Random values are hashed from the seed and sequence number, so they do not depend on partitioning.
    """
    if count < 0:
        raise SettingsError("count must not be negative")

    def generate_random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}/{salt}"), "seq_no"), F.lit(upper_bound))

    run_nanos = clock.duration_micros(clock.to_naive_utc(run_time) - clock.EPOCH) * 1000
    return (
        spark.range(1, count + 1)
        .toDF("seq_no")
        .select(
            "seq_no",
            F.concat_ws(
                "-",
                F.lit("player"),
                F.col("seq_no") + run_nanos,
                generate_random_int("id", 2**63 - 1),
            ).alias("id"),
            F.concat(
                F.lit("user_"), generate_random_int("username", USER_NUMBERS)
            ).alias("username"),
            (generate_random_int("level", LEVELS) + 1).cast("int").alias("level"),
            generate_random_int("score", SCORES).alias("score"),
            *(clock.literal(run_time).alias(name) for name in _TIMESTAMP_COLUMNS),
        )
    )


def write_player_documents(
    spark: SparkSession, output_dir: str, count: int, seed: int, run_time: datetime
) -> DataFrame:
    """Write generated players to a new directory as importable JSON documents and read them back."""
    require_settings(output_dir=output_dir, count=count, seed=seed, run_time=run_time)
    documents = generate_players(spark, count, seed, run_time).withColumnRenamed(
        "id", "_id"
    )
    documents.withColumns(
        {name: clock.format_rfc3339(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    ).write.json(output_dir)
    players = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .json(output_dir)
        .withColumnRenamed("_id", "id")
    )
    return players.withColumns(
        {name: clock.parse_rfc3339(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    )
