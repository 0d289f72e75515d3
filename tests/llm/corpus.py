"""Synthetic documents for the tests."""

import hashlib
import random
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from wakeline.llm.queries import get_reference_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "spans",
    "cut",
    "kept",
    "removed",
    "rest",
    "score",
    "found",
    "n_words",
    "node",
    "first",
    "component_id",
    "ids",
    "shared",
    "digest",
    "start",
    "offset",
    "header",
    "payload",
    "path",
    "turns",
    "rank",
    "a.b",
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "sö", "ti", "vu", "語")


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank, long and periodic texts; null, negative and duplicate ids; duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One\u00a0word\u2003only\x1c\x85 and\x00more 😀 \u2028 x"),
        (904, generate_text("long", 60_000)),
        (905, "a" * 20_000),
        (906, "tick tock " * 3000),
        (907, "start " + "tick tock " * 500 + "end"),
        (908, generate_text("twice", 120)),
        (908, generate_text("twice", 120)),
        (909, generate_text("one text", 90)),
        (909, generate_text("another", 90)),
        (None, generate_text("nameless", 90)),
        (None, generate_text("one text", 90)),
        (None, None),
        (-(2**63), generate_text("another", 95)),
        (2**63 - 1, generate_text("twice", 100)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.register(
            table_name, spark.read.parquet(f"{data_dir}/{table_name}.parquet").toArrow()
        )
        actual = query(spark, data_dir)
        expected = connection.sql(get_reference_sql(query.__name__))
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
