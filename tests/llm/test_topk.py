import math
import random

import numpy as np
import pytest

from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, topk


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score if -(2**63) <= -score < 2**63 else None


@pytest.mark.parametrize(
    "size", [1, 100, 2**28], ids=["ties", "usual", "beyond doubles"]
)
def test_tiled_search_matches_brute_force(spark, size):
    rng = random.Random(size)
    rows = [
        (n, [rng.randint(-size, size) for _ in range(rng.choice([0, 3, *[14] * 8]))])
        for n in range(2500)
    ]
    query_rows, rows = rows[::40], rows + rows[:50] + [
        (n, rows[40][1]) for n in range(3000, 4000)
    ]
    query_rows, rows = query_rows + [(5002, [2**40] * 14)], rows + [
        (5002, [2**40] * 14)
    ]
    invalid_rows = [(None, [size] * 14), (5000, None), (5001, [size, None])]
    result_df = topk.top_k(
        vectors(spark, query_rows * 2 + invalid_rows),
        vectors(spark, rows + invalid_rows),
        4,
        queries_per_block=20,
    )
    assert_rows_equal(result_df, brute_force_top_k(query_rows, rows, 4))


@pytest.mark.parametrize("k", [2, 20])
def test_scores_are_exact_in_long_range_and_ranks_are_correct_on_overflow(spark, k):
    components = [1, -1, 0, 2**53, 2**53 + 1, 2**63 - 1, -(2**63), -(2**63) + 1]
    rows = list(enumerate([first, second] for first in components for second in (0, 1)))
    rows += [(100, [2**62, 2**62]), (101, [2**62 + 1, -(2**62)])]
    assert_rows_equal(
        topk.top_k(vectors(spark, rows), vectors(spark, rows), k),
        brute_force_top_k(rows, rows, k),
    )


def test_double_queries_preserve_precision_of_long_vectors(spark):
    queries_df = spark.createDataFrame(
        [(0, [1.0])], "vec_id long, vector array<double>"
    )
    assert_rows_equal(
        topk.top_k(queries_df, vectors(spark, [(1, [2**53]), (2, [2**53 + 1])]), 1),
        [(0, 1, 2, 2**53 + 1)],
    )


def test_bounds_prune_most_candidate_pairs():
    matrix = np.random.default_rng(0).integers(-50, 50, (20_000, 64))
    search = topk.TopKSearch(np.arange(100), matrix[:100], k=5)
    search.scan(np.arange(len(matrix)), matrix)
    assert search.pairs_completed < 0.01 * 100 * len(matrix)


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1, 2]), (1, [-3, -4])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert_rows_equal(
        topk.top_k(vectors(spark, rows), vectors(spark, rows), 5),
        brute_force_top_k(rows, rows, 5),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.nearest_embeddings, sample_dir, "embeddings")


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5])]
    rows += [(2, [math.nan, 1.0]), (50, [math.inf, 1.0]), (4, [None, 1.0]), (5, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows_equal(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, 256 * 128 - 128)]
    )


def test_query_keeps_finite_embeddings_of_any_magnitude(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, -0.5]),
        (2, [1e7, 0.0]),
        (3, [0.25, 2.0**127]),
        (4, [0.0, 2.0**60]),
    ]
    rows += [(50, [1e7, 1.0]), (100, [0.5, -(2.0**127)])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized = [
        (vec_id, [math.floor(256 * component) for component in embedding])
        for vec_id, embedding in rows
    ]
    query_rows = [row for row in quantized if row[0] % 50 == 0]
    assert_rows_equal(
        queries.nearest_embeddings(spark, str(tmp_path)),
        brute_force_top_k(query_rows, quantized, 5),
    )
