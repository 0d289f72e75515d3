import random
from itertools import combinations

import numpy as np

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal
from wakeline.llm import minhash, queries


def brute_force_clusters(rows):
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        min_doc_id = min(
            (
                row[0]
                for row, label in zip(rows, labels)
                if label == doc_label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_signature_match_rate_approximates_jaccard_similarity():
    config = minhash.MinHashConfig()
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(2**64, size=(200, 400), dtype=np.uint64)
    matches = np.array(
        [
            config.signature(hashes[:350]) == config.signature(hashes[50:])
            for hashes in shingle_hashes
        ]
    )
    assert abs(matches.mean() - 0.75) < 0.01
    assert (
        abs(matches.reshape(-1, config.rows).all(axis=1).mean() - 0.75**config.rows)
        < 0.02
    )


def test_clusters_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    rows = [
        (1, generate_text(1, 104)),
        (2, generate_text(1, 79)),
        (3, generate_text(2, 104)),
        (4, generate_text(2, 78)),
    ]
    rows += [
        (5, "Two Words"),
        (6, "two\nWORDS"),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        *make_edge_case_rows(),
    ]
    expected = list(brute_force_clusters(rows))
    assert [row[2] for row in expected[:9]] == [1, 1, 3, 4, 5, 5, 7, 8, 9]
    assert_rows_equal(
        minhash.cluster_near_duplicates(create_documents_df(spark, rows)), expected
    )


def test_finds_similar_pairs_in_large_buckets_with_dissimilar_representative(
    spark, as_if_large
):
    passage = generate_text("passage", 150)
    base_text = generate_text("base", 120)
    rows = [
        (n, f"{passage} {generate_text(n // 2, 55)} {generate_text(-n, 28)}")
        for n in range(10, 90)
    ] + [(0, passage)]
    rows += [(n, apply_random_edits(base_text, n, n % 5)) for n in range(100, 220)]
    rows += [
        (n, " ".join(generate_text("chain", 600).split()[(n - 300) * 12 :][:100]))
        for n in range(300, 340)
    ]
    # With only a few single-row bands, many pairs collide only in the shared passage's LSH buckets.
    coarse_config = minhash.MinHashConfig(bands=8, rows=1)
    assert_rows_equal(
        minhash.cluster_near_duplicates(
            create_documents_df(spark, rows), coarse_config
        ),
        brute_force_clusters(rows),
    )


def test_drop_near_duplicates_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    docs = create_documents_df(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (2, apply_random_edits(text, 1, 1)),
            (None, text),
            (4, None),
        ],
    )
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df,
        create_documents_df(
            spark, [(2, apply_random_edits(text, 1, 1)), (4, None)]
        ).collect(),
    )


def test_near_duplicates_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_rows
):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir), brute_force_clusters(sample_rows)
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        minhash.cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
    )
