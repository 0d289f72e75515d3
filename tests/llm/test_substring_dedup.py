import random
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, substring_dedup
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.fm_index import FmIndex, WaveletTree
from wakeline.llm.fragments import MAX_GROUP_SIZE


def texts_with_ages(alphabet: str):
    return st.lists(
        st.tuples(st.text(alphabet, max_size=25), st.integers(0, 4)),
        min_size=1,
        max_size=6,
    )


def to_index_arrays(text_age_pairs):
    texts, ages = zip(*text_age_pairs)
    return (
        np.array(["abcd".index(char) for char in chain(*texts)], int),
        lengths_to_offsets([*map(len, texts)]),
        np.array(ages),
    )


def brute_force_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        (doc for doc in tokenized_docs if doc[0] is not None), reverse=True
    ):
        first_doc_by_ngram.update(
            (tuple(words[i : i + window]), doc_id)
            for i in range(len(words) - window + 1)
        )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_positions = {
            i + offset
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + window])] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), b" ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        ).decode()


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = substring_dedup.remove_duplicate_passages(
        create_documents_df(spark, rows), window, **options
    )
    assert_rows_equal(result_df.drop("removed"), brute_force_dedup(rows, window))


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 5000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    lengths = rng.integers(0, 5001, 300)
    expected = [
        np.count_nonzero(sequence[:length] == symbol)
        for symbol, length in zip(symbols, lengths)
    ]
    assert tree.rank(symbols, lengths[None]).tolist() == [expected]
    probabilities = np.bincount(sequence) / len(sequence)
    assert (
        tree.n_bits / len(sequence)
        < 2 - probabilities @ np.log2(probabilities)
        < np.log2(len(probabilities))
    )


@settings(deadline=None, max_examples=300)
@given(texts_with_ages("abc"), texts_with_ages("abcd"))
def test_matching_statistics_count_only_older_texts(indexed_texts, query_texts):
    indexed_texts = [("abc", 4), *indexed_texts]

    def get_longest_match_length(suffix: str, age: int) -> int:
        older_text = "|".join(
            text for text, other_age in indexed_texts if other_age < age
        )
        return max(
            length for length in range(len(suffix) + 1) if suffix[:length] in older_text
        )

    actual = FmIndex(*to_index_arrays(indexed_texts)).matching_statistics(
        *to_index_arrays(query_texts)
    )
    assert actual.tolist() == [
        get_longest_match_length(text[i:], age)
        for text, age in query_texts
        for i in range(len(text))
    ]


def test_dedup_handles_edge_cases_and_passages_at_threshold(spark):
    at_threshold = generate_text("a", 13)
    below_threshold = generate_text("b", 12)
    rows = [
        (1, f"{at_threshold} x {below_threshold} {at_threshold}"),
        (2, f"y {below_threshold} y {at_threshold}".replace(" ", "\n\t")),
        (3, at_threshold.upper()),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 13)


@pytest.mark.parametrize("largest_group", [2, 1000])
def test_splitting_skewed_anchors_preserves_matches(spark, as_if_large, largest_group):
    rng = random.Random(0)
    parts = [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(12)] + [
        "a " * 20
    ]
    rows = [
        (rng.randrange(120), " ".join(rng.choices(parts, k=rng.randint(0, 8))))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, rows, 13, largest_group=largest_group)


def test_frequent_passage_is_removed_from_every_paragraph_copy_with_same_doc_id(
    spark, as_if_large
):
    # Synthetic texts. Each paragraph surrounds the passage with words that appear in no earlier document.
    passage = generate_text("common", 14)
    repeated_paragraph, shared_paragraph = (
        f"{generate_text(('before', n), 20)} {passage} {generate_text(('after', n), 20)}"
        for n in range(2)
    )
    rows = [
        (0, f"{passage} x {passage}"),
        *((n, passage) for n in range(1, MAX_GROUP_SIZE + 2)),
    ]
    rows += [
        (5000, f"{repeated_paragraph} {repeated_paragraph}"),
        (5001, f"x {shared_paragraph}"),
        (5001, f"y {shared_paragraph}"),
        (5002, repeated_paragraph),
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.seen_passages, sample_dir, "documents")


def test_empty_input_returns_no_passages(spark):
    assert_matches_brute_force(spark, [], 13)
