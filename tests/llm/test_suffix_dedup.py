import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
)
from tests.support.compare import assert_rows_equal
from wakeline.llm import queries, suffix_dedup
from wakeline.llm.suffix_sort import sort_suffixes


def brute_force_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if ngram_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = suffix_dedup.remove_duplicate_substrings(
        create_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def brute_force_passages(rows, window):
    matches_per_doc = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for _, text in rows
    ]
    words_per_doc = [
        tuple(match[0] for match in word_matches) for word_matches in matches_per_doc
    ]
    ngram_counts = Counter(
        words[i : i + window]
        for words in words_per_doc
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), word_matches, words in zip(rows, matches_per_doc, words_per_doc):
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if ngram_counts[words[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, [
            (word_matches[start].start(), word_matches[end - 1].end())
            for start, end in spans
        ]


def assert_passages_match_brute_force(spark, rows, window, **options):
    result_rows = suffix_dedup.remove_duplicate_substrings(
        create_documents_df(spark, rows), passage_words=window, **options
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.passages))) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passages(rows, window), key=repr
    )


def sort_all_suffixes(text: bytes, bucket_offsets: list[int], bases=None):
    starts = np.arange(len(text))
    return sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts * 0 + len(text),
        np.array(bucket_offsets),
        bases,
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90).map(bytes),
    st.integers(0, 90),
)
def test_suffixes_are_sorted_within_their_buckets(text, split):
    bucket_offsets = sorted({0, min(split, len(text)), len(text)})
    order, lcp = sort_all_suffixes(text, bucket_offsets)
    for bucket_start, bucket_end in pairwise(bucket_offsets):
        expected = sorted(
            range(bucket_start, bucket_end), key=lambda start: text[start:]
        )
        assert order[bucket_start:bucket_end].tolist() == expected
        expected_lcp = [
            len(os.path.commonprefix([text[left:], text[right:]]))
            for left, right in pairwise(expected)
        ]
        assert lcp[bucket_start:bucket_end].tolist() == [0, *expected_lcp]


def test_sort_detects_hash_collision_and_retries_with_next_base():
    text = b"abbabaabbaababba"
    order_insensitive_base = 1
    with pytest.raises(ArithmeticError):
        sort_all_suffixes(text, [0, 16], [order_insensitive_base])
    order, _ = sort_all_suffixes(text, [0, 16], [order_insensitive_base, 1_000_003])
    assert order.tolist() == sorted(range(16), key=lambda start: text[start:])


def test_dedup_handles_edge_cases_and_duplicates_at_threshold(spark):
    at_threshold, below_threshold = (
        random.Random(seed).randbytes(200).hex()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    rows = [
        (1, f"x{at_threshold}x{below_threshold}x"),
        (2, f"{at_threshold}y{below_threshold}"),
        (3, f"{generate_text(3, 80)}|" * 2),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 400)


@pytest.mark.parametrize("largest_group", [2, 1000])
def test_splitting_skewed_anchors_preserves_matches(spark, as_if_large, largest_group):
    rng = random.Random(0)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(12)] + [
        "a" * 40,
        "é",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for n in range(150)]
    assert_matches_brute_force(spark, rows, 30, largest_group=largest_group)


def test_deduplicate_text_preserves_schema_and_character_boundaries(spark):
    passage = generate_text("shared", 90)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"x{passage}éy"),
            (2, f"z{passage}èw"),
            (3, passage),
            (4, None),
            (5, ""),
            (6, "ok"),
        ],
    )
    expected_df = create_documents_df(
        spark, [(1, "xy"), (2, "zw"), (4, None), (5, ""), (6, "ok")]
    )
    deduplicated_df = suffix_dedup.deduplicate_text(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df, expected_df.collect())


def test_min_words_removes_long_spans_from_edge_cases_and_sample_data(
    spark, sample_rows
):
    rows = sample_rows + make_edge_case_rows()
    expected = []
    for (doc_id, text), (_, _, spans, _) in zip(rows, brute_force_dedup(rows, 59)):
        text_bytes = bytearray((text or "").encode())
        for start, end in spans:
            if end - start >= 400 or len(text_bytes[start:end].split()) >= 30:
                text_bytes[start:end] = b"\xff" * (end - start)
        if remaining_text := text_bytes.decode(errors="ignore"):
            expected.append((doc_id, remaining_text))
        elif not text:
            expected.append((doc_id, text))
    deduplicated_df = suffix_dedup.deduplicate_text(
        create_documents_df(spark, rows), min_words=30
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_passage_detection_handles_edge_cases_and_whitespace_variants(spark):
    passage = generate_text("shared", 51)
    rows = [
        (1, f" x {passage}"),
        (2, passage.replace(" ", "\r\n\t") + " \x0b"),
        (3, passage.replace(" ", "\u00a0")),
    ]
    assert_passages_match_brute_force(spark, rows + make_edge_case_rows(), 51)


@pytest.mark.parametrize("largest_group", [2, 1000])
def test_all_passages_are_detected_with_skewed_anchors(
    spark, as_if_large, largest_group
):
    rng = random.Random(0)
    # The two long words differ only in the middle, which anchors ignore.
    words = ["a ", "beginning-1-the-same-end ", "beginning-2-the-same-end "]
    parts = ["".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(12)] + [
        "a " * 20,
        "é\n",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for n in range(150)]
    assert_passages_match_brute_force(spark, rows, 15, largest_group=largest_group)


def test_query_reports_51_word_passage_below_removal_threshold(spark, tmp_path):
    at_threshold = " ".join(f"a{n}" for n in range(51))
    below_threshold = " ".join(f"b{n}" for n in range(50))
    rows = [
        (1, f"w {at_threshold} x"),
        (2, f"y {at_threshold} z"),
        (3, f"w {below_threshold} x"),
        (4, f"y {below_threshold} z"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes"
    )
    assert_rows_equal(
        result_df,
        [(1, 0, len(at_threshold)), (2, 0, len(at_threshold)), (3, 0, 0), (4, 0, 0)],
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    reference_results = zip(
        brute_force_dedup(sample_rows, 400), brute_force_passages(sample_rows, 51)
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
            sum(end - start for start, end in passages),
        )
        for (doc_id, size, spans, retained_bytes), (_, passages) in reference_results
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_dir), expected)


def test_empty_input_returns_no_duplicates(spark):
    assert_matches_brute_force(spark, [], 400)
