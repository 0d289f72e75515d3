"""Remove word sequences that appear in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would take quadratic time. Instead, `fragments` routes each
document fragment to the only shard that can contain its matches. Each shard indexes its distinct fragments, queries
the index with its fragments, and uses the matching statistics to find the intervals that meet the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, concat_ranges, run_bounds, run_starts
from wakeline.llm.fm_index import FmIndex
from wakeline.llm.fragments import (
    MAX_GROUP_SIZE,
    RUNS_TYPE,
    Matching,
    WordSymbols,
    find_spans,
    merge_spans,
    get_uncovered_segments,
    single_spaced,
)
from wakeline.llm.frames import long_id, row_key, text_bytes, join_doc_results

MIN_WORDS = 13

_REMOVAL_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("removed", RUNS_TYPE), ("kept", pa.binary())]
)


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, largest_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: `doc_id`,
    `n_words`, the maximal `removed` word spans (`start`, `end`), and the `kept` words joined by spaces.

    Only `doc_id` and `text` are read, and null text is treated as empty. Rows with the same id are not deduplicated
    against each other. Rows with a null id are excluded from matching: they keep all words and affect no other row.
    """
    matching = Matching(
        WordSymbols,
        min_words,
        max(1, min_words // 2),
        keep_first=True,
        largest_group=largest_group,
    )
    spans = find_spans(
        docs.filter(F.col("doc_id").isNotNull()),
        matching,
        partial(seen_intervals, threshold=min_words),
    )
    joined = join_doc_results(docs.select(long_id(), row_key(), text_bytes()), spans)
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<n_words: long, removed: array<struct<start: long, end: long>>, kept: binary>",
    )
    results = joined.select(
        "doc_id", remove_spans_udf("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")
    return results.withColumn("kept", F.col("kept").cast("string"))


def seen_intervals(
    shard: pa.RecordBatch, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each maximal match of at least `threshold` words with an earlier document."""
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    bodies = shard["body"].dictionary_encode()
    words = pc.split_pattern(bodies.dictionary, b" ")
    texts = to_list_array(
        words.values.dictionary_encode().indices, words.offsets.to_numpy()
    )
    body_ids = bodies.indices.to_numpy()
    min_doc_ranks = np.full(len(texts), len(shard))
    np.minimum.at(min_doc_ranks, body_ids, doc_ranks)
    index = FmIndex(texts.values.to_numpy(), texts.offsets.to_numpy(), min_doc_ranks)

    # Matching fragments share an anchor, so each anchor's earliest document cannot have an earlier match.
    anchor_bounds = run_bounds(shard["anchor"].to_numpy())
    candidates = np.flatnonzero(
        doc_ranks
        > np.repeat(
            np.minimum.reduceat(doc_ranks, anchor_bounds[:-1]), np.diff(anchor_bounds)
        )
    )
    # All later copies of a fragment have the same result, so query the index once for all of them.
    query_keys = 2 * body_ids + (doc_ranks > min_doc_ranks[body_ids])
    candidates = candidates[np.argsort(query_keys[candidates])]
    key_bounds = run_bounds(query_keys[candidates])
    queries = texts.take(body_ids[candidates[key_bounds[:-1]]])
    query_offsets = queries.offsets.to_numpy().astype(np.int64)
    match_lengths = index.matching_statistics(
        queries.values.to_numpy(), query_offsets, doc_ranks[candidates[key_bounds[:-1]]]
    )

    starts = np.flatnonzero(match_lengths >= threshold)
    starts = starts[run_starts(starts + match_lengths[starts])]
    query_idx = np.searchsorted(query_offsets, starts, "right") - 1
    intervals = np.repeat(
        [starts, starts + match_lengths[starts]] - query_offsets[query_idx],
        np.diff(key_bounds)[query_idx],
        axis=1,
    )
    return (
        candidates[concat_ranges(key_bounds[query_idx], key_bounds[query_idx + 1])],
        *intervals,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: pa.Scalar, word_spans: list[tuple[int, int]]) -> tuple:
        normalized = single_spaced(text.as_py())
        if not word_spans:
            return normalized.count(b" ") + bool(normalized), word_spans, normalized
        starts = np.flatnonzero(
            np.frombuffer(b" %b " % normalized, np.uint8) == ord(" ")
        )
        return (
            len(starts) - 1,
            word_spans,
            b"".join(
                get_uncovered_segments(
                    normalized + b" ", starts[np.array(word_spans)].tolist()
                )
            )[:-1],
        )

    return pa.array(
        map(remove_from_text, texts, merge_spans(spans)), _REMOVAL_RESULT_TYPE
    )
