"""Remove long byte substrings that occur more than once in a corpus, using sparse suffix arrays.

`fragments` groups the positions that share an anchor. Each shard sorts both the suffixes starting at the anchors and
the reversed prefixes ending there. A window starting `a` bytes before an anchor is a duplicate if and only if another
position matches it on `a` bytes in the backward direction and on the remaining bytes in the forward direction.
Duplicate word passages are found the same way, using dictionary-encoded words instead of bytes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import flat_bytes, run_bounds, to_python_list
from wakeline.llm.fragments import (
    MAX_GROUP_SIZE,
    RUNS_TYPE,
    ByteSymbols,
    Matching,
    WordSymbols,
    find_spans,
    merge_spans,
    get_uncovered_segments,
)
from wakeline.llm.frames import long_id, row_key, text_bytes, join_doc_results
from wakeline.llm.suffix_sort import sort_suffixes

MIN_BYTES = 400

# Polynomial hashes modulo 2^64 collide for every base on certain strings of this length.
_LONG_MATCH_BYTES = 1024
# Each encoded word id takes four bytes.
_LONG_MATCH_WORDS = _LONG_MATCH_BYTES // 4


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    largest_group: int = MAX_GROUP_SIZE,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    All occurrences are removed, within or across documents, even if they overlap. Returns one row per input row:
    `doc_id`, the full input row as the struct `document`, `n_bytes`, the maximal `removed` spans (`start`, `end`)
    of the UTF-8 text, and the `kept` bytes, which may contain partial characters.

    This misses copied passages with short words or different whitespace. Setting `passage_words` appends a
    `passages` column: the maximal word spans covered by a duplicate sequence of that many words, as byte offsets
    (`start`, `end`) into the same text. This requires a second search and does not affect what is removed.

    Null text is treated as empty. Ids may be null or duplicated; duplicate rows count as copies of each other.
    """
    if passage_words is not None and not 0 < passage_words < _LONG_MATCH_WORDS:
        raise ValueError(f"passage_words must be from 1 to {_LONG_MATCH_WORDS - 1}")
    joined = _with_duplicate_spans(docs, min_bytes, largest_group)
    passage_cols = {}
    text = text_bytes("document.text")
    if passage_words:
        joined = join_doc_results(
            joined, _find_duplicate_word_spans(docs, passage_words, largest_group)
        )
        passage_cols["passages"] = F.arrow_udf(
            _to_byte_spans, "array<struct<start: long, end: long>>"
        )(text, "word_spans")
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<removed: array<struct<start: long, end: long>>, kept: binary>",
    )
    results = joined.withColumns(
        {
            "n_bytes": F.length(text).cast("long"),
            "cut": remove_spans_udf(text, "spans"),
            **passage_cols,
        }
    )
    return results.select("doc_id", "document", "n_bytes", "cut.*", *passage_cols)


def deduplicate_text(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove duplicate substrings from `text` and drop documents that become empty as a result.

    If `min_words` is set, duplicate passages of that many words are also removed, regardless of byte length. The
    search then uses the smallest window that can hold such a passage, and removes spans that meet either threshold.

    Partially removed characters are dropped entirely. Unaffected rows, including those with null text, are unchanged.
    """
    min_words = min_words or min_bytes
    window = min(min_bytes, 2 * min_words - 1)

    def remove_long_spans(text: bytes, spans: list[tuple[int, int]]) -> str | None:
        long_spans = [
            (start, end)
            for start, end in spans
            if end - start >= min_bytes or len(text[start:end].split()) >= min_words
        ]
        return (
            "".join(
                part.decode(errors="ignore")
                for part in get_uncovered_segments(text, long_spans)
            )
            if long_spans
            else None
        )

    @F.arrow_udf("string")
    def remove_long_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_long_spans, to_python_list(texts), merge_spans(spans)),
            pa.string(),
        )

    remaining_text = remove_long_spans_udf(
        F.when(F.col("spans").isNotNull(), text_bytes("document.text")), "spans"
    )
    deduplicated = _with_duplicate_spans(docs, window, MAX_GROUP_SIZE).select(
        "document", remaining_text.alias("rest")
    )
    document = F.col("document").withField("text", F.coalesce("rest", "document.text"))
    return deduplicated.select(
        F.inline(F.when(~F.col("rest").eqNullSafe(""), F.array(document)))
    )


def _with_duplicate_spans(
    docs: DataFrame, min_bytes: int, largest_group: int
) -> DataFrame:
    if not 0 < min_bytes < _LONG_MATCH_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_LONG_MATCH_BYTES - 1}")
    matching = Matching(
        ByteSymbols,
        min_bytes,
        max(1, min_bytes // 3),
        keep_first=False,
        largest_group=largest_group,
    )
    spans = find_spans(docs, matching, partial(repeated_intervals, window=min_bytes))
    return join_doc_results(
        docs.select(long_id(), row_key(), F.struct("*").alias("document")), spans
    )


def _find_duplicate_word_spans(
    docs: DataFrame, min_words: int, largest_group: int
) -> DataFrame:
    matching = Matching(
        WordSymbols,
        min_words,
        max(1, min_words // 3),
        keep_first=False,
        largest_group=largest_group,
    )
    spans = find_spans(
        docs,
        matching,
        partial(repeated_intervals, window=min_words, symbols_of=_encode_words),
    )
    return spans.withColumnRenamed("spans", "word_spans")


def repeated_intervals(
    shard: pa.RecordBatch,
    window: int,
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = flat_bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row of each fragment in `shard` that contains duplicate windows, and the interval they cover.

    All windows in a fragment overlap its anchor, so they form a single contiguous interval.
    """
    data, offsets = symbols_of(shard["body"])
    lead = shard["lead"].to_numpy()
    bucket_bounds = run_bounds(shard["anchor"].to_numpy())
    anchors, n = offsets[:-1] + lead, len(shard)
    lookbacks = np.arange(lead.max() + 1)[:, None]
    forward_classes = _compute_prefix_classes(
        *_build_suffix_array(data, anchors, offsets[1:], bucket_bounds),
        window - lookbacks,
    )
    backward_classes = _compute_prefix_classes(
        *_build_suffix_array(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1], bucket_bounds
        ),
        lookbacks,
    )

    row_bits = n.bit_length()
    packed_keys = np.sort(
        (forward_classes * n + backward_classes) << row_bits | np.arange(n), axis=1
    )
    matches_neighbor = np.pad(
        packed_keys[:, 1:] >> row_bits == packed_keys[:, :-1] >> row_bits,
        ((0, 0), (1, 1)),
    )
    is_duplicate = np.empty(packed_keys.shape, bool)
    np.put_along_axis(
        is_duplicate,
        packed_keys & (1 << row_bits) - 1,
        matches_neighbor[:, 1:] | matches_neighbor[:, :-1],
        axis=1,
    )

    rows = np.flatnonzero(is_duplicate.any(axis=0))
    min_lookback = is_duplicate.argmax(axis=0)
    max_lookback = len(lookbacks) - 1 - is_duplicate[::-1].argmax(axis=0)
    return rows, (lead - max_lookback)[rows], (lead - min_lookback + window)[rows]


def _encode_words(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words of single-spaced texts. Return the flattened word ids and the text offsets."""
    words = pc.split_pattern(bodies, b" ")
    return (
        words.values.dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
    )


def _build_suffix_array(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, bucket_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run `sort_suffixes` on symbols of any width. Longest common prefix (LCP) lengths are in whole symbols."""
    width = symbols.itemsize
    order, lcp = sort_suffixes(
        np.ascontiguousarray(symbols).view(np.uint8),
        starts * width,
        ends * width,
        bucket_bounds,
    )
    return order, lcp // width


def _compute_prefix_classes(
    order: np.ndarray, lcp: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Assign each suffix a class id per depth. Ids are equal exactly when that many leading symbols match."""
    return np.cumsum(lcp < depths, axis=1).take(np.argsort(order), axis=1)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed = list(merge_spans(spans))
    remaining_texts = (
        b"".join(get_uncovered_segments(text.as_py(), doc_spans))
        for text, doc_spans in zip(texts, removed)
    )
    return pa.StructArray.from_arrays(
        [pa.array(removed, RUNS_TYPE), pa.array(remaining_texts, pa.binary())],
        ["removed", "kept"],
    )


def _to_byte_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Merge `word_spans` and convert each to byte offsets, from the start of its first word to the end of its last."""

    def to_byte_offsets(
        text: pa.Scalar, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        if not spans:
            return spans
        padded = np.frombuffer(b" %b " % text.as_py(), np.uint8)
        is_space = (padded == ord(" ")) | (
            (padded >= ord("\t")) & (padded <= ord("\r"))
        )
        starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        return [
            (starts[start_word], ends[end_word - 1]) for start_word, end_word in spans
        ]

    return pa.array(map(to_byte_offsets, texts, merge_spans(word_spans)), RUNS_TYPE)
