"""Partition a corpus so that all identical windows land in the same small shard, with no false negatives.

Each window selects an anchor: its fixed-length n-gram with the minimum hash (a minimizer). Identical windows select
the same anchor at the same offset. Consecutive windows usually share an anchor, so a text splits into overlapping
fragments with one anchor each. Anchor hashes are counted first, and only fragments with a repeated anchor are
extracted and shuffled to that anchor's shard. Hashes are only used for routing; a per-shard index finds the matches.

Skewed anchors, those too frequent for one shard, are split. Their identical fragments are matched by aggregation,
and one copy of each is re-split with longer anchors, until the groups are small or the anchor covers the window.
When only earlier documents count, copies with the minimum id cannot match each other, so all of them are re-split.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    rolling_hashes,
    run_bounds,
    run_starts,
    slice_batches,
    sorted_union,
    to_python_list,
)
from wakeline.llm.frames import long_id, row_key, stored, materialize_result, text_bytes

MAX_GROUP_SIZE = 1024
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# `start`, `length` and `lead` (the anchor offset) are measured in symbols. Consecutive copies of a fragment, as in a
# long run of one character, are collapsed into the first; `echo` is the number of extra symbols they cover.
_FRAGMENTS_SCHEMA = "anchor long, doc_id long, row_key long, start long, length long, lead long, echo long, body binary"
_SPANS_SCHEMA = "doc_id long, row_key long, start long, end long"
_SPLIT_FACTOR = 8
_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Takes a shard of fragments sorted by anchor and returns the row index, start and end of each matching interval.
ShardSearch = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


class ByteSymbols:
    """Concatenated texts with one symbol per byte."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"".join(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self.symbols = np.frombuffer(self._joined, np.uint8)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self._joined[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        )


class WordSymbols:
    """Concatenated texts with one symbol per word: a hash of its length and its first and last eight bytes."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = [text and text + b" " for text in map(single_spaced, texts)]
        self._bytes = ByteSymbols([*normalized, bytes(8)])
        self._offsets = np.append(
            0, np.flatnonzero(self._bytes.symbols == ord(" ")) + 1
        )
        self.bounds = np.searchsorted(self._offsets, self._bytes.bounds[:-1])
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets) - 1
        int64_view = np.ndarray(
            len(self._bytes.symbols) - 7, "<i8", self._bytes.symbols, strides=(1,)
        )
        prefix_suffix = (
            int64_view[starts] * _HASH_MULTIPLIER
            + int64_view[starts + np.maximum(lengths - 8, 0)] * 2
        )
        # The shift discards bytes read past the end of a short word.
        hashes = (prefix_suffix << 8 * np.maximum(8 - lengths, 0)) + lengths
        self.symbols = (hashes ^ hashes >> 29).view(np.uint64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return self._bytes.between(self._offsets[starts], self._offsets[ends] - 1)


def single_spaced(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    normalized = text.translate(_WHITESPACE_TO_SPACE).strip()
    is_space = np.frombuffer(normalized, np.uint8) == ord(" ")
    return (
        b" ".join(normalized.split())
        if (is_space[1:] & is_space[:-1]).any()
        else normalized
    )


@dataclass(frozen=True)
class Matching:
    """Settings for matching windows of `window` symbols of type `unit`, routed by anchors of `anchor` symbols.

    With `keep_first`, a window only matches documents with a smaller id; otherwise any other occurrence counts.
    `anchor` and `largest_group` (the maximum number of fragments per anchor in a shard) do not affect the result.
    """

    unit: type[ByteSymbols] | type[WordSymbols]
    window: int
    anchor: int
    keep_first: bool
    largest_group: int = MAX_GROUP_SIZE

    @property
    def choices(self) -> int:
        return self.window - self.anchor + 1

    def narrowed(self) -> "Matching":
        return replace(
            self, anchor=self.window + 1 - math.ceil(self.choices / _SPLIT_FACTOR)
        )


def find_spans(docs: DataFrame, config: Matching, search: ShardSearch) -> DataFrame:
    """Return `doc_id`, `row_key` and possibly overlapping `spans` (`start`, `end`) for each document with a match."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(slice_batches(batches, "body")):
            row_indices, starts, ends = search(shard)
            matches = shard.drop_columns("body").take(row_indices)
            offsets = matches["start"].to_numpy()
            columns = [
                matches["doc_id"],
                matches["row_key"],
                offsets + starts,
                offsets + ends + matches["echo"].to_numpy(),
            ]
            yield pa.record_batch(columns, ["doc_id", "row_key", "start", "end"])

    def build() -> DataFrame:
        routed, resolved = _route_fragments(
            docs.select(long_id(), row_key(), text_bytes()), config
        )
        shard_spans = (
            routed.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(search_shards, _SPANS_SCHEMA)
        )
        resolved_spans = resolved.selectExpr(
            "doc_id", "row_key", "start", "start + length + echo AS end"
        )
        spans = (
            shard_spans.unionByName(resolved_spans)
            .repartition("row_key")
            .sortWithinPartitions("row_key")
        )
        merged = spans.mapInArrow(
            lambda batches: map(_merge_overlapping_spans, batches), _SPANS_SCHEMA
        )
        return merged.groupBy("row_key", "doc_id").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )

    return materialize_result(docs.sparkSession, "spans", build)


def merge_spans(spans: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Merge each span list from `find_spans` into sorted, maximal runs. A null list is treated as empty."""
    flattened = spans.flatten()
    intervals = list(
        zip(
            flattened.field("start").to_numpy().tolist(),
            flattened.field("end").to_numpy().tolist(),
        )
    )
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    for list_start, list_end in zip(offsets, offsets[1:]):
        runs: list[tuple[int, int]] = []
        for start, end in sorted(intervals[list_start:list_end]):
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], max(end, runs[-1][1])
            else:
                runs.append((start, end))
        yield runs


def get_uncovered_segments(
    symbols: Sequence, runs: list[tuple[int, int]]
) -> list[Sequence]:
    """Return the segments of `symbols` before, between and after the runs."""
    bounds = [0, *chain.from_iterable(runs), len(symbols)]
    return [symbols[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


class FragmentBounds:
    """Per-fragment arrays for a batch of texts: `text` index, `start`, `end`, `anchor` and its position `place`."""

    def __init__(self, texts: pa.Array, config: Matching):
        self._units = config.unit(to_python_list(texts))
        self._window = config.window
        bounds = self._units.bounds
        changes, positions, anchors = _find_anchor_changes(self._units.symbols, config)
        starts = sorted_union(changes, bounds)
        text_idx = np.searchsorted(bounds[:-1], starts[:-1], "right") - 1
        ends = np.minimum(starts[1:] - 1 + config.window, bounds[text_idx + 1])
        has_window = ends - starts[:-1] >= config.window
        self.text = text_idx[has_window]
        self.start = starts[:-1][has_window]
        self.end = ends[has_window]
        change_idx = np.searchsorted(changes, self.start, "right") - 1
        self.place = positions[change_idx]
        self.anchor = anchors[change_idx]

    def rows(self, source_batch: pa.RecordBatch, indices: np.ndarray) -> pa.RecordBatch:
        """Build rows for the fragments at `indices`, given each text's `doc_id`, `row_key`, `start` and `echo`."""
        deduped_indices, repeat_ends = self._without_echoes(indices)
        text_idx = self.text[deduped_indices]
        start = self.start[deduped_indices]
        end = self.end[deduped_indices]
        source_rows = source_batch.select(["doc_id", "row_key", "start", "echo"]).take(
            text_idx
        )
        return pa.record_batch(
            {
                "anchor": self.anchor[deduped_indices],
                "doc_id": source_rows["doc_id"],
                "row_key": source_rows["row_key"],
                "start": source_rows["start"].to_numpy()
                + start
                - self._units.bounds[text_idx],
                "length": end - start,
                "lead": self.place[deduped_indices] - start,
                "echo": source_rows["echo"].to_numpy() + repeat_ends - end,
                "body": pa.array(list(self._units.between(start, end)), pa.binary()),
            }
        )

    def _without_echoes(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive duplicate fragments, returning the first index and the end offset of each run."""
        text_idx, start, end, anchor = (
            column[indices] for column in (self.text, self.start, self.end, self.anchor)
        )
        is_repeat = np.zeros(len(indices) + 1, bool)
        is_adjacent = (text_idx[1:] == text_idx[:-1]) & (
            start[1:] == end[:-1] - self._window + 1
        )
        candidates = np.flatnonzero(is_adjacent & (anchor[1:] == anchor[:-1])) + 1
        bodies = (
            self._units.between(start[idx], end[idx])
            for idx in (candidates - 1, candidates)
        )
        is_repeat[candidates] = [prev_body == body for prev_body, body in zip(*bodies)]
        run_offsets = np.flatnonzero(~is_repeat)
        return indices[run_offsets[:-1]], end[run_offsets[1:] - 1]


def _find_anchor_changes(symbols: np.ndarray, config: Matching) -> np.ndarray:
    """Return a 3-row array: the windows where the anchor changes, the new anchor's position, and its hash."""
    chunks = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(symbols) - config.window + 1, _WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            symbols[offset : offset + _WINDOWS_PER_BATCH + config.window - 1],
            config.anchor,
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, config.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = run_starts(minima)
        positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        chunks.append(
            np.stack(
                [changes + offset, positions + offset, hashes[positions].view(np.int64)]
            )
        )
    changes = np.concatenate(chunks, axis=1)
    return changes[:, run_starts(changes[1])]


def _route_fragments(texts: DataFrame, config: Matching) -> tuple[DataFrame, DataFrame]:
    """Return the fragments to search, in small groups by anchor, and those already known to match in full."""
    fragments = stored(_extract_candidate_fragments(texts, config), "fragments")
    span_cols = ["doc_id", "row_key", "start", "length", "echo"]
    routed = []
    resolved = [
        fragments.filter(F.lit(not config.keep_first) & (F.col("echo") > 0)).select(
            *span_cols
        )
    ]
    while True:
        skewed_anchors = (
            fragments.groupBy("anchor")
            .count()
            .filter(F.col("count") > config.largest_group)
        )
        skewed_anchors = stored(skewed_anchors, "crowded-anchors")
        routed.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        if skewed_anchors.isEmpty():
            break
        skewed = fragments.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "digest", F.unhex(F.sha2("body", 256))
        )
        skewed = stored(skewed, "crowded-fragments")
        first_copy = F.min(F.struct(*span_cols, "body")).alias("first")
        copy_count = F.count("*").alias("copies")
        distinct = stored(
            skewed.groupBy("digest").agg(first_copy, copy_count), "distinct-fragments"
        )
        duplicates = distinct.filter("copies > 1").select(
            "digest", F.col("first.doc_id").alias("first_id")
        )
        matched = skewed.join(duplicates, "digest").filter(
            "doc_id > first_id" if config.keep_first else "true"
        )
        resolved.append(matched.select(*span_cols))
        if config.choices == 1:
            break
        config = config.narrowed()
        earliest = distinct.select("first.*")
        if config.keep_first:
            earliest = skewed.join(
                distinct.select("digest", "first.doc_id"),
                ["digest", "doc_id"],
                "left_semi",
            )
        fragments = stored(_resplit_fragments(earliest, config), "fragments")
    return reduce(DataFrame.unionByName, routed), reduce(
        DataFrame.unionByName, resolved
    )


def _find_repeated_anchors(texts: DataFrame, config: Matching) -> DataFrame:
    """Return each `row_key` with the anchors of its text that occur more than once, as `wanted`.

    An anchor that repeats within a batch is flagged as `known`. Only one of its rows is shuffled by anchor for
    comparison with other batches; the rest are salted so that very frequent anchors do not skew a partition.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 * SLICE_BYTES):
            bounds = FragmentBounds(batch["text"], config)
            order = np.argsort(bounds.anchor, kind="stable")
            anchors = bounds.anchor[order]
            keys = batch["row_key"].to_numpy()[bounds.text[order]]
            group_offsets = run_bounds(anchors)
            pair_starts = sorted_union(group_offsets[:-1], run_starts(keys))
            counts = np.diff(
                np.searchsorted(pair_starts, group_offsets)
                if config.keep_first
                else group_offsets
            )
            group_idx = np.searchsorted(group_offsets, pair_starts, "right") - 1
            anchors = anchors[pair_starts]
            keys = keys[pair_starts]
            shuffle_keys = np.where(
                group_offsets[group_idx] == pair_starts, anchors, anchors ^ keys
            )
            yield pa.record_batch(
                {
                    "lane": shuffle_keys,
                    "anchor": anchors,
                    "row_key": keys,
                    "known": counts[group_idx] > 1,
                }
            )

    def filter_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            carryover = [batch[-1:]]
            anchors = rows["anchor"].to_numpy()
            is_repeat = np.pad(anchors[1:] == anchors[:-1], 1)
            yield rows.select(["row_key", "anchor"]).filter(
                pc.or_(rows["known"], is_repeat[1:] | is_repeat[:-1])
            )

    return (
        texts.select("row_key", "text")
        .mapInArrow(
            extract_anchors, "lane long, anchor long, row_key long, known boolean"
        )
        .repartition("lane")
        .sortWithinPartitions("anchor")
        .drop("lane")
        .mapInArrow(filter_repeated, "row_key long, anchor long")
        .repartition("row_key")
        .groupBy("row_key")
        .agg(F.collect_set("anchor").alias("wanted"))
    )


def _extract_candidate_fragments(texts: DataFrame, config: Matching) -> DataFrame:
    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bounds = FragmentBounds(batch["text"], config)
            yield bounds.rows(
                batch,
                np.flatnonzero(pc.is_in(bounds.anchor, batch["wanted"].flatten())),
            )

    anchors = stored(_find_repeated_anchors(texts, config), "repeated-anchors")
    return (
        texts.join(anchors, "row_key")
        .selectExpr("*", "0L AS start", "0L AS echo")
        .mapInArrow(extract_fragments, _FRAGMENTS_SCHEMA)
    )


def _resplit_fragments(fragments: DataFrame, config: Matching) -> DataFrame:
    def resplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "body"):
            bounds = FragmentBounds(batch["body"], config)
            yield bounds.rows(batch, np.arange(len(bounds.anchor)))

    return fragments.mapInArrow(resplit, _FRAGMENTS_SCHEMA)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted fragments into roughly batch-sized shards without splitting an anchor group."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_group_start = run_bounds(rows["anchor"].to_numpy())[-2]
        if last_group_start:
            yield rows.slice(0, last_group_start)
        carryover = [rows.slice(last_group_start)]
    yield from carryover


def _merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans per document, since a long match arrives as one span per fragment."""
    spans = spans.sort_by(
        [(name, "ascending") for name in ("row_key", "doc_id", "start")]
    )
    keys, ids, starts, ends = (
        spans[name].fill_null(0).to_numpy()
        for name in ("row_key", "doc_id", "start", "end")
    )
    # Offset each document past the previous one so that a single running maximum works for the whole batch.
    doc_offsets = lengths_to_offsets(
        (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    ) * (ends.max() + 1)
    max_ends = np.maximum.accumulate(ends + doc_offsets)
    first_idx = np.flatnonzero(
        np.append(True, (starts + doc_offsets)[1:] > max_ends[:-1])
    )
    return (
        spans.take(first_idx)
        .drop_columns("end")
        .append_column("end", pa.array(np.maximum.reduceat(ends, first_idx)))
    )
