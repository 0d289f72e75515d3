"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a class-k sequence holds
exactly k pieces. Pieces too small for any class are packed next-fit. Each worker only needs one open sequence per
class and no data from other workers, so there is no shuffle and memory use does not grow with the input.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import SLICE_BYTES, slice_batches
from wakeline.llm.frames import long_id, sanitize_utf8
from wakeline.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("n_tokens", pa.int64()),
        ("input_ids", pa.binary()),
        ("pieces", pa.list_(_PLACEMENT_TYPE)),
    ]
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of `capacity` tokens, using `classes` size classes with fixed piece counts.

    If not split, a piece just over half the capacity would waste the other half. Documents are therefore split at
    class boundaries until the last piece leaves at most `slack` times the document length unused.
    """

    capacity: int = 2048
    classes: int = 16
    slack: float = 0.02

    def piece_lengths(self, length: int) -> Iterator[int]:
        remaining = length
        while remaining:
            size_class = self.capacity // remaining
            fits = size_class > self.classes or (
                size_class > 0
                and self.capacity // size_class - remaining <= self.slack * length
            )
            piece_length = remaining if fits else self.capacity // (size_class + 1)
            yield piece_length
            remaining -= piece_length

    def cut(self, doc_id: int | None, ids: np.ndarray) -> Iterator[Piece]:
        start = 0
        for length in self.piece_lengths(len(ids)):
            yield Piece(doc_id, start, len(ids), ids[start : start + length])
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as soon as it is full, then pack the remaining pieces with first-fit decreasing."""
        pieces_by_class: dict[int, list[Piece]] = defaultdict(list)
        small_pieces, free_space = [], self.capacity
        for piece in pieces:
            size_class = self.capacity // len(piece.ids)
            if size_class <= self.classes:
                pieces_by_class[size_class].append(piece)
                if len(pieces_by_class[size_class]) == size_class:
                    yield pieces_by_class.pop(size_class)
                continue
            if len(piece.ids) > free_space:
                yield small_pieces
                small_pieces, free_space = [], self.capacity
            small_pieces.append(piece)
            free_space -= len(piece.ids)
        yield from self._first_fit(
            [
                piece
                for pending in (*pieces_by_class.values(), small_pieces)
                for piece in pending
            ]
        )

    def _first_fit(self, pieces: list[Piece]) -> Iterable[list[Piece]]:
        sequences = defaultdict(list)
        free_space = [self.capacity] * len(pieces)
        for piece in sorted(pieces, key=lambda p: -len(p.ids)):
            sequence_idx = next(
                i for i, free in enumerate(free_space) if free >= len(piece.ids)
            )
            sequences[sequence_idx].append(piece)
            free_space[sequence_idx] -= len(piece.ids)
        return sequences.values()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packer: HarmonicPacker = HarmonicPacker(),
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the token ids. Return one row per sequence.

    `input_ids` holds little-endian uint32 ids: `n_tokens` real tokens, padded to capacity with `pad_id` unless
    `n_tokens` is a power of two. `pieces` records each piece's `doc_id`, its `start` within the document's
    `doc_tokens` tokens, its `length`, and its `offset` in the sequence. `sequence_id` is unique but not consecutive.

    Only `doc_id` and `text` are read. Null or empty text yields only `end_id`, and long text spans multiple
    sequences. Every row is packed, including rows with null or duplicate ids.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_batches(batches, "text", 8 * SLICE_BYTES):
            encoded = broadcast_vocabulary.value.encode(batch["text"])
            ids = encoded.values.to_numpy()
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(encoded.offsets.to_numpy())
            ):
                yield from packer.cut(
                    doc_id, np.append(ids[start:end], np.int32(end_id))
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _build_padded_sequence(pieces, packer.capacity, pad_id)
            for pieces in packer.fill(generate_pieces(batches))
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCES_SCHEMA)

    # Sort within partitions so that a retried task builds the same sequences.
    sorted_docs = docs.select(long_id(), sanitize_utf8()).sortWithinPartitions(
        "doc_id", "text"
    )
    sequences = sorted_docs.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its token `ids` and their checksum."""
    width = ID_TYPE.itemsize
    ids = F.substring(
        "input_ids",
        (F.col("offset") * width + 1).cast("int"),
        (F.col("length") * width).cast("int"),
    )
    pieces = sequences.select(
        "sequence_id", "input_ids", F.inline("pieces")
    ).withColumn("ids", ids)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_padded_sequence(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    ids = np.full(capacity, pad_id, ID_TYPE)
    placements = []
    offset = 0
    for piece in pieces:
        length = len(piece.ids)
        ids[offset : offset + length] = piece.ids
        placements.append((piece.doc_id, piece.start, length, piece.doc_tokens, offset))
        offset += length
    input_ids = ids[:offset] if offset.bit_count() == 1 else ids
    return {"n_tokens": offset, "input_ids": input_ids.tobytes(), "pieces": placements}
