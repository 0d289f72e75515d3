"""BPE encoding and decoding, with token reuse for content duplicated across the corpus.

A rolling hash splits texts into content-defined chunks, so a passage is split the same way wherever it appears.
Duplicate chunks are encoded once, into a lookup table that is joined to their documents. Chunk boundaries can fall
inside words, so an expanding window around each is re-encoded until the new tokens match the old ones at both ends.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flat_bytes,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    slice_batches,
    to_python_list,
)
from wakeline.llm.frames import (
    long_id,
    row_key,
    stored,
    materialize_result,
    sanitize_utf8,
)
from wakeline.llm.vocabulary import Vocabulary, find_word_boundaries
from wakeline.plans.joins import lookup_join

CHUNK_BYTES = 512

_HASH_WINDOW_BYTES = 16
_MIN_CHUNK_BYTES = 32
_SCAN_BYTES = 2**16
_NO_TOKEN = -1


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize `docs`, returning `doc_id`, token `ids`, `n_chunks` and `n_shared_chunks` for each input row.

    `chunk_bytes` is the target chunk size and does not affect the token ids. Only `doc_id` and `text` are read.
    Null text is treated as empty and produces no tokens. Null and duplicate document ids are preserved.

    `decode` adds the same `text` column as `decode_documents`, without a second Python worker per task.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    texts_df = docs.select(long_id(), row_key(), sanitize_utf8())
    shared_chunks_df = materialize_result(
        spark,
        "reused-chunks",
        lambda: _shared_chunks_by_document(texts_df, broadcast_vocab, chunk_bytes),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_texts(batches):
            chunks, shared = (
                ContentDefinedChunks(batch["text"], chunk_bytes),
                batch["shared"].flatten(),
            )
            ids_by_digest = dict(
                zip(
                    to_python_list(shared.field("digest")),
                    to_python_list(shared.field("ids")),
                )
            )
            is_shared = np.array(
                [digest in ids_by_digest for digest in chunks.digests], bool
            )
            ids_by_digest.update(chunks.encode(~is_shared, broadcast_vocab.value))
            columns = {
                "doc_id": batch["doc_id"],
                "ids": chunks.join(ids_by_digest, broadcast_vocab.value),
                "n_chunks": np.diff(chunks.of_texts),
                "n_shared_chunks": np.diff(
                    lengths_to_offsets(is_shared)[chunks.of_texts]
                ),
            }
            if decode:
                columns["text"] = broadcast_vocab.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    joined_df = _compress_texts(texts_df).join(shared_chunks_df, "row_key", "left")
    schema = "doc_id long, ids array<int>, n_chunks long, n_shared_chunks long"
    return joined_df.mapInArrow(
        encode_batches, f"{schema}, text string" if decode else schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `text` column decoded from `ids`. Null lists are treated as empty, and unknown ids are skipped."""
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = pairwise(run_bounds(ids.offsets.to_numpy()[:-1] // SLICE_BYTES))
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(ids[start:end]) for start, end in slices]
        )

    return encoded_df.withColumn("text", decode_ids("ids"))


class ContentDefinedChunks:
    """A batch of texts, split at character boundaries where the hash of the preceding bytes is below a threshold."""

    def __init__(self, texts: pa.Array, chunk_bytes: int):
        self._data, self._bounds = flat_bytes(texts)
        self._joins = self._find_joins(np.uint64((2**64 - 1) // chunk_bytes))
        chunk_offsets = np.union1d(self._bounds, self._joins)
        self._chunks = to_binary_array(self._data, chunk_offsets)
        self.of_texts = np.searchsorted(chunk_offsets, self._bounds)
        self.digests = [
            hashlib.sha256(chunk).digest()[:16]
            for chunk in to_python_list(self._chunks)
        ]

    def _find_joins(self, threshold: np.uint64) -> np.ndarray:
        candidates = [np.empty(0, np.int64)]
        for start in range(0, len(self._data), _SCAN_BYTES):
            hashes = rolling_hashes(
                self._data[:-1][start : start + _SCAN_BYTES + _HASH_WINDOW_BYTES - 1],
                _HASH_WINDOW_BYTES,
            )
            candidates.append(
                np.flatnonzero(hashes < threshold) + start + _HASH_WINDOW_BYTES
            )
        boundaries = np.concatenate(candidates)
        offsets_in_text = (
            boundaries
            - self._bounds[np.searchsorted(self._bounds, boundaries, "right") - 1]
        )
        boundaries = boundaries[
            (offsets_in_text >= _MIN_CHUNK_BYTES)
            & (self._data[boundaries] & 0xC0 != 0x80)
        ]
        return boundaries[np.diff(boundaries, prepend=0) >= _MIN_CHUNK_BYTES]

    def encode(self, mask: np.ndarray, vocabulary: Vocabulary) -> dict[bytes, bytes]:
        """Encode each chunk selected by `mask` independently and return the packed token ids, keyed by digest."""
        encoded = vocabulary.encode(self._chunks.filter(mask))
        ids = encoded.values.to_numpy().astype(_packed_dtype(vocabulary))
        spans = zip(np.flatnonzero(mask), pairwise(encoded.offsets.to_numpy()))
        return {
            self.digests[chunk_idx]: ids[start:end].tobytes()
            for chunk_idx, (start, end) in spans
        }

    def join(
        self, ids_by_digest: dict[bytes, bytes], vocabulary: Vocabulary
    ) -> pa.ListArray:
        """Assemble each text's token ids from the packed ids of its chunks."""
        ids = np.frombuffer(
            b"".join(ids_by_digest[digest] for digest in self.digests),
            _packed_dtype(vocabulary),
        )
        tokens_by_offset = _index_tokens_by_offset(ids, vocabulary)
        self._repair(tokens_by_offset, vocabulary)
        starts = np.flatnonzero(tokens_by_offset != _NO_TOKEN)
        return to_list_array(
            tokens_by_offset[starts], np.searchsorted(starts, self._bounds)
        )

    def _repair(self, tokens_by_offset: np.ndarray, vocabulary: Vocabulary) -> None:
        """Re-encode a window around each chunk boundary, doubling it until its outermost words keep their tokens.

        Windows start and end on word boundaries. Tokens can also match by chance inside a word, but only a match
        at a word boundary guarantees that the rest of the text is unaffected.
        """
        word_offsets = find_word_boundaries(self._data, self._bounds)
        pending_words = np.unique(
            np.searchsorted(word_offsets, self._joins, "right") - 1
        )
        radius = 0
        while len(pending_words):
            text_idx = (
                np.searchsorted(self._bounds, word_offsets[pending_words], "right") - 1
            )
            start_word = np.maximum(
                pending_words - radius,
                np.searchsorted(word_offsets, self._bounds[text_idx]),
            )
            end_word = np.minimum(
                pending_words + 1 + radius,
                np.searchsorted(word_offsets, self._bounds[text_idx + 1]),
            )
            positions = concat_ranges(word_offsets[start_word], word_offsets[end_word])
            window_offsets = lengths_to_offsets(
                word_offsets[end_word] - word_offsets[start_word]
            )
            reencoded = vocabulary.encode(
                to_binary_array(self._data[positions], window_offsets)
            )
            new_tokens = _index_tokens_by_offset(
                reencoded.values.to_numpy(), vocabulary
            )
            cum_changes = lengths_to_offsets(new_tokens != tokens_by_offset[positions])
            tokens_by_offset[positions] = new_tokens
            first_word_changes = (
                cum_changes[
                    window_offsets[:-1]
                    + word_offsets[start_word + 1]
                    - word_offsets[start_word]
                ]
                - cum_changes[window_offsets[:-1]]
            )
            last_word_changes = (
                cum_changes[window_offsets[1:]]
                - cum_changes[
                    window_offsets[1:]
                    - (word_offsets[end_word] - word_offsets[end_word - 1])
                ]
            )
            pending_words = pending_words[first_word_changes + last_word_changes > 0]
            radius = 2 * radius + 1


def _shared_chunks_by_document(
    texts_df: DataFrame, broadcast_vocab: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return a `shared` array per `row_key` with the `digest` and packed `ids` of chunks that occur more than once."""

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            chunks = ContentDefinedChunks(batch["text"], chunk_bytes)
            keys = np.repeat(batch["row_key"].to_numpy(), np.diff(chunks.of_texts))
            yield pa.record_batch(
                {"row_key": keys, "digest": pa.array(chunks.digests, pa.binary())}
            )

    def encode_owned_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_texts(batches):
            chunks, owned_digests = ContentDefinedChunks(
                batch["text"], chunk_bytes
            ), set(to_python_list(batch["owned"].flatten()))
            ids_by_digest = chunks.encode(
                np.array([digest in owned_digests for digest in chunks.digests], bool),
                broadcast_vocab.value,
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(ids_by_digest.keys(), pa.binary()),
                    "ids": pa.array(ids_by_digest.values(), pa.binary()),
                }
            )

    occurrences_df = stored(
        texts_df.mapInArrow(list_chunks, "row_key long, digest binary"), "chunk-uses"
    )
    owners_df = (
        occurrences_df.groupBy("digest")
        .agg(F.count("*").alias("uses"), F.min("row_key").alias("row_key"))
        .filter("uses > 1")
        .groupBy("row_key")
        .agg(F.collect_list("digest").alias("owned"))
    )
    encoded_df = (
        _compress_texts(texts_df)
        .join(owners_df, "row_key")
        .mapInArrow(encode_owned_chunks, "digest binary, ids binary")
    )
    lookup_df = stored(encoded_df.distinct(), "chunk-tokens")
    return (
        lookup_join(occurrences_df.distinct(), lookup_df, "digest", "inner")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("shared"))
    )


def _compress_texts(texts_df: DataFrame) -> DataFrame:
    """Compress `text` with zstd before a shuffle. The shuffle codec alone would leave prose about 50% larger."""

    @F.arrow_udf("binary")
    def compress(column: pa.Array) -> pa.Array:
        zstd_compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            [zstd_compress(text.as_buffer()) for text in column], pa.binary()
        )

    return texts_df.withColumn("text", compress("text"))


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the output of `_compress_texts`, one slice at a time."""
    zstd_decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        compressed = to_python_list(batch["text"])
        offsets = lengths_to_offsets(
            [zstandard.frame_content_size(text) for text in compressed]
        )
        for start, end in pairwise(run_bounds(offsets[:-1] // SLICE_BYTES)):
            texts = pa.array(
                [zstd_decompress(text) for text in compressed[start:end]], pa.binary()
            )
            yield batch.slice(start, end - start).drop_columns("text").append_column(
                "text", texts
            )


def _index_tokens_by_offset(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Map each byte offset in the decoded text to the id of the token starting there, or `_NO_TOKEN`."""
    offsets = lengths_to_offsets(vocabulary.token_lengths[ids])
    tokens_by_offset = np.full(offsets[-1], _NO_TOKEN, np.int32)
    tokens_by_offset[offsets[:-1]] = ids
    return tokens_by_offset


def _packed_dtype(vocabulary: Vocabulary) -> str:
    return "<u2" if vocabulary.size <= 2**16 else "<u4"
