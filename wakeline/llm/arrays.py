"""NumPy and Arrow utilities shared by the tasks of several operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process about this much text at a time, so their memory usage does not scale with the Arrow batch size.
SLICE_BYTES = 2**20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return np.append(run_starts(values), len(values))


def sorted_union(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Compute `np.union1d` for presorted arrays, which a stable sort only has to merge."""
    merged = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return merged[run_starts(merged)]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into a single array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each window of `width` symbols. The high bits are the best mixed."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    symbol_hashes = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(
        _HASH_MULTIPLIER
    )
    hashes, span = symbol_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_MULTIPLIER, span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + symbol_hashes[span:]
            span += 1
    return hashes


def to_python_list(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list. Several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each with under `size` bytes of `column`, excluding its last row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        for start, end in pairwise(run_bounds(offsets[:-1] // size)):
            yield batch.slice(start, end - start)
