"""Suffix sorting using merge sort with logarithmic-time comparisons.

Prefix sums of a polynomial hash allow any two substrings to be compared in constant time. Binary search then finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order. A hash collision could
corrupt the result, so it is verified against the raw bytes and the sort is retried with another base on failure.
"""

import random
from collections.abc import Iterable, Iterator

import numpy as np

from wakeline.llm.arrays import concat_ranges


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bucket_bounds: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the strings `data[start:end]` and each entry's LCP length with its predecessor.

    Each bucket delimited by `bucket_bounds` is sorted independently, and its first entry has an LCP of 0.
    The sort is stable. `bases` are the hash bases to try.
    """
    for base in bases or _generate_hash_bases():
        suffixes = _HashedSuffixes(data, starts, ends, base)
        order = _merge_sort(suffixes, bucket_bounds)
        non_first_idx = concat_ranges(
            np.minimum(bucket_bounds[:-1] + 1, bucket_bounds[1:]), bucket_bounds[1:]
        )
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first_idx] = suffixes.common_extension(
            order[non_first_idx - 1], order[non_first_idx]
        )
        if suffixes.confirm(
            order[non_first_idx - 1], order[non_first_idx], lcp[non_first_idx]
        ):
            return order, lcp
    raise ArithmeticError("every hash base led to a collision")


class _HashedSuffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = ends - starts
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * data, out=self._prefixes[1:])
        self._scales = powers[starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes, based on hash comparisons."""
        left_start = self._starts[left]
        right_start = self._starts[right]
        left_prefix = self._prefixes[left_start]
        right_prefix = self._prefixes[right_start]
        left_scale = self._scales[left]
        right_scale = self._scales[right]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            # Each hash is scaled by the power of the base at its start offset, so cross-multiply before comparing.
            left_hash = (
                self._prefixes[left_start + middle] - left_prefix
            ) * right_scale
            hashes_match = (
                left_hash
                == (self._prefixes[right_start + middle] - right_prefix) * left_scale
            )
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        left_byte = self._byte_at(left, lcp)
        right_byte = self._byte_at(right, lcp)
        return np.where(left_byte == right_byte, left < right, left_byte < right_byte)

    def confirm(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair shares exactly `lcp` leading bytes and is strictly ordered."""
        left_byte = self._byte_at(left, lcp)
        right_byte = self._byte_at(right, lcp)
        in_order = (left_byte < right_byte) | ((left_byte < 0) & (left < right))
        raw = self._data.tobytes()
        spans = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        return in_order.all() and all(
            raw[i : i + size] == raw[j : j + size] for i, j, size in spans
        )

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 at the end of the suffix."""
        return np.where(
            offset < self._lengths[suffix],
            self._data[self._starts[suffix] + offset].astype(np.int16),
            -1,
        )


def _merge_sort(suffixes: _HashedSuffixes, bucket_bounds: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized per level. Binary search ranks each suffix within its sibling run."""
    bucket_start = np.repeat(bucket_bounds[:-1], np.diff(bucket_bounds))
    bucket_size = np.repeat(np.diff(bucket_bounds), np.diff(bucket_bounds))
    order, width = np.arange(bucket_bounds[-1]), 1
    while len(positions := np.flatnonzero(bucket_size > width)):
        run_idx, run_offset = np.divmod(positions - bucket_start[positions], width)
        sibling_start = bucket_start[positions] + np.minimum(
            (run_idx ^ 1) * width, bucket_size[positions]
        )
        low = sibling_start.copy()
        high = np.minimum(
            sibling_start + width, bucket_start[positions] + bucket_size[positions]
        )
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            search_right = suffixes.precedes(order[middle], order[positions[active]])
            low[active[search_right]], high[active[~search_right]] = (
                middle[search_right] + 1,
                middle[~search_right],
            )
        order[
            bucket_start[positions]
            + (run_idx & ~1) * width
            + run_offset
            + low
            - sibling_start
        ] = order[positions]
        width *= 2
    return order


def _generate_hash_bases(count: int = 16) -> Iterator[int]:
    rng = random.Random(0)
    return (rng.getrandbits(64) | 1 for _ in range(count))
