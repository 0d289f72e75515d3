"""An FM-index over integer sequences with batched pattern matching."""

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets


class WaveletTree:
    """Wavelet tree for rank queries, which count the occurrences of a symbol in a prefix of a sequence.

    Each node splits its symbol range to balance occurrence counts. Frequent symbols therefore have short paths,
    and the packed bit vector of all nodes is within two bits per symbol of the sequence's entropy.
    The sequence must contain every symbol from 0 to its maximum, and at least two distinct symbols.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            splits = np.clip(
                np.searchsorted(self.smaller, self.smaller[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            bits = sequence >= np.repeat(splits.astype(sequence.dtype), sizes)
            n_nodes += len(low)
            # The next level holds all left children followed by all right children, excluding leaves.
            low = np.append(low, splits)
            high = np.append(splits, high)
            is_internal = high - low > 1
            sequence = np.append(sequence.compress(~bits), sequence.compress(bits))
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            levels.append(
                (
                    bits,
                    sizes,
                    splits,
                    np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                    .reshape(2, -1)
                    .T,
                )
            )
            low, high = low[is_internal], high[is_internal]
        bits, sizes, self._splits, children = map(np.concatenate, zip(*levels))
        self.n_bits = len(bits)
        self._children = children.ravel()
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._offsets = lengths_to_offsets(sizes)
        self._ones_before_node = self._ones_before(self._offsets)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = ~(-1 << (positions & 63))
        return self._ones_before_word.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask.view(np.uint64)
        )

    def rank(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the occurrences of each `symbols[i]` in the prefixes with lengths `lengths[:, i]`."""
        ranks = np.empty_like(lengths)
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            ones = self._ones_before(
                self._offsets.take(node) + lengths
            ) - self._ones_before_node.take(node)
            go_right = symbols >= self._splits.take(node)
            lengths = np.where(go_right, ones, lengths - ones)
            node = self._children.take(2 * node + go_right)
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, query_idx[done]] = lengths[:, done]
                active = np.flatnonzero(node >= 0)
                query_idx = query_idx[active]
                node = node[active]
                symbols = symbols[active]
                lengths = lengths.take(active, axis=1)
        return ranks


class RangeMinimumQuery:
    """Range minimum queries backed by a sparse table of power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self.table = np.zeros(
            (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
        )
        self.table[0] = values
        for level in range(1, len(self.table)):
            half = 1 << level - 1
            np.minimum(
                self.table[level - 1, :-half],
                self.table[level - 1, half:],
                out=self.table[level, :-half],
            )

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self.table[level, low], self.table[level, high - (1 << level)]
        )


class FmIndex:
    """FM-index over the texts `symbols[offsets[i]:offsets[i + 1]]`, each with a non-negative ordering key (its age).

    The texts must contain every symbol from 0 to their maximum. Neither the texts nor their suffix array are stored,
    only the Burrows-Wheeler transform as a wavelet tree, and each row's age and longest common prefix (LCP) length.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray):
        self._n_symbols = symbols.max() + 1
        n_texts = len(ages)
        suffix_array, lcp = _build_suffix_array(
            np.insert(
                symbols.astype(np.int64) + n_texts, offsets[1:], np.arange(n_texts)
            )
        )
        self._n_rows = len(suffix_array)
        self._transform = WaveletTree(
            np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)[suffix_array - 1]
        )
        self._ages = RangeMinimumQuery(
            np.repeat(ages, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = RangeMinimumQuery(np.append(lcp, 0))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among indexed texts of lower age.

        All query texts are scanned backwards in lockstep. A match is extended by one symbol where possible;
        otherwise it is shortened to the longest prefix that has more occurrences, and the extension is retried.
        """
        lengths = np.zeros(len(symbols), np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        intervals = np.repeat([[0], [self._n_rows]], len(ages), axis=1)
        n_matched = np.zeros(len(ages), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            ages = ages[active]
            n_matched = n_matched[active]
            intervals = intervals.take(active, axis=1)
            extended, found = self._extend(intervals, symbols[positions], ages)
            needs_retry = ~found & (n_matched > 0)
            intervals = np.where(found, extended, intervals)
            n_matched = n_matched + found
            intervals[:, needs_retry], n_matched[needs_retry] = self._shorten(
                *intervals[:, needs_retry]
            )
            lengths[positions] = n_matched
            positions = positions - ~needs_retry
        return lengths

    def _extend(
        self, intervals: np.ndarray, symbols: np.ndarray, ages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, returning the new intervals and whether each contains a row of lower age."""
        in_alphabet = symbols < self._n_symbols
        bwt_symbols = np.where(in_alphabet, symbols + 1, 0)
        intervals = self._transform.smaller[bwt_symbols] + self._transform.rank(
            bwt_symbols, intervals
        )
        found = in_alphabet & (intervals[0] < intervals[1])
        found[found] = self._ages.between(*intervals[:, found]) < ages[found]
        return intervals, found

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and string depth of the suffix tree parent of each suffix array interval."""
        lcp_table = self._common.table
        depth = np.maximum(lcp_table[0, low], lcp_table[0, high])
        min_lcp = np.maximum(depth, 1)
        for level in reversed(range(len(lcp_table))):
            step = 1 << level
            low = low - step * (
                lcp_table[level, np.maximum(low - step + 1, 0)] >= min_lcp
            )
            high = high + step * (lcp_table[level, high] >= min_lcp)
        return np.where(depth > 0, [low, high], [[0], [self._n_rows]]), depth


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. The last symbol of `text` must be unique."""
    n, ranks = len(text), [text]
    while True:
        width = 1 << len(ranks) - 1
        keys = ranks[-1] * (n + 1)
        keys[:-width] += ranks[-1][width:] + 1
        suffix_array = np.argsort(keys)
        sorted_ranks = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if sorted_ranks[-1] == n - 1:
            break
        ranks.append(np.empty(n, np.int64))
        ranks[-1][suffix_array] = sorted_ranks
    lcp = np.zeros(n - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.append(0, lcp)
