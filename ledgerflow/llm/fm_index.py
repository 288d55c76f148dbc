"""A compressed FM-index over integer sequences, with batched pattern search.

The index stores neither the sequences nor their suffix array, only their Burrows-Wheeler transform in a wavelet
tree shaped by symbol frequency (Ferragina and Manzini, FOCS 2000). The tree is stored level by
level, as in Claude, Navarro and Ordonez, "The wavelet matrix" (2015).
"""

import numpy as np

from ledgerflow.llm.arrays import lengths_to_offsets


class BitVector:
    """A packed bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._before[-1])
        self.nbytes = self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_bits_mask
        )


class WaveletTree:
    """Stores a sequence in space close to its entropy. Every symbol from 0 to the maximum must occur."""

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.maximum(1, np.ceil(np.log2(len(sequence) / counts))).astype(
            np.int8
        )
        self._paths = np.zeros(len(counts), np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            # Use the last nodes of each level as its leaves, so the next level can simply be truncated.
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._paths[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self._levels = []
        paths = self._paths[sequence]
        for level in range(self._depths.max()):
            is_right = (paths >> level & 1).astype(bool)
            self._levels.append(BitVector(is_right))
            next_level_size = counts[self._depths > level + 1].sum()
            paths = np.concatenate(
                [paths.compress(~is_right), paths.compress(is_right)]
            )[:next_level_size]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def bit_vector_bytes(self) -> int:
        return sum(level.nbytes for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._depths[symbols], kind="stable")
        paths = self._paths[symbols[order]]
        positions = positions.take(order, axis=1)
        active_starts = np.searchsorted(
            self._depths[symbols[order]], np.arange(len(self._levels)), "right"
        )
        for level, (bits, first_active) in enumerate(
            zip(self._levels, active_starts, strict=True)
        ):
            active_positions = positions[:, first_active:]
            ones = bits.rank(active_positions)
            active_positions -= ones
            active_positions += (paths[first_active:] >> level & 1) * (
                bits.zeros + ones - active_positions
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[:, order] = positions
        return leaf_positions


class FmIndex:
    """An FM-index of the sequences ``symbols[offsets[i]:offsets[i + 1]]``. Symbol ids must be contiguous from 0.

    A sequence flagged in ``is_duplicated`` is stored once but counted twice.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray
    ):
        separator = symbols.max() + 1
        text = np.insert(symbols, offsets[1:], separator)
        suffix_array = _build_suffix_array(text, separator)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._doubled = BitVector(
            np.repeat(is_duplicated, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self, text: np.ndarray, min_starts: np.ndarray, ends: np.ndarray, times: int
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``text[min_start:end]`` with at least ``times`` occurrences.

        Each backward search narrows its suffix array interval one symbol at a time until too few occurrences remain.
        """
        starts = ends.copy()
        active = np.flatnonzero(ends > min_starts)
        intervals = np.repeat([[0], [self._first_rows[-1]]], len(active), axis=1)
        while len(active):
            symbols = text[starts[active] - 1]
            intervals = self._first_rows[symbols] + self._preceding.rank(
                symbols, intervals
            )
            low, high = intervals + self._doubled.rank(intervals)
            is_match = high - low >= times
            starts[active] -= is_match
            can_extend = is_match & (starts[active] > min_starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return ends - starts

    def long_matches(
        self, text: np.ndarray, offsets: np.ndarray, least: int, times: int
    ) -> np.ndarray:
        """Return the starts and ends of maximal matches of ``least`` or more symbols in each sequence of ``text``.

        Match starts are non-decreasing in the end position. A range of end positions can therefore be skipped if
        the matches at both endpoints have the same start, or if no match inside it can be long enough. All other
        ranges are bisected.
        """
        max_end_by_start = np.zeros(len(text) + 1, np.int64)

        def record_matches(min_starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            starts = ends - self.matching_statistics(text, min_starts, ends, times)
            np.maximum.at(max_end_by_start, starts, ends)
            return starts

        seq_starts, seq_ends = offsets[:-1], offsets[1:]
        left = np.stack([seq_starts, seq_starts + least - 1])
        right = np.stack([record_matches(seq_starts, seq_ends), seq_ends])
        while (
            unresolved := (right[1] - left[1] > 1)
            & (left[0] < right[0])
            & (right[1] - left[0] > least)
        ).any():
            left = left[:, unresolved]
            right = right[:, unresolved]
            ends = (left[1] + right[1]) // 2
            middle = np.stack([record_matches(left[0], ends), ends])
            left = np.hstack([left, middle])
            right = np.hstack([middle, right])
        starts = np.flatnonzero(
            max_end_by_start - np.arange(len(max_end_by_start)) >= least
        )
        return np.stack([starts, max_end_by_start[starts]])


def _build_suffix_array(text: np.ndarray, separator: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators are ranked by position, so no comparison crosses one."""
    ranks = text.astype(np.int64)
    separator_positions = np.flatnonzero(text == separator)
    ranks[separator_positions] += np.arange(len(separator_positions))
    prefix_length = 1
    while True:
        sort_keys = ranks * len(text)
        sort_keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(sort_keys)
        ranks[order] = lengths_to_offsets(np.diff(sort_keys[order]) != 0)
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 2
