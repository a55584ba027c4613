"""An FM-index over one shard's words (Ferragina and Manzini, 2000) that supports batched queries."""

import numpy as np

from orderloom.llm.ragged import lengths_to_parent_indices, concat_ranges

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The last symbol must be a unique zero.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        step = 2 * step
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view(np.uint64)
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level: the wavelet matrix layout of Claude and Navarro (2012).

    Levels split on the least significant bit first, so the leaves are ordered by symbol. Following position ``i``
    down to the leaf of ``c`` therefore gives (count of symbols less than ``c``) + (occurrences of ``c`` before ``i``).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & 1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf for its entry in ``symbols``, defaulting to the symbol at that position."""
        for bit, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else (symbols & 1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(goes_right, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index over a sequence of positive symbols, stored as a Burrows-Wheeler transform and sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every occurrence.

        Each phrase is a row of symbols that must occur in the indexed sequence. Shorter phrases are zero-padded.
        """
        low, high = self._backward_search(phrases)
        return lengths_to_parent_indices(high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _backward_search(self, phrases: np.ndarray) -> np.ndarray:
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols > 0))
            bounds[:, active] = self._preceding.descend(
                bounds[:, active], symbols[active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by applying LF-mapping until each reaches a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
