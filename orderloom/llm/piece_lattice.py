"""Viterbi segmentation of words into subword pieces, vectorised over words of the same length.

A unigram model scores a path by summing its piece scores. BPE scores are merge priorities, so maximising their sum
does not reproduce BPE. However, a piece sequence is the BPE encoding if and only if BPE leaves every adjacent pair
unchanged (Berglund and van der Merwe, 2023). BPE transitions therefore score zero for compatible pairs and are
forbidden otherwise, and the same Viterbi search finds the only valid path.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from orderloom.llm.piece_model import PieceType, PieceModel
from orderloom.llm.ragged import lengths_to_offsets

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10.0
_MAX_BATCHED_LENGTH = 48


class _SortedKeyIndex:
    """A vectorised lookup table with 64-bit keys.

    Keys are hashed with an odd multiplier to distribute them evenly, then sorted. A directory indexed by their high
    bits starts each probe within a step or two of its key, where a binary search would take sixteen.
    """

    def __init__(self, entries: dict[int, int | float], default: int | float):
        hashed = sorted(
            (key * _HASH_BASE % 2**64, value) for key, value in entries.items()
        )
        self._keys = np.array([*(key for key, _ in hashed), 2**64 - 1], np.uint64)
        self._values = np.array([*(value for _, value in hashed), default])
        self._shift = 62 - len(entries).bit_length()
        prefixes = np.arange(1 << 64 - self._shift, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, prefixes).astype(np.int32)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and each key's value, using the default for missing keys."""
        keys = keys * np.uint64(_HASH_BASE)
        slots = self._directory.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        found = self._keys.take(slots) == keys
        return found, self._values.take((slots + 1) * found - 1)


class _MergeOrder:
    """The BPE merge history of each piece, which determines which pieces can be adjacent."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids(PieceType.NORMAL)
        self._ranks = {
            piece: -model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        if not set("".join(self._ids)) <= self._ids.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself")
        unknown_id = model.kinds.index(PieceType.UNKNOWN)
        histories = [
            (
                self._history(piece)
                if kind == PieceType.NORMAL
                else [(unknown_id, unknown_id, np.inf)]
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self.reachable = {
            piece: piece_id
            for piece, piece_id in self._ids.items()
            if histories[piece_id][-1][0] == piece_id
        }
        self._first_step = lengths_to_offsets([len(history) for history in histories])
        heads, tails, self._next_rank = np.array(
            [step for history in histories for step in history]
        ).T.copy()
        self._heads = heads.astype(np.uint32)
        self._tails = tails.astype(np.uint32)
        splits = (
            (piece[:i], piece[i:]) for piece in self._ids for i in range(1, len(piece))
        )
        pair_ranks = {
            self._ids[left] << 32 | self._ids[right]: self._ranks[left + right]
            for left, right in splits
            if left in self._ids and right in self._ids
        }
        self._joins = _SortedKeyIndex(pair_ranks, np.inf)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in BPE order and return True where no merge crosses the piece boundary."""
        pairs, inverse = np.unique(
            left.astype(np.int64) << 32 | right, return_inverse=True
        )
        compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = self._first_step[pairs >> 32]
        right = self._first_step[pairs & 0xFFFFFFFF]
        while len(pending):
            boundary_rank = self._joins.probe(
                self._tails[left].astype(np.uint64) << 32 | self._heads[right]
            )[1]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            compatible[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & np.isfinite(np.minimum(left_rank, right_rank))
            )
            left_first = left_rank <= right_rank
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return compatible[inverse]

    def pieces_ending(self, word: str) -> list[int]:
        """Apply all merges to a word and return the id of the piece ending at each character, or ``NO_PIECE``."""
        pieces = [self._ids.get(character, NO_PIECE) for character in word]
        for start, middle, end in self._merges(word):
            pieces[middle - 1], pieces[end - 1] = NO_PIECE, self._ids[word[start:end]]
        return pieces

    def _history(self, piece: str) -> list[tuple[int, int, float]]:
        """Return (first symbol id, last symbol id, next merge rank) before each merge and after the last one."""
        head, tail, history = piece[0], piece[-1], []
        for start, _, end in self._merges(piece):
            history.append(
                (self._ids[head], self._ids[tail], self._ranks[piece[start:end]])
            )
            head = piece[:end] if start == 0 else head
            tail = piece[start:] if end == len(piece) else tail
        return [*history, (self._ids[head], self._ids[tail], np.inf)]

    def _merges(self, word: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start, boundary and end of each merge, lowest rank first, breaking ties from the left."""
        end_of = list(range(1, len(word) + 1))
        start_of = list(range(-1, len(word)))
        heap = []

        def push_candidate(start: int, middle: int) -> None:
            if (
                start >= 0
                and middle < len(word)
                and (piece := word[start : end_of[middle]]) in self._ranks
            ):
                heapq.heappush(
                    heap, (self._ranks[piece], start, middle, end_of[middle])
                )

        for start in range(len(word)):
            push_candidate(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, -1, start
                yield start, middle, end
                push_candidate(start_of[start], start)
                push_candidate(start, end)


class PieceLattice:
    """Segments words into pieces using lookup tables precomputed from a model."""

    def __init__(self, model: PieceModel):
        self.unknown = model.kinds.index(PieceType.UNKNOWN)
        self._merge_order = _MergeOrder(model) if model.is_bpe else None
        ids = (
            self._merge_order.reachable if model.is_bpe else model.ids(PieceType.NORMAL)
        )
        self._characters = [ord(piece) for piece in ids if len(piece) == 1]
        self._longest = max(map(len, ids), default=1)
        self._scores = np.array(model.scores)
        self._scores[self.unknown] = (
            self._scores[list(ids.values())].min(initial=0) - _UNKNOWN_PENALTY
        )

        # Index every suffix of each piece too, so that a lookup miss ends the search for longer pieces.
        entries = {}
        for piece in ids:
            key = 0
            for start in reversed(range(len(piece))):
                key = (key * _HASH_BASE + ord(piece[start]) + 1) % 2**64
                entries[key] = ids.get(piece[start:], NO_PIECE)
        self._pieces = _SortedKeyIndex(entries, NO_PIECE)

    def pieces_ending(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character, or ``NO_PIECE``. ``offsets`` delimits the words."""
        pieces = np.full(len(codes), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            batch = offsets[:-1][lengths == length] + np.arange(length)[:, None]
            if self._merge_order and length > _MAX_BATCHED_LENGTH:
                pieces[batch] = self._merged_singly(codes[batch])
            else:
                pieces[batch] = self._viterbi(codes[batch].astype(np.uint64) + 1)
        return pieces

    def _merged_singly(self, words: np.ndarray) -> np.ndarray:
        """Apply BPE merges word by word. Matches Viterbi, but is faster for very long words, which batch poorly."""
        merged = np.array(
            [
                self._merge_order.pieces_ending("".join(map(chr, word)))
                for word in words.T.tolist()
            ]
        )
        return np.where(np.isin(words, self._characters), merged.T, self.unknown)

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Find the best segmentation of ``words``, which has one column per word and one row per position."""
        length, n_words = words.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        for end in range(1, length + 1):
            candidates = self._candidates(words[max(end - self._longest, 0) : end])
            row, col = np.nonzero(candidates != NO_PIECE)
            start = end - 1 - row
            scores = np.full(candidates.shape, -np.inf)
            scores[row, col] = best_scores[start, col] + self._gains(
                last_piece[start, col], candidates[row, col]
            )
            # Break ties in favour of the longest piece.
            best_row = len(scores) - 1 - scores[::-1].argmax(axis=0)
            best_scores[end], last_piece[end] = (
                scores[best_row, columns],
                candidates[best_row, columns],
            )
            backpointers[end] = end - 1 - best_row

        pieces = np.full(words.shape, NO_PIECE, np.int32)
        ends = np.full(n_words, length)
        while len(columns):
            pieces[ends - 1, columns] = last_piece[ends, columns]
            ends = backpointers[ends, columns]
            columns, ends = columns[ends > 0], ends[ends > 0]
        return pieces

    def _candidates(self, window: np.ndarray) -> np.ndarray:
        """Return candidate piece ids per word, where row ``n`` matches the last ``n + 1`` characters of ``window``."""
        n_words = window.shape[1]
        active = np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        rows = []
        for characters in window[::-1]:
            hashes = hashes * np.uint64(_HASH_BASE) + characters[active]
            rows.append(np.full(n_words, NO_PIECE, np.int32))
            found, rows[-1][active] = self._pieces.probe(hashes)
            active, hashes = active[found], hashes[found]
            if not len(active):
                break
        rows[0][rows[0] == NO_PIECE] = self.unknown
        return np.array(rows)

    def _gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merge_order:
            return np.where(self._merge_order.stay_apart(previous, pieces), 0, -np.inf)
        return self._scores[pieces]
