"""A character n-gram language model of word spelling, trained on every document in a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import iter_blocks, sanitize_text
from orderloom.llm.ragged import lengths_to_offsets, lengths_to_parent_indices
from orderloom.llm.words import Words, code_points, dictionary_encode

CONTEXT_LENGTH = 3
BOUNDARY = ord(" ")

# A state packs the last CONTEXT_LENGTH code points into one integer, with the most recent in the lowest bits.
_CODE_BITS = 21
BOUNDARY_STATE = sum(BOUNDARY << _CODE_BITS * i for i in range(CONTEXT_LENGTH))

_SMOOTHING = 4.0
_UNSEEN_CHARACTER_PROB = 1e-4
_SURROUNDING_PUNCTUATION = ".,;:?\"'()"


def advance_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the states after consuming ``symbols``, each a lowercase letter or a word boundary."""
    return np.where(
        symbols == BOUNDARY,
        BOUNDARY_STATE,
        _truncate_context(states, CONTEXT_LENGTH - 1) << _CODE_BITS | symbols,
    )


@dataclass(frozen=True)
class CharacterModel:
    """Context and n-gram counts, indexed by 64-bit hash ``keys`` in ascending order.

    The last key is a maximum-value sentinel, which guarantees that every lookup terminates.
    """

    keys: np.ndarray
    counts: np.ndarray

    def cost(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log-probability, smoothing each n-gram order towards the next lower one."""
        probs = _UNSEEN_CHARACTER_PROB
        for context_keys, ngram_keys in _keys(states, symbols):
            probs = (self.seen(ngram_keys) + _SMOOTHING * probs) / (
                self.seen(context_keys) + _SMOOTHING
            )
        return -np.log(probs)

    def seen(self, keys: np.ndarray) -> np.ndarray:
        positions = self._slot_starts.take(self._slots(keys))
        pending = np.flatnonzero(self.keys.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys.take(positions[pending]) < keys[pending]]
        return self.counts.take(positions) * (self.keys.take(positions) == keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to hash slots, using enough leading bits to keep collisions between the model's keys rare."""
        return (keys >> 63 - len(self.keys).bit_length()).view(np.int64)

    @cached_property
    def _slot_starts(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self._slots(self.keys)))


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train on the plain words in ``documents.text``: letters only, with no letter three times in a row.

    Only aggregated counts are collected, so model size scales with distinct n-grams rather than corpus size.
    """
    text_df = documents.select(sanitize_text().alias("text"))
    partial_counts_df = text_df.mapInArrow(
        _count_ngrams, "state long, symbol int, seen double"
    )
    totals = (
        partial_counts_df.groupBy("state", "symbol")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    states, symbols, ngram_counts = (column.to_numpy() for column in totals.columns)

    keys = [~np.zeros(1, np.uint64)]
    counts = [np.zeros(1)]
    for key_group in chain.from_iterable(_keys(states, symbols)):
        unique_keys, inverse = np.unique(key_group, return_inverse=True)
        keys.append(unique_keys)
        counts.append(np.bincount(inverse, ngram_counts))
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys)
    return CharacterModel(keys[order], counts[order])


def _truncate_context(states: np.ndarray, context_length: int) -> np.ndarray:
    return states & (1 << _CODE_BITS * context_length) - 1


def _keys(
    states: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and n-gram hash keys for each context length, shortest first."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    for context_length in range(CONTEXT_LENGTH + 1):
        context_keys = (
            _truncate_context(states, context_length).view(np.uint64) * multiplier
        )
        context_keys = (context_keys ^ context_keys >> 32) * multiplier
        yield context_keys, (context_keys ^ symbols.astype(np.uint64)) * multiplier


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            ngrams = pa.table(
                list(_extract_plain_word_ngrams(batch["text"][block])),
                names=["state", "symbol", "seen"],
            )
            totals = ngrams.group_by(["state", "symbol"], use_threads=False).aggregate(
                [("seen", "sum")]
            )
            yield from (
                totals.rename_columns({"seen_sum": "seen"}).to_batches()
                if len(totals)
                else ()
            )


def _extract_plain_word_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the preceding state, symbol and word frequency for each symbol of each distinct plain word."""
    raw_ids, raw_vocabulary = dictionary_encode(Words.of(texts).strings())
    word_ids, vocabulary = dictionary_encode(
        pc.utf8_trim(pc.utf8_lower(raw_vocabulary), _SURROUNDING_PUNCTUATION)
    )
    word_counts = np.bincount(word_ids, np.bincount(raw_ids))
    codes, offsets = code_points(vocabulary, chr(BOUNDARY) * CONTEXT_LENGTH)
    word_idx = lengths_to_parent_indices(np.diff(offsets))
    lagged = [np.roll(codes, i + 1) for i in range(CONTEXT_LENGTH)]

    is_tripled = (codes == lagged[0]) & (codes == lagged[1])
    word_counts[
        word_idx[
            (codes != BOUNDARY) & (is_tripled | ~np.strings.isalpha(codes.view("U1")))
        ]
    ] = 0
    valid_idx = np.flatnonzero(
        (word_counts[word_idx] > 0) & ((codes != BOUNDARY) | (lagged[0] != BOUNDARY))
    )
    states = sum(
        code[valid_idx].astype(np.int64) << _CODE_BITS * i
        for i, code in enumerate(lagged)
    )
    return states, codes[valid_idx], word_counts[word_idx[valid_idx]]
