"""Normalise leetspeak, inserted separators and repeated characters with a noisy channel model.

Each input character can be kept, replaced with a lookalike letter, or dropped. These alternatives form a lattice,
and Viterbi decoding finds the most likely path under the channel and the character language model.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.blocks import iter_blocks
from orderloom.llm.character_model import (
    BOUNDARY_STATE,
    BOUNDARY,
    CharacterModel,
    advance_states,
)
from orderloom.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    splitmix64_hash,
)
from orderloom.llm.words import (
    Words,
    code_points,
    concat_by_offsets,
    from_code_points,
    dictionary_encode,
)

# Maps each digit or symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}
SPACERS = " .-_*~/"

# Channel costs, in nats, for each type of obfuscation.
SUBSTITUTION_COST = 1.0
DIGIT_AS_DIGIT_COST = 4.0
SYMBOL_AMONG_SYMBOLS_COST = 4.0
SPACER_BETWEEN_LETTERS_COST = 0.3
SPACER_INSIDE_WORD_COST = 4.0
DOUBLED_COST = 5.0
STRETCHED_COST = 0.3

# Each character has four arcs: keep it, substitute one of two letters, or drop it.
_KEEP_CHARACTER = 0
_DROP_CHARACTER = -1
_LEG_CHARACTERS = 96
_SEGMENTS_PER_BATCH = 2048
_LATTICE_CHARACTERS = 1 << 16

# Amounts, dates, sums and phone numbers: groups of digits with punctuation, and at most one dollar sign beside each.
_PUNCTUATION = r"[^\pL\d$@!]"
_NUMBER = rf"^(?:{_PUNCTUATION}*(?:\${_PUNCTUATION}*)?\d+)+{_PUNCTUATION}*\$?(?:{_PUNCTUATION}|!)*$"


def deobfuscate(model: CharacterModel, texts: pa.Array) -> pa.Array:
    """Return the most likely deobfuscated form of each text, lowercased. Each distinct token is decoded once."""
    tokens = _tokenize(texts)
    token_ids, vocabulary = dictionary_encode(tokens.strings())
    lowercased = pc.utf8_lower(vocabulary)
    decoded = [
        _deobfuscate_tokens(model, lowercased[block])
        for block in iter_blocks(lowercased, _LATTICE_CHARACTERS)
    ]
    decoded_texts = concat_by_offsets(
        pa.concat_arrays([lowercased[:0], *decoded]).take(token_ids), tokens.offsets
    )
    return pc.utf8_slice_codeunits(decoded_texts, 0, -1)


def _tokenize(texts: pa.Array) -> Words:
    """Split into words with trailing whitespace, merging runs of three or more single-character words."""
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    lead_bytes = data[words.starts]
    extra_bytes = (
        words.ends
        - words.starts
        - (1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
    )
    is_single_char = extra_bytes == 0
    can_extend_run = is_single_char | (extra_bytes == 1) & np.isin(
        data[words.ends - 1], list(b".,;:!?")
    )

    extends_run = np.zeros(len(is_single_char) + 1, bool)
    extends_run[1:-1] = (
        is_single_char[:-1] & can_extend_run[1:] & (data[words.ends[:-1]] == ord(" "))
    )
    extends_run[words.offsets] = False
    starts = words.starts[
        ~(extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1)))[:-1]
    ]
    tokens = replace(words, starts=starts)
    text_ends = np.repeat(words.text_offsets[1:], tokens.counts)
    return replace(tokens, ends=np.minimum(np.append(starts, len(data))[1:], text_ends))


def _deobfuscate_tokens(model: CharacterModel, tokens: pa.Array) -> pa.Array:
    codes, offsets = code_points(tokens)
    lengths = np.diff(offsets)
    is_number = np.repeat(
        pc.match_substring_regex(tokens, _NUMBER).to_numpy(zero_copy_only=False),
        lengths,
    )
    ends_path = np.zeros(len(codes), bool)
    ends_path[offsets[1:] - 1] = True

    decoded = _decode(model, codes, ends_path, is_number)
    output_offsets = lengths_to_offsets(decoded != _DROP_CHARACTER)[offsets]
    return from_code_points(
        decoded[decoded != _DROP_CHARACTER], output_offsets[:-1], output_offsets[1:]
    )


def _decode(
    model: CharacterModel,
    codes: np.ndarray,
    ends_path: np.ndarray,
    is_number: np.ndarray,
) -> np.ndarray:
    """Decode each character, leaving numbers and unambiguous paths unchanged."""
    symbols, costs = build_lattice(codes, ends_path)
    path_idx = lengths_to_offsets(ends_path)[:-1]
    has_alternatives = ~is_number & np.isfinite(costs[:, _KEEP_CHARACTER + 1 :]).any(
        axis=1
    )
    ambiguous_idx = np.flatnonzero(np.bincount(path_idx, has_alternatives)[path_idx])
    arcs = viterbi_decode(
        model, symbols[ambiguous_idx], costs[ambiguous_idx], ends_path[ambiguous_idx]
    )
    decoded = codes.copy()
    decoded[ambiguous_idx] = np.where(
        arcs == _KEEP_CHARACTER, codes[ambiguous_idx], symbols[ambiguous_idx, arcs]
    )
    return decoded


def build_lattice(
    codes: np.ndarray, ends_path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model symbol and channel cost for each character and arc. Missing arcs have infinite cost."""
    positions = concat_ranges(0, np.diff(np.flatnonzero(ends_path), prepend=-1))

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` characters ahead, or zero outside the path."""
        return np.roll(values, -offset) * (
            np.roll(positions, -offset) == positions + offset
        )

    leet_lookup = np.zeros((129, 2), np.int32)
    for char, letters in LEETSPEAK.items():
        leet_lookup[ord(char), : len(letters)] = list(map(ord, letters))
    substitutes = leet_lookup.take(codes, axis=0, mode="clip")
    is_letter = np.strings.isalpha(codes.view("U1"))
    may_be_letter = is_letter | (substitutes[:, 0] > 0)

    is_repeat = may_be_letter & (codes == shift(codes, -1))
    is_stretched = is_repeat & (shift(is_repeat, -1) | shift(is_repeat, 1))
    is_spacer = (
        np.isin(codes, list(map(ord, SPACERS)))
        & shift(may_be_letter, -1)
        & shift(may_be_letter, 1)
    )
    between_single_letters = (
        is_spacer & ~shift(may_be_letter, -2) & ~shift(may_be_letter, 2)
    )
    drop_costs = np.select(
        [is_stretched, is_repeat, between_single_letters, is_spacer],
        [
            STRETCHED_COST,
            DOUBLED_COST,
            SPACER_BETWEEN_LETTERS_COST,
            SPACER_INSIDE_WORD_COST,
        ],
        np.inf,
    )

    # Symbols between words have zero model cost, so without a penalty an all-symbol word would never be decoded.
    path_idx = lengths_to_offsets(ends_path)[:-1]
    leet_codes = codes * (substitutes[:, 0] > 0)
    next_leet_codes = np.where(
        shift(is_spacer, 1), shift(leet_codes, 2), shift(leet_codes, 1)
    )
    is_mixed_pair = (
        (leet_codes > 0) & (next_leet_codes > 0) & (leet_codes != next_leet_codes)
    )
    in_symbol_word = (
        (np.bincount(path_idx, is_mixed_pair) > 0)
        & (np.bincount(path_idx, is_letter) == 0)
    )[path_idx]
    keep_costs = np.select(
        [
            (codes >= ord("0")) & (codes <= ord("9")),
            in_symbol_word & (leet_codes > 0) & (codes != ord("!")),
        ],
        [DIGIT_AS_DIGIT_COST, SYMBOL_AMONG_SYMBOLS_COST],
    )
    symbols = np.column_stack(
        [
            np.where(is_letter, codes, BOUNDARY),
            substitutes,
            np.full_like(codes, _DROP_CHARACTER),
        ]
    )
    return symbols, np.column_stack(
        [keep_costs, np.where(substitutes > 0, SUBSTITUTION_COST, np.inf), drop_costs]
    )


def viterbi_decode(
    model: CharacterModel, symbols: np.ndarray, costs: np.ndarray, ends_path: np.ndarray
) -> np.ndarray:
    """Run Viterbi over all paths of a lattice at once and return the arc selected for each character.

    Long paths are split into segments and decoded in parallel, with boundary states fixed to the optimal full path.
    """
    ends_leg = ends_path | (
        concat_ranges(1, np.diff(np.flatnonzero(ends_path), prepend=-1))
        % _LEG_CHARACTERS
        == 0
    )
    forward = partial(_viterbi_forward, model, symbols, costs, ends_path, ends_leg)
    start_states = _find_segment_start_states(
        forward, symbols, costs, ends_path, ends_leg
    )

    arcs = np.zeros(len(symbols), np.int64)
    starts = np.flatnonzero(np.roll(ends_leg, 1))
    for batch in np.split(
        starts, run_starts(starts // (_SEGMENTS_PER_BATCH * _LEG_CHARACTERS))[1:]
    ):
        best = np.zeros(0, np.int64)
        for pos, arc, backpointers, states, _ in reversed(
            list(forward(batch, start_states[batch], np.zeros(len(batch))))
        ):
            best = np.concatenate(
                [
                    best,
                    np.flatnonzero(ends_leg[pos] & (states == start_states[pos + 1])),
                ]
            )
            arcs[pos[best]], best = arc[best], backpointers[best]
    return arcs


def _viterbi_forward(
    model: CharacterModel,
    symbols: np.ndarray,
    costs: np.ndarray,
    ends_path: np.ndarray,
    ends_leg: np.ndarray,
    at: np.ndarray,
    states: np.ndarray,
    totals: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each hypothesis's position, arc, backpointer, state and total cost at every step until its segment ends.

    Each step extends every hypothesis along every arc and keeps the lowest-cost one per segment and model state.
    """
    active_idx = np.arange(len(at))
    while len(at):
        source, arc = np.nonzero(np.isfinite(costs.take(at, axis=0)))
        at, states = at[source], states[source]
        symbol = symbols[at, arc]
        is_epsilon = (symbol == _DROP_CHARACTER) | (symbol == BOUNDARY) & (
            states == BOUNDARY_STATE
        )
        totals = (
            totals[source]
            + costs[at, arc]
            + np.where(is_epsilon, 0, model.cost(states, symbol))
        )
        states = np.where(
            ends_path[at],
            BOUNDARY_STATE,
            np.where(is_epsilon, states, advance_states(states, symbol)),
        )

        segment_ids = np.cumsum(np.diff(at, prepend=0) != 0)
        best = _argmin_per_key(
            segment_ids << 40 | (splitmix64_hash(states) >> 24).view(np.int64), totals
        )
        at = at[best]
        states = states[best]
        totals = totals[best]
        yield at, arc[best], active_idx[source[best]], states, totals
        active_idx = np.flatnonzero(~ends_leg[at])
        at = at[active_idx] + 1
        states = states[active_idx]
        totals = totals[active_idx]


def _find_segment_start_states(
    forward: Callable,
    symbols: np.ndarray,
    costs: np.ndarray,
    ends_path: np.ndarray,
    ends_leg: np.ndarray,
) -> np.ndarray:
    """Return the state of the optimal full path at the start of each segment.

    Each segment passes all its hypotheses to the next, which is recomputed whenever they change. Exit hypotheses
    rarely depend on the entry state, so most segments converge in a few sweeps. To avoid quadratic work, a segment
    waits for its predecessor, except when the sweep number is a power of two. Identical segments are computed once.
    """
    starts = np.flatnonzero(np.roll(ends_leg, 1))
    ends = np.flatnonzero(ends_leg) + 1
    is_split = ~(ends_path[starts - 1] & ends_path[ends - 1])
    segment_ends = dict(zip(starts[is_split].tolist(), ends[is_split].tolist()))
    content = {
        seg: symbols[seg:end].tobytes() + costs[seg:end].tobytes()
        for seg, end in segment_ends.items()
    }
    entry_hyps, exit_cache, pending, sweeps = (
        dict.fromkeys(segment_ends, ((BOUNDARY_STATE, 0.0),)),
        {},
        set(segment_ends),
        0,
    )

    def cache_key(seg: int) -> tuple:
        return content[seg], ends_path[segment_ends[seg] - 1], entry_hyps[seg]

    while pending:
        ready = sorted(
            pending
            if sweeps.bit_count() <= 1
            else pending - {seg + _LEG_CHARACTERS for seg in pending}
        )
        pending, sweeps = pending.difference(ready), sweeps + 1
        uncached = sorted(
            {
                cache_key(seg): seg for seg in ready if cache_key(seg) not in exit_cache
            }.values()
        )
        for offset in range(0, len(uncached), _SEGMENTS_PER_BATCH):
            batch = uncached[offset : offset + _SEGMENTS_PER_BATCH]
            exit_states = _compute_exit_states(
                forward,
                ends_leg,
                [(seg, *hyp) for seg in batch for hyp in entry_hyps[seg]],
            )
            exit_cache |= {
                cache_key(seg): exit_states[segment_ends[seg]] for seg in batch
            }
        for end, exit_hyps in [
            (segment_ends[seg], exit_cache[cache_key(seg)]) for seg in ready
        ]:
            min_cost = min(exit_hyps.values())[0]
            next_hyps = tuple(
                (state, round(total - min_cost, 9))
                for state, (total, _) in exit_hyps.items()
            )
            if not ends_path[end - 1] and next_hyps != entry_hyps[end]:
                entry_hyps[end] = next_hyps
                pending.add(end)

    start_states = np.full(len(ends_path) + 1, BOUNDARY_STATE)
    for seg, end in reversed(segment_ends.items()):
        _, start_states[seg] = exit_cache[cache_key(seg)][int(start_states[end])]
    return start_states


def _compute_exit_states(
    forward: Callable, ends_leg: np.ndarray, entry_hyps: list[tuple[int, int, float]]
) -> dict[int, dict]:
    """Map each segment end and exit state to the minimum total cost and the entry state that achieves it."""
    starts, entry_states, entry_costs = map(np.array, zip(*entry_hyps))
    exit_states = defaultdict(dict)
    for pos, _, backpointers, states, totals in forward(
        starts, entry_states, entry_costs
    ):
        entry_states, is_finished = entry_states[backpointers], ends_leg[pos]
        finished = (
            values[is_finished].tolist()
            for values in (pos + 1, states, totals, entry_states)
        )
        for end, state, total, entry_state in zip(*finished):
            exit_states[end][state] = total, entry_state
    return exit_states


def _argmin_per_key(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    groups = lengths_to_parent_indices(np.diff(starts, append=len(keys)))
    min_idx = np.flatnonzero(
        totals[order] == np.minimum.reduceat(totals[order], starts)[groups]
    )
    return order[min_idx[run_starts(groups[min_idx])]]
