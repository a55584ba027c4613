"""Substring deduplication: remove passages repeated in a corpus, using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues whose differences give every residue. For any two occurrences of
a passage, some shift smaller than ``v`` therefore aligns both with cover positions (Burkhardt and Kärkkäinen, 2003).
Two equal windows of ``w`` words thus contain an equal *anchor* of ``w - v + 1`` words that starts at a cover position
in both, and only those anchors need to be compared across the corpus.

Each shared anchor is then expanded to the windows that contain it. These candidates are grouped by content rather than
compared pairwise, so the cost is linear in the number of occurrences. Nearly all candidates are duplicates, so only the
few unique ones, at match boundaries, are joined back to their documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import annotate, iter_blocks, sanitize_text
from orderloom.llm.expressions import rename_conflicting_columns
from orderloom.llm.ragged import concat_ranges, run_starts, splitmix64_hash
from orderloom.llm.words import SPANS_TYPE, Words, dictionary_encode

# Perfect difference covers from the smallest projective planes, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_ROW_KEY = ["_row_id", "_row_hash"]
_SHARED = "_shared_anchors"
_UNIQUE = "_unique_windows"
_PACKED_NGRAMS_SCHEMA = (
    "bucket long, fingerprints binary, row_keys binary, places binary, standings binary"
)
_REMOVALS_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, clean_text string"
)

# Occurrence type of an n-gram within its block, stored in the ``standings`` column.
_ONLY_COPY, _FIRST_COPY, _LATER_COPY = range(3)


@dataclass(frozen=True)
class _NgramConfig:
    """Settings for matching n-grams of ``words`` words.

    N-grams are partitioned into ``buckets`` buckets and compared on ``fingerprint_bytes`` bytes of their hash.
    ``reports_repeats`` selects whether duplicate or unique n-grams are returned.
    """

    words: int
    fingerprint_bytes: int
    buckets: int
    reports_repeats: bool


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from ``documents.text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Text is split on whitespace without normalisation. Duplicates are detected in the original input, and every
    occurrence is removed. Adds ``n_words``, ``n_removed``, ``removed_spans`` (merged word positions, end exclusive) and
    ``clean_text``, the text without those spans. Windows are compared by 128-bit fingerprint. Each task compares
    fingerprints for at most about ``bucket_bytes`` of text at a time, and the texts are shuffled once.

    Null and empty texts have no words, and nothing is removed from a text shorter than a window. Long texts are not
    truncated. Each row is a separate document, so duplicate rows match each other; the integer ``doc_id`` may be null
    or non-unique. Other columns are preserved unless an output column replaces them. Empty input returns no rows.
    """
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
    )
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = _NgramConfig(
        window, 16, total_bytes // bucket_bytes + 1, reports_repeats=False
    )
    # Anchor hash collisions only add candidate windows, so short fingerprints are enough.
    anchor_buckets = math.ceil(
        windows.buckets * len(DIFFERENCE_COVERS[period]) / period
    )
    anchors = _NgramConfig(window - period + 1, 4, anchor_buckets, reports_repeats=True)

    row_key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64("text")]
    documents, original_names = rename_conflicting_columns(
        documents, *_ROW_KEY, _SHARED, _UNIQUE
    )
    keyed_df = documents.withColumns(dict(zip(_ROW_KEY, row_key)))

    texts_df = keyed_df.select(*_ROW_KEY, sanitize_text().alias("text"))
    shared_df = _collect_ngram_positions(
        texts_df.mapInArrow(
            partial(_pack_anchors, anchors, period), _PACKED_NGRAMS_SCHEMA
        ),
        anchors,
        _SHARED,
    )
    with_anchors_df = keyed_df.join(shared_df, _ROW_KEY, "left")

    # Both consumers of ``with_anchors_df`` must select all its columns for Spark to reuse the shuffle exchange.
    other_columns = F.struct(keyed_df["*"]).dropFields("text").alias("others")
    candidates_df = with_anchors_df.filter(F.isnotnull(_SHARED)).select(
        *_ROW_KEY, sanitize_text().alias("text"), _SHARED, other_columns
    )
    unique_df = _collect_ngram_positions(
        candidates_df.mapInArrow(
            partial(_pack_windows, windows, period), _PACKED_NGRAMS_SCHEMA
        ),
        windows,
        _UNIQUE,
    )

    inputs = [sanitize_text(), F.col(_SHARED), F.col(_UNIQUE)]
    cleaned_df = annotate(
        with_anchors_df.join(unique_df, _ROW_KEY, "left"),
        _REMOVALS_SCHEMA,
        partial(_remove_repeated_windows, window, period),
        inputs,
    )
    return cleaned_df.drop(*_ROW_KEY, _SHARED, _UNIQUE).withColumnsRenamed(
        original_names
    )


def _pack_anchors(
    anchors: _NgramConfig, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for rows, words in _iter_word_blocks(batches):
        yield _pack_ngrams_by_bucket(
            anchors,
            rows,
            words,
            in_cover[concat_ranges(0, words.counts) % period]
            & _window_fits_mask(words, anchors.words),
        )


def _pack_windows(
    windows: _NgramConfig, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, words in _iter_word_blocks(batches):
        yield _pack_ngrams_by_bucket(
            windows,
            rows,
            words,
            _expand_anchors_to_windows(words, rows[_SHARED], windows.words, period),
        )


def _remove_repeated_windows(
    window: int,
    period: int,
    texts: pa.Array,
    shared_anchors: pa.Array,
    unique_windows: pa.Array,
) -> tuple:
    words = Words.of(texts)
    is_duplicate = _expand_anchors_to_windows(words, shared_anchors, window, period)
    is_duplicate[_to_block_word_indices(words, unique_windows)] = False
    return words.counts, *words.cut(np.flatnonzero(is_duplicate), window)


def _window_fits_mask(words: Words, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``length`` words fits within its document."""
    return np.arange(len(words.starts)) + length <= np.repeat(
        words.offsets[1:], words.counts
    )


def _expand_anchors_to_windows(
    words: Words, anchors: pa.Array, window: int, period: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that contain one of the ``anchors``."""
    word_indices = _to_block_word_indices(words, anchors)
    contains_anchor = np.zeros(len(words.starts), bool)
    positions = anchors.flatten().to_numpy()
    for shift in range(period):
        contains_anchor[word_indices - np.minimum(positions, shift)] = True
    return contains_anchor & _window_fits_mask(words, window)


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            yield batch[block], Words.of(batch["text"][block])


def _to_block_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-document word positions to word indices within the block."""
    return (
        np.repeat(words.offsets[:-1], positions.value_lengths().fill_null(0))
        + positions.flatten().to_numpy()
    )


def _hash_ngrams(words: Words, ngram_starts: np.ndarray, length: int) -> np.ndarray:
    """Compute two independent multilinear 64-bit hashes of the ``length``-word n-gram at each of ``ngram_starts``."""
    word_ids, vocabulary = dictionary_encode(words.strings())
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2).take(word_ids, axis=0)
    sums = np.zeros((len(ngram_starts), 2), np.uint64)
    for offset, factor in enumerate(splitmix64_hash(np.arange(length)) | 1):
        sums += hashes[offset:].take(ngram_starts, axis=0) * factor
    return splitmix64_hash(sums)


def _factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a byte matrix, assigning ids in order of first occurrence."""
    count, width = fingerprints.shape
    return dictionary_encode(
        pa.Array.from_buffers(
            pa.binary(width), count, [None, pa.py_buffer(fingerprints.ravel())]
        )
    )[0]


def _pack_ngrams_by_bucket(
    config: _NgramConfig, rows: pa.RecordBatch, words: Words, start_mask: np.ndarray
) -> pa.RecordBatch:
    """Pack the n-grams selected by ``start_mask`` into one row per bucket.

    To avoid skew from frequent passages, only an n-gram's first occurrence in a block is bucketed by its hash. Later
    occurrences are known duplicates. If duplicates are reported, these are bucketed by document instead.
    """
    ngram_starts = np.flatnonzero(start_mask)
    doc_indices = words.owners[ngram_starts]
    hashes = _hash_ngrams(words, ngram_starts, config.words)
    row_keys = np.column_stack([rows[name].to_numpy() for name in _ROW_KEY])[
        doc_indices
    ]

    ngram_ids = _factorize_fingerprints(hashes.view(np.uint8))
    is_first_copy = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    occurrence_types = np.select(
        [np.bincount(ngram_ids)[ngram_ids] == 1, is_first_copy],
        [_ONLY_COPY, _FIRST_COPY],
        _LATER_COPY,
    )
    bucket = (
        np.where(
            is_first_copy,
            hashes[:, 1],
            splitmix64_hash(row_keys.sum(axis=1) + doc_indices),
        )
        % config.buckets
    )
    output_indices = np.flatnonzero(is_first_copy | config.reports_repeats)
    order = output_indices[
        np.argsort(
            bucket[output_indices].astype(np.min_scalar_type(config.buckets)),
            kind="stable",
        )
    ]
    bucket_starts = run_starts(bucket[order])

    def pack_column(values: np.ndarray) -> pa.Array:
        values = values.take(order, axis=0)
        offsets = (np.append(bucket_starts, len(order)) * values.strides[0]).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(bucket_starts),
            [None, *map(pa.py_buffer, (offsets, values.tobytes()))],
        )

    return pa.record_batch(
        {
            "bucket": bucket[order[bucket_starts]].astype(np.int64),
            "fingerprints": pack_column(
                hashes.view(np.uint8)[:, : config.fingerprint_bytes]
            ),
            "row_keys": pack_column(row_keys),
            "places": pack_column(
                (ngram_starts - words.offsets[doc_indices]).astype(np.int32)
            ),
            "standings": pack_column(occurrence_types.astype(np.int8)),
        }
    )


def _collect_ngram_positions(
    packed_ngrams: DataFrame, config: _NgramConfig, output_column: str
) -> DataFrame:
    """Collect the positions of duplicate or unique n-grams into ``output_column`` for each document that has any."""

    def find_bucket_positions(bucket: pa.Table) -> pa.Table:
        def unpack_column(column: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(bucket[column].to_numpy()), dtype)

        ngram_ids = _factorize_fingerprints(
            unpack_column("fingerprints", np.uint8).reshape(
                -1, config.fingerprint_bytes
            )
        )
        occurrence_types = unpack_column("standings", np.int8)
        # Later copies are bucketed by document. Excluding them keeps even hash collisions independent of block boundaries.
        has_match = (
            np.bincount(ngram_ids, occurrence_types != _LATER_COPY)[ngram_ids] > 1
        )
        output_mask = (
            (occurrence_types != _ONLY_COPY) | has_match
        ) == config.reports_repeats
        row_keys = unpack_column("row_keys", np.int64).reshape(-1, 2)[output_mask]
        return pa.table(
            [*row_keys.T, unpack_column("places", np.int32)[output_mask]],
            [*_ROW_KEY, "place"],
        )

    positions_df = packed_ngrams.groupBy("bucket").applyInArrow(
        find_bucket_positions, "_row_id long, _row_hash long, place int"
    )
    return positions_df.groupBy(*_ROW_KEY).agg(
        F.collect_set("place").alias(output_column)
    )
