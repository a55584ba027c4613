"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import annotate
from orderloom.llm.crf import ChainCrf
from orderloom.llm.fitting import sample_labelled_documents
from orderloom.llm.ragged import (
    to_list_array,
    distinct_pairs,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64_hash,
)
from orderloom.llm.words import Words, code_points, dictionary_encode

SENTENCE_ENDS = ".?!…。？！"
PUNCTUATION = SENTENCE_ENDS + ",;:'\"()-–—‘’“”«»¿¡、，"

_UNTRAINED_LOG_ODDS = 2.0
_SEGMENTS_PER_CHAIN = 4

# Cap length-dependent features so that prose without line breaks is still scored as prose.
_LONG_LINE_CHARACTERS = 300
_REPETITION_WORDS = 32


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_segments: int = 5000,
    stretch_lines: int = 16,
) -> ChainCrf:
    """Fit the line-level CRF to ``labels`` (``doc_id``, ``label``), where 1 marks a good document.

    Samples at most ``max_segments`` segments of up to ``stretch_lines`` lines, from at most that many documents.
    Lines inherit their document's label. Segments from different documents are concatenated, since the model would
    otherwise never see a transition between good and bad text. Without usable labels, it predicts every line as good.
    """
    sample = sample_labelled_documents(documents, labels, max_segments)
    segmented = annotate(
        sample,
        "stretches array<array<float>>",
        partial(_split_into_segments, stretch_lines),
    )
    segments = segmented.select("label", F.explode("stretches").alias("features"))
    training_set = (
        segments.orderBy(F.xxhash64("features", "label")).limit(max_segments).toArrow()
    )

    n_features = _lines(pa.array([], pa.string()))[0].shape[1]
    features = training_set["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy() // n_features
    chain_lengths = np.bincount(
        np.arange(len(line_counts)) // _SEGMENTS_PER_CHAIN, line_counts
    ).astype(np.int64)
    feature_matrix = features.flatten().to_numpy().reshape(-1, n_features).astype(float)
    return ChainCrf.fit(
        feature_matrix,
        np.repeat(training_set["label"].to_numpy(), line_counts),
        chain_lengths,
        _UNTRAINED_LOG_ODDS,
    )


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``line_quality`` (probability that each non-blank line is good) and ``quality`` (its length-weighted mean).

    Null, empty or blank texts have no lines and a quality of 0. Long texts are not truncated. Scores depend only on
    ``text``, so duplicate rows get identical results. Existing output columns are overwritten, and empty input
    produces empty output.
    """
    return annotate(
        documents, "quality double, line_quality array<float>", partial(_scores, model)
    )


def _scores(model: ChainCrf, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    features, doc_indices, line_lengths = _lines(texts)
    line_quality = model.expectations(features, np.bincount(doc_indices))[0]
    weighted_sums = np.bincount(doc_indices, line_quality * line_lengths, len(texts))
    quality = weighted_sums / np.maximum(
        np.bincount(doc_indices, line_lengths, len(texts)), 1
    )
    return quality.round(12), to_list_array(
        line_quality.astype(np.float32), doc_indices, len(texts)
    )


def _split_into_segments(stretch_lines: int, texts: pa.Array) -> list[pa.Array]:
    features, doc_indices, _ = _lines(texts)
    segment_starts = np.flatnonzero(
        concat_ranges(0, np.bincount(doc_indices)) % stretch_lines == 0
    )
    offsets = np.append(segment_starts, len(features)) * features.shape[1]
    segments = pa.LargeListArray.from_arrays(
        offsets, features.astype(np.float32).ravel()
    )
    return [to_list_array(segments, doc_indices[segment_starts], len(texts))]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's features (including those of adjacent lines), document index and length."""
    words = Words.of(texts)
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_offsets = np.unique(np.append(0, np.searchsorted(words.starts, line_feeds)))
    doc_indices = np.searchsorted(words.offsets, line_offsets[:-1], side="right") - 1
    features, line_lengths = _compute_line_features(words, line_offsets, doc_indices)

    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    successors = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1
    prev_features[successors], next_features[successors - 1] = (
        features[successors - 1],
        features[successors],
    )
    return (
        np.hstack([features, prev_features, next_features]),
        doc_indices,
        line_lengths,
    )


def _compute_line_features(
    words: Words, line_offsets: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_ids, vocabulary = dictionary_encode(words.strings())
    word_features = _compute_word_features(vocabulary)
    n_words = np.diff(line_offsets)
    totals = {
        name: np.add.reduceat(feature.take(word_ids), line_offsets[:-1])
        for name, feature in word_features.items()
    }
    line_lengths = totals["characters"] + n_words - 1
    line_indices = lengths_to_parent_indices(n_words)

    adjacent_repeats = np.add.reduceat(
        np.diff(word_ids, prepend=-1) == 0, line_offsets[:-1], dtype=np.int64
    )
    adjacent_repeats[1:] -= (
        word_ids[line_offsets[1:-1]] == word_ids[line_offsets[1:-1] - 1]
    )
    positions = concat_ranges(0, n_words)
    n_sentence_words = np.maximum.reduceat(
        word_features["ends_sentence"].take(word_ids) * (positions + 1),
        line_offsets[:-1],
    )
    is_window_start = positions % _REPETITION_WORDS == 0
    n_distinct = np.bincount(
        line_indices[is_window_start][
            distinct_pairs(np.cumsum(is_window_start) - 1, word_ids)[0]
        ]
    )
    line_hashes = np.add.reduceat(
        splitmix64_hash(positions << 32 | word_ids), line_offsets[:-1]
    )
    is_duplicate = np.ones(len(doc_indices))
    is_duplicate[
        np.unique(line_hashes + doc_indices.astype(np.uint64), return_index=True)[1]
    ] = 0

    features = [
        np.log(np.minimum(line_lengths, _LONG_LINE_CHARACTERS)) / 5,
        np.log(totals["characters"] / n_words) / 2,
        totals["capitals"] / np.maximum(totals["letters"], 1),
        *(
            totals[name] / totals["characters"]
            for name in ("digits", "punctuation", "symbols")
        ),
        *(
            count / n_words
            for count in (
                totals["short"],
                totals["letterless"],
                adjacent_repeats,
                n_words - n_distinct,
            )
        ),
        word_features["capitals"][word_ids[line_offsets[:-1]]] > 0,
        n_sentence_words / n_words,
        is_duplicate,
    ]
    return np.column_stack(features), line_lengths


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute Unicode-aware character counts and flags for each vocabulary word."""
    codes, offsets = code_points(vocabulary)
    char_masks = {
        "letters": np.strings.isalpha(codes.view("U1")),
        "capitals": np.strings.isupper(codes.view("U1")),
        "digits": np.strings.isdigit(codes.view("U1")),
        "punctuation": np.isin(codes, list(map(ord, PUNCTUATION))),
    }
    features = {
        name: np.add.reduceat(mask, offsets[:-1], dtype=np.int32)
        for name, mask in char_masks.items()
    }
    word_lengths = np.diff(offsets)
    features |= {
        "characters": word_lengths,
        "symbols": word_lengths
        - features["letters"]
        - features["digits"]
        - features["punctuation"],
        "short": word_lengths <= 3,
        "letterless": features["letters"] == 0,
        "ends_sentence": np.isin(codes[offsets[1:] - 1], list(map(ord, SENTENCE_ENDS))),
    }
    return {name: feature.astype(np.int32) for name, feature in features.items()}
