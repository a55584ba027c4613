"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by ``deobfuscation``, then scored by a logistic regression on word and word-stem counts. These
features are called *cues*. Their weights are sparse and non-negative, so the model learns a lexicon and benign words
cannot offset toxic ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.blocks import annotate, iter_blocks
from orderloom.llm.character_model import CharacterModel, train_character_model
from orderloom.llm.deobfuscation import deobfuscate
from orderloom.llm.fitting import (
    Incidence,
    sample_labelled_documents,
    logistic_loss,
    minimize,
    sigmoid,
)
from orderloom.llm.ragged import to_list_array, count_pairs
from orderloom.llm.words import NOT_ALPHANUMERIC, Words, dictionary_encode
from orderloom.scratch import materialize, scratch_scope

STEM_BYTES = range(4, 9)

_UNTRAINED_LOG_ODDS = -3.0
_MIN_RISK_RATIO = 3
_RESTORE_BATCH_BYTES = 4 << 20
_FEATURE_SCHEMA = "n_words long, cues array<int>, strengths array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model for toxicity.

    The log-odds are ``bias``, plus ``per_log_words`` times the log length, plus the weighted sum of cue strengths.
    The *strength* of a cue that occurs ``n`` times is its log-scaled term frequency, ``log2(1 + n)``.
    """

    spelling: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    per_log_words: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_entries: int = 1_000_000,
) -> ToxicityModel:
    """Train a character model on all ``documents`` and a classifier on ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The training sample covers at most ``max_documents`` labelled ids. Every word and stem overrepresented in its toxic
    texts becomes a feature. A feature matrix of up to ``max_entries`` entries is collected to the driver; for a larger
    one, Spark aggregates the same gradient. Without toxic examples, the model classifies nothing as toxic.
    """
    character_model = train_character_model(documents)
    sample_df = sample_labelled_documents(documents, labels, max_documents)
    restored_df = annotate(
        sample_df,
        "restored string",
        lambda texts: [deobfuscate(character_model, texts)],
        (),
        _RESTORE_BATCH_BYTES,
    )
    with scratch_scope():
        examples_df = materialize(
            restored_df.select("label", F.col("restored").alias("text"))
        )
        cues = _select_candidate_cues(examples_df)
        features_df = materialize(
            annotate(
                examples_df, _FEATURE_SCHEMA, partial(_extract_features, cues)
            ).drop("text")
        )
        if (features_df.agg(F.sum(F.size("cues") + 1)).first()[0] or 0) <= max_entries:
            objective = _build_objective(
                features_df.coalesce(1)
                .sortWithinPartitions(*features_df.columns)
                .toArrow(),
                len(cues),
            )
        else:
            objective = partial(_aggregate_gradient_and_loss, features_df, len(cues))
        weights, bias, per_log_words = _fit_elastic_net(objective, len(cues))
    is_selected = weights > 1e-3
    return ToxicityModel(
        character_model, cues[is_selected], weights[is_selected], bias, per_log_words
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``restored_text``, the lowercased, deobfuscated ``text`` that was scored.

    Null and empty texts are restored to an empty string and get the low baseline score of a text without cues. Long
    texts are not truncated. Scores depend only on each row's text, so duplicates get the same result. Existing output
    columns are overwritten, and empty input returns no rows.
    """
    return annotate(
        documents,
        "toxicity double, restored_text string",
        partial(_scores, model),
        (),
        _RESTORE_BATCH_BYTES,
    )


def _scores(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    restored = deobfuscate(model.spelling, texts)
    words = Words.of(restored, NOT_ALPHANUMERIC)
    cue_log_odds = _build_cue_matrix(words, model.cues)[0] @ model.weights
    return (
        sigmoid(
            model.bias + model.per_log_words * _log_length(words.counts) + cue_log_odds
        ),
        restored,
    )


def _log_length(n_words: np.ndarray) -> np.ndarray:
    """Return a log length near zero for short texts, so it can lower long texts' scores without raising empty ones'."""
    return np.log1p(n_words / 200)


def _build_cue_matrix(
    words: Words, cues: np.ndarray | None = None
) -> tuple[Incidence, np.ndarray]:
    """Return the sparse document-by-cue strength matrix and its ``cues``, which default to all cues present.

    A cue is either the hash of a word or a prefix of its bytes interpreted as an integer.
    """
    word_ids, vocabulary = dictionary_encode(words.strings())
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    prefixes = word_bytes.astype("S8").view(np.uint64)
    lengths = pc.binary_length(vocabulary).to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_cues = np.column_stack(
        [word_hashes, *(prefixes & np.uint64(256**size - 1) for size in STEM_BYTES)]
    ).view(np.int64)
    long_enough = lengths[:, None] >= [0, *STEM_BYTES]

    cues = np.unique(word_cues[long_enough]) if cues is None else cues
    columns = (
        pc.index_in(word_cues.ravel(), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(word_cues.shape)
    )
    is_cue = long_enough & (columns >= 0)
    matched_indices = np.flatnonzero(is_cue.any(axis=1)[word_ids])
    doc_indices = words.owners[matched_indices]
    word_ids = word_ids[matched_indices]
    *pairs, counts = count_pairs(
        np.repeat(doc_indices, is_cue.sum(axis=1)[word_ids]),
        columns[word_ids][is_cue[word_ids]],
    )
    return Incidence(*pairs, (len(words.counts), len(cues)), np.log2(1 + counts)), cues


def _extract_features(
    cues: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    matrix = _build_cue_matrix(words, cues)[0]
    return words.counts, *(
        to_list_array(values, matrix.rows, len(texts))
        for values in (matrix.columns, matrix.entries)
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            matrix, cues = _build_cue_matrix(
                Words.of(batch["text"][block], NOT_ALPHANUMERIC)
            )
            cue_presence = replace(matrix, entries=1.0).transposed()
            labels = batch["label"][block].to_numpy()
            yield pa.record_batch(
                {
                    "cue": cues,
                    "toxic": cue_presence @ labels,
                    "clean": cue_presence @ (1 - labels),
                }
            )


def _select_candidate_cues(examples: DataFrame) -> np.ndarray:
    label_counts = dict(examples.groupBy("label").count().collect())
    partial_counts_df = examples.mapInArrow(
        _count_cues, "cue long, toxic double, clean double"
    )
    totals_df = partial_counts_df.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    risk_ratio = (
        F.col("toxic")
        / (F.col("clean") + 1)
        * (label_counts.get(0, 0) + 1)
        / (label_counts.get(1, 0) + 1)
    )
    candidates_df = totals_df.filter(
        (F.col("toxic") > 1) & (risk_ratio >= _MIN_RISK_RATIO)
    )
    return np.sort(candidates_df.select("cue").toArrow()["cue"].to_numpy())


def _build_objective(rows: pa.Table, cues: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function from coefficients (cues, bias, length) to the gradient over ``rows``, with the loss appended."""
    doc_indices = rows["cues"].combine_chunks().value_parent_indices().to_numpy()
    columns, strengths = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("cues", "strengths")
    )
    cue_matrix = Incidence(doc_indices, columns, (len(rows), cues), strengths)
    labels = rows["label"].to_numpy()
    dense_features = np.column_stack(
        [np.ones(len(rows)), _log_length(rows["n_words"].to_numpy())]
    )

    def evaluate(coefficients: np.ndarray) -> np.ndarray:
        log_odds = (
            _UNTRAINED_LOG_ODDS
            + cue_matrix @ coefficients[:cues]
            + dense_features @ coefficients[cues:]
        )
        loss, errors = logistic_loss(log_odds, labels)
        return np.concatenate(
            [cue_matrix.transposed() @ errors, errors @ dense_features, [loss]]
        )

    return evaluate


def _aggregate_gradient_and_loss(
    described: DataFrame, cues: int, coefficients: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(coefficients) + 1)
        for batch in batches:
            sums += _build_objective(pa.Table.from_batches([batch]), cues)(coefficients)
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    # The line search needs a deterministic loss, so add the partial sums in a fixed order.
    total = F.aggregate(
        F.sort_array(F.collect_list("part")), F.lit(0.0), lambda acc, x: acc + x
    )
    partial_sums_df = described.mapInArrow(
        aggregate_partition, "place long, part double"
    )
    totals = partial_sums_df.groupBy("place").agg(total.alias("total")).toArrow()
    return np.bincount(
        totals["place"].to_numpy(), totals["total"].to_numpy(), len(coefficients) + 1
    )


def _fit_elastic_net(
    objective: Callable[[np.ndarray], np.ndarray],
    cues: int,
    l1_penalty: float = 0.3,
    l2_penalty: float = 0.05,
) -> tuple[np.ndarray, float, float]:
    """Fit an elastic net. Parameterising cue weights as squares keeps them non-negative and the L1 penalty smooth."""

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = parameters[:cues]
        dense_weights = parameters[cues:]
        weights = sqrt_weights**2
        cue_grad, dense_grad, [loss] = np.split(
            objective(np.concatenate([weights, dense_weights])), [cues, -1]
        )
        penalty = (
            l1_penalty * weights.sum()
            + l2_penalty * weights @ weights / 2
            + dense_weights @ dense_weights / 2
        )
        penalized_grad = cue_grad + l1_penalty + l2_penalty * weights
        return loss + penalty, np.concatenate(
            [2 * sqrt_weights * penalized_grad, dense_grad + dense_weights]
        )

    fitted = minimize(loss_and_gradient, np.concatenate([np.full(cues, 0.1), [0, 0]]))
    return fitted[:cues] ** 2, _UNTRAINED_LOG_ODDS + fitted[cues], fitted[cues + 1]
