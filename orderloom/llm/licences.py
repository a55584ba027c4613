"""Licence notice detection using logistic regression over each paragraph's word n-grams.

The model is small enough to embed in the query plan as a literal, so each document is scanned within its own row by
Spark expressions, with no shuffle.
"""

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm import licence_texts
from orderloom.llm.expressions import (
    with_column_computed_once,
    nested_literal,
    create_literal_df,
    let,
)
from orderloom.llm.fitting import Incidence, minimize
from orderloom.llm.licence_texts import UNKNOWN

# A line break ends a paragraph unless it is a line wrap: it follows a word or comma and has no blank line after it.
PARAGRAPH_BREAK = r"\n(?:(?<![\p{L}\p{N},]\r?\n)|(?=[ \t\r#*/]*+\n))[\s#*/]*+"

_WORD = r"\p{L}[\p{L}\p{N}]*+"
_NOTICE_CANDIDATE_PATTERN = r"(?i)licen[cs]|copyright|©|rights|rechte|droits|derechos|public domain|permission|redistribut"
_LABELLED_SCHEMA = "text: string, family: string"
_CALIBRATION_SPLIT_DIVISOR = 4


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated ``weights`` (n-gram by class) and ``bias``. The classes are ``families`` followed by unknown.

    ``templates`` holds each family's templates as lists of indices into ``grams``.
    """

    families: list[str]
    grams: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[list[int]]]


def build_default_training_set(
    documents: DataFrame, max_paragraphs: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Build training examples and templates from ``licence_texts`` for a corpus without licence labels.

    Up to ``max_paragraphs`` paragraphs with no licensing keywords are sampled from ``documents`` by hash. Each is used
    unchanged as a negative (unknown) example, and with a notice appended as a positive example of that family.
    """
    spark = documents.sparkSession
    templates = licence_texts.templates()
    text_hash = F.xxhash64("text")
    sampled = documents.select("text").filter(
        F.pmod(text_hash, F.lit(documents.count() // max_paragraphs + 1)) == 0
    )
    paragraph = let(
        F.split("text", PARAGRAPH_BREAK),
        lambda parts: parts[F.pmod(F.hash("text"), F.size(parts))],
    )
    negatives = sampled.select(paragraph.alias("text")).filter(
        ~F.col("text").rlike(_NOTICE_CANDIDATE_PATTERN)
    )
    negatives = negatives.distinct().orderBy(text_hash).limit(max_paragraphs)

    notice = nested_literal(templates, f"array<struct<{_LABELLED_SCHEMA}>>")[
        F.pmod(F.hash("text"), F.lit(len(templates)))
    ]
    example_pair = F.array(
        F.struct("text", F.lit(UNKNOWN).alias("family")),
        F.struct(
            F.concat_ws(" ", "text", notice["text"]).alias("text"),
            notice["family"].alias("family"),
        ),
    )
    examples = create_literal_df(
        spark, licence_texts.generate_augmented_notices(), _LABELLED_SCHEMA
    ).union(negatives.select(F.inline(example_pair)))
    return examples, create_literal_df(spark, templates, _LABELLED_SCHEMA)


def train_licence_model(
    examples: DataFrame,
    templates: DataFrame,
    max_examples: int = 10_000,
    max_template_bytes: int = 200_000,
) -> LicenceModel:
    """Train a licence classifier on up to ``max_examples`` paragraphs (``text``, ``family``), sampled by hash.

    The features are the unigrams and bigrams of ``templates``, which has the same columns and is rejected if its text
    exceeds ``max_template_bytes``. A family without a template is treated as unknown. A quarter of the examples are
    held out to fit temperature scaling and a bias offset for the unknown class (Guo et al., 2017).
    """
    templates = (
        templates.select("text", "family").dropna().filter(F.col("text").rlike(_WORD))
    )
    size = templates.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if not 0 < size <= max_template_bytes:
        raise ValueError(
            f"The templates have {size} bytes, and must have between 1 and {max_template_bytes}"
        )
    template_rows = templates.select(
        "family", F.array_distinct(_extract_ngrams(F.col("text"))).alias("grams")
    ).collect()
    families = sorted({template.family for template in template_rows})
    ngrams = sorted({ngram for template in template_rows for ngram in template.grams})

    encoded = examples.filter(F.isnotnull("text")).select(
        F.xxhash64("text", "family").alias("draw"),
        "family",
        _lookup_ngram_indices(F.col("text"), ngrams).alias("known"),
    )
    sample = encoded.orderBy("draw").limit(max_examples).collect()
    train_rows = [row for row in sample if row.draw % _CALIBRATION_SPLIT_DIVISOR]
    calibration_rows = [
        row for row in sample if not row.draw % _CALIBRATION_SPLIT_DIVISOR
    ]
    weights, bias = _fit(*_to_training_arrays(train_rows, families, ngrams))
    features, labels = _to_training_arrays(calibration_rows, families, ngrams)
    logit_scale, unknown_offset = _fit_calibration(features @ weights + bias, labels)
    bias = logit_scale * bias + unknown_offset * np.eye(len(bias))[-1]

    ngram_to_id = {ngram: i for i, ngram in enumerate(ngrams)}
    templates_by_family = [
        [
            [ngram_to_id[ngram] for ngram in template.grams]
            for template in template_rows
            if template.family == family
        ]
        for family in families
    ]
    return LicenceModel(
        families, ngrams, logit_scale * weights, bias, templates_by_family
    )


def scan_licences(
    documents: DataFrame, model: LicenceModel, min_similarity: float = 0.5
) -> DataFrame:
    """Add ``notices`` (paragraphs of ``text`` that state a licence with probability above 0.5) and ``licences``.

    Each notice has a zero-based ``paragraph`` index, the most likely ``family``, its ``probability``, ``similarity``
    and ``confirmed``. Similarity is the paragraph's highest coverage of any of the family's templates, with n-grams
    weighted inversely to the number of families using them. A notice is confirmed at ``min_similarity`` or above.
    ``licences`` lists the confirmed families, sorted. Ties between families are broken by name.

    Null or empty text has no notices, and long text is not truncated. Results depend only on the text, so duplicate
    rows get the same result. Existing output columns are overwritten, and empty input returns no rows.
    """

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_notice(ngram_ids: Column, probs: Column) -> Column:
            family_id = (
                F.array_position(
                    probs, F.array_max(F.slice(probs, 1, len(model.families)))
                ).cast("int")
                - 1
            )
            notice = let(
                _template_similarity(model, family_id, ngram_ids),
                lambda similarity: F.struct(
                    index.alias("paragraph"),
                    F.lit(model.families)[family_id].alias("family"),
                    probs[family_id].alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return F.when(probs[len(model.families)] < 0.5, notice)

        features = _lookup_ngram_indices(paragraph, model.grams)
        return let(
            features,
            lambda ids: let(
                _predict_probabilities(model, ids),
                lambda probs: build_notice(ids, probs),
            ),
        )

    paragraphs = F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK)
    scanned = with_column_computed_once(
        documents,
        "notices",
        F.array_compact(F.transform(paragraphs, classify_paragraph)),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scanned.withColumn(
        "licences", F.array_sort(F.array_distinct(confirmed["family"]))
    )


def _extract_ngrams(paragraph: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.concat(words[i], F.lit(" "), word),
        )
        return F.concat(words, bigrams)

    return let(
        F.regexp_extract_all(F.lower(paragraph), F.lit(_WORD), 0), append_bigrams
    )


def _lookup_ngram_indices(paragraph: Column, ngrams: list[str]) -> Column:
    """Return the distinct indices in ``ngrams`` of a paragraph's n-grams.

    Spark map lookups are linear scans, so the vocabulary is stored as a hash table: an array of very small maps.
    """
    buckets = [{} for _ in range(4 * len(ngrams))]
    for index, ngram in enumerate(ngrams):
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
    hash_table = nested_literal(
        [bucket or None for bucket in buckets], "array<map<string, int>>"
    )
    indices = F.transform(
        _extract_ngrams(paragraph),
        lambda ngram: hash_table[F.crc32(ngram) % len(buckets)][ngram],
    )
    return F.array_distinct(F.array_compact(indices))


def _predict_probabilities(model: LicenceModel, ngram_ids: Column) -> Column:
    """Return the predicted probability of each class."""
    weights = nested_literal(model.weights.round(3).tolist(), "array<array<double>>")
    scores = F.aggregate(
        ngram_ids,
        nested_literal(model.bias.tolist(), "array<double>"),
        lambda acc, ngram_id: F.zip_with(
            acc, weights[ngram_id], lambda score, weight: score + weight
        ),
    )

    def softmax(logits: Column, max_logit: Column) -> Column:
        total = F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        return let(
            max_logit + F.log(total),
            lambda log_sum_exp: F.transform(logits, lambda x: F.exp(x - log_sum_exp)),
        )

    return let(
        scores,
        lambda logits: let(
            F.array_max(logits), lambda max_logit: softmax(logits, max_logit)
        ),
    )


def _template_similarity(
    model: LicenceModel, family_id: Column, ngram_ids: Column
) -> Column:
    family_counts = Counter(
        ngram_id
        for templates in model.templates
        for ngram_id in set().union(*templates)
    )
    weights = nested_literal(
        [1 / family_counts[ngram_id] for ngram_id in range(len(model.grams))],
        "array<double>",
    )

    def sum_weights(ids: Column) -> Column:
        return F.aggregate(
            ids, F.lit(0.0), lambda acc, ngram_id: acc + weights[ngram_id]
        )

    templates = nested_literal(model.templates, "array<array<array<int>>>")[family_id]
    return F.array_max(
        F.transform(
            templates,
            lambda ids: sum_weights(F.array_intersect(ids, ngram_ids))
            / sum_weights(ids),
        )
    )


def _to_training_arrays(
    rows: list[Row], families: list[str], ngrams: list[str]
) -> tuple[Incidence, np.ndarray]:
    """Convert ``rows`` to a sparse feature matrix and one-hot labels."""
    pairs = np.array(
        [(i, ngram_id) for i, row in enumerate(rows) for ngram_id in row.known],
        np.int64,
    ).reshape(-1, 2)
    class_ids = [
        families.index(row.family) if row.family in families else len(families)
        for row in rows
    ]
    return (
        Incidence(*pairs.T.copy(), (len(rows), len(ngrams))),
        np.eye(len(families) + 1)[class_ids],
    )


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    return -float((labels * log_probs).sum()), np.exp(log_probs) - labels


def _fit(
    features: Incidence, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    shape = (features.shape[1] + 1, labels.shape[1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params.reshape(shape)
        loss, errors = _cross_entropy(
            features @ coefficients[:-1] + coefficients[-1], labels
        )
        gradient = np.vstack(
            [features.transposed() @ errors, errors.sum(axis=0)]
        ).ravel()
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    coefficients = minimize(
        loss_and_gradient, np.zeros(np.prod(shape)), steps=60
    ).reshape(shape)
    return coefficients[:-1], coefficients[-1]


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the logit scale (inverse temperature) and the unknown-class offset on held-out rows."""
    initial_params = np.array([1.0, 0.0])
    is_unknown = np.eye(labels.shape[1])[-1]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            params[0] * logits + params[1] * is_unknown, labels
        )
        delta = params - initial_params
        return (
            loss + delta @ delta / 2,
            np.array([(errors * logits).sum(), errors[:, -1].sum()]) + delta,
        )

    return minimize(loss_and_gradient, initial_params)
