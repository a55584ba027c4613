"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify them.

The corpus is processed entirely with row-level Spark expressions, so no shuffle is needed.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.expressions import with_column_computed_once, let, prefix_scan
from orderloom.llm.fitting import logistic_loss, minimize, sigmoid
from orderloom.llm.pii_candidates import KINDS, generate_candidates, features

_CALIBRATION_SPLIT_DIVISOR = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients and a probability threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    def probability(self, candidate: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -(
                    self.slope * let(features(candidate), self.trees.log_odds)
                    + self.intercept
                )
            )
        )


def train_pii_model(
    examples: DataFrame, max_candidates: int = 20_000, false_negative_cost: float = 2.0
) -> PiiModel:
    """Train on ``examples`` with ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_candidates`` candidates are sampled by hash. The trees are fitted on those from three quarters of the
    texts. The rest are held out to calibrate probabilities (Platt, 1999) and select each kind's lowest-cost threshold,
    counting a false negative as ``false_negative_cost`` false positives. Without examples, only base spans are detected.
    """
    candidates = examples.select(
        "text",
        "spans",
        F.explode(generate_candidates(_text_or_empty())).alias("candidate"),
    )
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == _kind_name(candidate["kind"]))
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    labelled = candidates.filter(~candidate["base"]).select(
        F.xxhash64("text", candidate).alias("draw"),
        (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SPLIT_DIVISOR)) == 0).alias(
            "held_out"
        ),
        F.coalesce(is_positive, F.lit(False)).alias("label"),
        candidate["kind"].alias("kind"),
        features(candidate).alias("features"),
    )
    sample = labelled.orderBy("draw").limit(max_candidates).collect()
    held_out, labels = (
        np.array([row[name] for row in sample], bool) for name in ("held_out", "label")
    )
    kinds, feature_matrix = (
        np.array([row[name] for row in sample]) for name in ("kind", "features")
    )

    trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
    raw_scores, kinds, labels = (
        trees.predict(feature_matrix[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = _fit_calibration(raw_scores, labels)
    probabilities = sigmoid(slope * raw_scores + intercept)
    thresholds = [
        _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in range(len(KINDS))
    ]
    return PiiModel(trees, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, the PII detected in ``text``, and ``redacted_text``, with spans replaced by ``[KIND]``.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``base`` and ``probability``. Base spans
    (well-formed emails, IPv4 addresses, cards and international phone numbers) are always kept. Other spans are kept
    if they exceed the model's threshold and are not contained in another span. Spans are sorted by start, then in
    ``KINDS`` order. Overlapping spans are redacted together, using the kind of the first.

    Null or empty texts have no spans and are unchanged. Long texts are not truncated. Results depend only on the
    text, so duplicate rows get identical results. Existing output columns are overwritten, and empty input produces
    empty output.
    """
    with_spans = with_column_computed_once(
        documents,
        "pii_spans",
        _drop_covered_spans(
            _select_candidates(generate_candidates(_text_or_empty()), model)
        ),
    )
    return with_spans.withColumn(
        "redacted_text", _redact_text(F.col("text"), F.col("pii_spans"))
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _kind_name(kind: Column) -> Column:
    return F.lit(list(KINDS))[kind]


def _fit_calibration(raw_scores: np.ndarray, labels: np.ndarray) -> list[float]:
    inputs = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(inputs @ coefficients, targets)
        return loss, errors @ inputs

    return minimize(loss_and_gradient, np.array([1.0, 0.0])).tolist()


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Grid-search the threshold with the lowest misclassification cost, breaking ties towards 0.5."""
    grid = np.array(
        sorted(np.arange(5, 100, 5) / 100, key=lambda threshold: abs(threshold - 0.5))
    )
    predicted = probabilities > grid[:, None]
    return float(
        grid[
            np.argmin(
                (predicted & ~labels).sum(axis=1)
                + false_negative_cost * (~predicted & labels).sum(axis=1)
            )
        ]
    )


def _select_candidates(candidates: Column, model: PiiModel) -> Column:
    """Return candidates above their kind's threshold, sorted so that each span follows any that contain it."""

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~candidate["base"]).alias("added"),
            F.when(candidate["base"], 0.0)
            .otherwise(1 - model.probability(candidate))
            .alias("doubt"),
            candidate["kind"].alias("kind"),
        )

    def exceeds_threshold(span: Column) -> Column:
        return 1 - span["doubt"] > F.lit(model.thresholds)[span["kind"]]

    return F.sort_array(
        F.filter(F.transform(candidates, score_candidate), exceeds_threshold)
    )


def _drop_covered_spans(selected: Column) -> Column:
    def drop_covered(spans: Column, running_min: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span["added"]
            | (i == 0)
            | (span["minus_end"] < F.get(running_min, i - 1)),
        )

    filtered_spans = let(
        selected,
        lambda spans: let(
            prefix_scan(spans["minus_end"], F.least),
            lambda running_min: drop_covered(spans, running_min),
        ),
    )
    sorted_spans = F.sort_array(
        F.transform(
            filtered_spans,
            lambda span: F.struct(span["start"], span["kind"], span.alias("span")),
        )
    )
    return F.transform(
        sorted_spans["span"],
        lambda span: F.struct(
            _kind_name(span["kind"]).alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["added"]).alias("base"),
            (1 - span["doubt"]).alias("probability"),
        ),
    )


def _redact_text(text: Column, spans: Column) -> Column:
    """Replace spans with ``[KIND]``. Slices in UTF-32, because locating a code point in UTF-8 takes a linear scan."""
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def replace_spans(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_span(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_span),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = let(
        utf32_text,
        lambda encoded: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: replace_spans(encoded, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
