"""Test the line-level CRF against brute-force enumeration, and the quality classifier on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from orderloom.llm.crf import ChainCrf
from orderloom.llm.quality import score_quality, train_quality_model
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, sentences, table
from tests.support import collect_by_key, collect_rows

LABEL_SCHEMA = "doc_id long, label int"


def junk(lines: int, seed: int) -> str:
    """Generate deliberately corrupted sentences to use as low-quality text."""
    return sentences(lines, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (sentences if doc_id % 3 else junk)(1 + doc_id % 7, doc_id))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (1, 0),
        (None, 1),
        (2, None),
        (-1, 1),
        (-2, 0),
    ]
    train_df = create_documents_df(
        spark, rows + EDGE_CASE_DOCUMENTS, "label", "features"
    )
    return train_quality_model(train_df, table(spark, LABEL_SCHEMA, labels))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 0, 7, 2, 5])
    crf = ChainCrf(rng.normal(size=3), 0.3, rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for log_odds in np.split(
        features @ crf.weights + crf.bias, np.cumsum(lengths)[:-1]
    ):
        label_sequences = np.array(list(product((0, 1), repeat=len(log_odds))))
        weights = np.exp(
            [
                labels @ log_odds
                + sum(crf.transitions[transition] for transition in pairwise(labels))
                for labels in label_sequences
            ]
        )
        marginals.extend(weights @ label_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        for labels, weight in zip(label_sequences, weights / weights.sum()):
            for transition in pairwise(labels):
                transition_counts[transition] += weight
    for actual, expected in zip(
        crf.expectations(features, lengths),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{sentences(4, 500)}\n\n{junk(4, 501)}\n{sentences(3, 502)}"
    [row] = collect_rows(score_quality(create_documents_df(spark, [(1, text)]), model))
    assert [probability > 0.5 for probability in row["line_quality"]] == [True] * 4 + [
        False
    ] * 4 + [True] * 3
    lengths = [len(line) for line in text.split("\n") if line]
    assert row["quality"] == pytest.approx(
        np.average(row["line_quality"], weights=lengths)
    )


def test_prose_without_line_breaks_scores_high(spark, model):
    single_line_text = sentences(300, 503).replace("\n", " ") + " Read more"
    assert (
        score_quality(create_documents_df(spark, [(1, single_line_text)]), model)
        .first()
        .quality
        > 0.7
    )


def test_handles_edge_case_documents(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, sentences(30_000, 1))]
    actual = collect_rows(
        score_quality(create_documents_df(spark, rows, "QUALITY", "a.b"), model)
    )
    assert len(actual) == len(rows) and list(actual[0]) == [
        "doc_id",
        "text",
        "a.b",
        "quality",
        "line_quality",
    ]
    assert len({(row["text"], row["quality"]) for row in actual}) == len(
        {text for _, text in rows}
    )
    for row in actual:
        assert 0 <= row["quality"] <= bool((row["text"] or "").strip())
        assert row["doc_id"] != 1 or (
            row["quality"] > 0.7 and len(row["line_quality"]) == 30_000
        )


def test_untrained_model_defaults_to_high_quality(spark):
    untrained_model = train_quality_model(
        create_documents_df(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert (
        score_quality(create_documents_df(spark, []), untrained_model).collect() == []
    )
    assert (
        collect_by_key(
            score_quality(
                create_documents_df(spark, [(1, junk(3, 1))]), untrained_model
            ),
            "doc_id",
            "quality",
        )[1]
        > 0.7
    )
