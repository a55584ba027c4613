"""Test PII detection against baseline regexes and unseen examples. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.pii import find_personal_data, train_pii_model
from orderloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    table,
)
from tests.support import collect_by_key, collect_rows


def is_card(value: str) -> bool:
    digits = list(map(int, re.findall("[0-9]", value)))[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def find_baseline_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]


def places(spans: list[dict]) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def test_base_spans_match_baseline_regexes(spark, model):
    rng = random.Random(1)
    parts = [*"@..  --+()é😀\N{BYTE ORDER MARK}\n", "ab", "1", "25", "256", "007"]
    parts += ["a@b.c", "1.2.3.4", "+1 555 010", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.999.4.5.6.7",
        "0000000000001.2.3.4",
        "+4111 1111 1117",
    ]
    for row in collect_rows(
        find_personal_data(create_documents_df(spark, enumerate(texts)), model)
    ):
        assert places(
            [span for span in row["pii_spans"] if span["base"]]
        ) == find_baseline_spans(row["text"])
        assert row["redacted_text"] == redact_spans(row["text"], row["pii_spans"])


def test_additional_detections_depend_on_context(spark, model):
    expected = {
        "Please call 5550104477 after six.": "Please call [PHONE] after six.",
        "Your invoice 5550104477 is due.": None,
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "The manual is available at example.org for free": None,
        "SSN 000-12-3456, card 4111.1111.1111.1111": "SSN [NATIONAL_ID], card [CARD]",
        "login from 2001:db8:85a3::7334 at 12:30:45": "login from [IP] at 12:30:45",
        "use password=3aef074f60e834b34e here": "use password=[SECRET] here",
        "see commit 3aef074f60e834b34e3aef074f60e834b34e12ab here": None,
        "On 2024-03-15 some 1 250 000 people read pages 120-135.": None,
    }
    actual = collect_by_key(
        find_personal_data(create_documents_df(spark, enumerate(expected)), model),
        "text",
        "redacted_text",
    )
    assert actual == {text: redacted or text for text, redacted in expected.items()}


def test_detects_unseen_examples_with_calibrated_probabilities(spark, model):
    rows = collect_rows(
        find_personal_data(generate_synthetic_examples(spark, 1500, seed=99), model)
    )
    detections = [
        (span, places([span])[0] in places(row["spans"]))
        for row in rows
        for span in row["pii_spans"]
    ]
    assert sum(is_correct for _, is_correct in detections) >= 0.95 * max(
        len(detections), sum(len(row["spans"]) for row in rows)
    )
    mean_probability, precision = np.mean(
        [
            (span["probability"], is_correct)
            for span, is_correct in detections
            if not span["base"]
        ],
        axis=0,
    )
    assert mean_probability == pytest.approx(precision, abs=0.03)


def test_spark_expression_matches_boosted_tree_predictions(spark):
    features = np.random.default_rng(1).normal(size=(300, 3))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    trees = BoostedTrees.fit(features, labels, trees=10, depth=3)
    assert np.mean((trees.predict(features) > 0) == labels) > 0.95
    log_odds_df = table(spark, "features array<double>", zip(features.tolist())).select(
        trees.log_odds(F.col("features"))
    )
    assert [value for (value,) in log_odds_df.collect()] == pytest.approx(
        trees.predict(features).tolist()
    )


def test_handles_edge_case_documents_and_long_repetitive_text(spark, model):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    result_df = find_personal_data(
        create_documents_df(
            spark, [*enumerate(long_texts), *EDGE_CASE_DOCUMENTS], "pii_spans", "a.b"
        ),
        model,
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    actual = collect_rows(result_df)
    assert len(actual) == len(long_texts + EDGE_CASE_DOCUMENTS) and {
        row["a.b"] for row in actual
    } == {"extra"}
    redacted_by_id = {
        row["doc_id"]: row["redacted_text"]
        for row in actual
        if row["redacted_text"] != row["text"]
    }
    assert redacted_by_id == {2: "[EMAIL]", 3: "é [EMAIL] " * 20_000}


def test_untrained_model_detects_only_base_spans(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    assert (
        find_personal_data(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
    [row] = find_personal_data(
        create_documents_df(spark, [(1, "call 555-010-4477 or a@b.cd")]),
        untrained_model,
    ).collect()
    assert row.redacted_text == "call 555-010-4477 or [EMAIL]"


def test_query_matches_baseline_regexes(spark, corpus):
    actual = collect_by_key(queries.personal_data(spark, corpus), "doc_id")
    for document in corpus.rows("documents"):
        row, spans = actual[document["doc_id"]], find_baseline_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in BASELINE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9@]", document["text"]) or not row["spans"]
