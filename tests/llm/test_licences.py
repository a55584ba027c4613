"""Test the licence scan on wording not seen in training. The notices and copyright holders are synthetic."""

import re

import numpy as np
import pytest

from orderloom.llm import licence_texts, queries
from orderloom.llm.licences import (
    scan_licences,
    build_default_training_set,
    train_licence_model,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    sentences,
    table,
)
from tests.support import collect_by_key, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, sentences(3, doc_id)) for doc_id in range(300)),
        *EDGE_CASE_DOCUMENTS,
    ]
    return train_licence_model(
        *build_default_training_set(create_documents_df(spark, rows, "family"))
    )


def test_classifies_licence_families_and_ignores_incidental_mentions(spark, model):
    expected = {
        "This project is made available under the MIT license.": ["MIT"],
        "Copyright 2021 Someone. All rights reserved. Licensed under the MIT License.": [
            "MIT"
        ],
        "# Licensed under the Apache\n# License, Version 2.0 (the License).": [
            "Apache"
        ],
        "You can share it under the terms of the GNU Lesser General Public License, version 2.1.": [
            "LGPL"
        ],
        "It comes under the GNU General Public License v2 or later.": ["GPL"],
        "Photo: A. Person, licensed under CC BY-SA 3.0.\n\nLogo: all rights reserved.": [
            "CC-BY-SA",
            "proprietary",
        ],
        f"{generate_text(300, 1)} LICENSED UNDER CC BY-NC 4.0": ["CC-BY-NC"],
        f"{sentences(5000, 1)}\nReleased under the BSD 2-Clause License.": ["BSD"],
        "Released under the Acme Evaluation License.": [],
        "He studied at MIT and lost his fishing license.": [],
        "Wir fahren mit dem Zug.": [],
        "The general public reserved all the best seats.": [],
    }
    assert (
        collect_by_key(
            scan_licences(create_documents_df(spark, enumerate(expected)), model),
            "text",
            "licences",
        )
        == expected
    )


def test_classifies_unseen_variants_with_calibrated_probabilities(spark, model):
    variants = licence_texts.generate_augmented_notices(per_family=30, seed=99)
    rows = collect_rows(
        scan_licences(
            table(spark, "text string, family string", map(dict.values, variants)),
            model,
        )
    )
    predicted_families = [
        row["notices"][0]["family"] if row["notices"] else licence_texts.UNKNOWN
        for row in rows
    ]
    assert (
        np.mean(
            [family == row["family"] for family, row in zip(predicted_families, rows)]
        )
        >= 0.95
    )
    outcomes = [
        (notice["probability"], notice["family"] == row["family"])
        for row in rows
        for notice in row["notices"]
    ]
    mean_probability, accuracy = np.mean(outcomes, axis=0)
    assert mean_probability == pytest.approx(accuracy, abs=0.03)


def test_confirmation_requires_template_match(spark, model):
    input_df = create_documents_df(
        spark,
        [(1, "Hello.\nRedistribution and use in source and binary forms is fine.")],
    )
    [row] = scan_licences(input_df, model).collect()
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ] == [(1, "BSD", False)]
    assert row.licences == [] and scan_licences(
        input_df, model, min_similarity=0.2
    ).first().licences == ["BSD"]


def test_handles_edge_case_documents(spark, model):
    result_df = scan_licences(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS, "notices", "LICENCES", "a.b"),
        model,
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    actual = [
        (row["notices"], row["licences"], row["a.b"]) for row in collect_rows(result_df)
    ]
    assert actual == [([], [], "extra")] * len(EDGE_CASE_DOCUMENTS)


def test_handles_empty_corpus_and_rejects_oversized_templates(spark):
    examples, templates = build_default_training_set(create_documents_df(spark, []))
    assert (
        scan_licences(
            create_documents_df(spark, []), train_licence_model(examples, templates)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="templates have"):
        train_licence_model(examples, templates, max_template_bytes=100)


def test_query_matches_keyword_search(spark, corpus):
    keywords = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by nc",
        "GPL": "general public license",
        "MIT": "mit license",
        "proprietary": "rights reserved",
    }
    expected = {}
    for row in corpus.rows("documents"):
        normalized_text = " ".join(re.findall(r"\w+", row["text"].lower()))
        expected[row["doc_id"]] = (
            ",".join(
                family for family in keywords if keywords[family] in normalized_text
            )
            or "unknown"
        )
    assert (
        collect_by_key(queries.licence_scan(spark, corpus), "doc_id", "licences")
        == expected
    )
