"""Per-stage and end-to-end tests for the corpus pipeline. The injected documents and their PII are synthetic."""

import re

import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_extra_columns
from tests.support import collect_by_key, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "quality",
    "row",
    "rank",
    "fingerprint",
    "n_hit",
    "item_ids",
    "pii_spans",
    "redacted_text",
    "n_tokens",
)


def create_corpus_df(spark, rows):
    rows_with_metadata = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return with_extra_columns(
        table(spark, SCHEMA, rows_with_metadata), *CONFLICTING_COLUMNS
    )


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    high_quality_ids = {
        row["doc_id"] for row in corpus.rows("labels") if row["quality"]
    }
    originals = {row["doc_id"]: row["text"] for row in corpus.rows("documents")}
    clean_texts = [
        text
        for doc_id, text in originals.items()
        if doc_id in high_quality_ids and not re.search("[0-9@]", text)
    ]
    new_texts = [
        " ".join(text.split()[::-1]).capitalize() + "."
        for text in sorted(set(clean_texts), key=len)[-40::10]
    ]
    injected = {
        5000: new_texts[3],
        5001: new_texts[3],
        5002: new_texts[3] + " The",
        5003: new_texts[0].upper().replace(" ", "!! "),
        5004: f"{new_texts[1]}\n{corpus.rows('benchmark')[0]['text']}",
        5005: f"{new_texts[2]} Write to jo@example.org soon.",
    }
    docs_df = create_corpus_df(spark, (originals | injected).items())
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        retained_ids_by_stage.append(
            sorted(collect_by_key(docs_df, "doc_id").keys() & injected.keys())
        )
    assert retained_ids_by_stage == [
        [5000, 5001, 5002, 5004, 5005],
        [5000, 5004, 5005],
        [5000, 5005],
        [5000, 5005],
    ]

    actual = collect_by_key(docs_df, "doc_id")
    assert (actual[5000]["text"], actual[5005]["text"]) == (
        new_texts[3],
        f"{new_texts[2]} Write to [EMAIL] soon.",
    )
    assert all(row["n_chars"] == len(row["text"]) for row in actual.values())
    assert {row[name] for row in actual.values() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_documents_and_empty_input(spark, corpus, name, stage):
    # Four texts are blank, which makes them duplicates of each other, and one row is an exact duplicate.
    num_dropped = {"quality": 4, "near_duplicates": 4}.get(name, 0)
    assert (
        len(
            collect_rows(
                stage(spark, create_corpus_df(spark, EDGE_CASE_DOCUMENTS), corpus)
            )
        )
        == len(EDGE_CASE_DOCUMENTS) - num_dropped
    )
    assert collect_rows(stage(spark, create_corpus_df(spark, []), corpus)) == []


def test_redaction_handles_reordered_columns_and_non_numeric_n_chars(spark, corpus):
    schema = "`a.b` string, n_chars array<int>, text string, doc_id long"
    docs_df = table(
        spark, schema, [("extra", [1], "Write to jo@example.org", 7)]
    ).coalesce(1)
    [row] = corpus_pipeline.redact_personal_data(spark, docs_df, corpus).collect()
    assert tuple(row) == ("extra", [1], "Write to [EMAIL]", 7)


def test_end_to_end_run_keeps_only_clean_documents(spark, corpus):
    actual = collect_by_key(corpus_pipeline.run(spark, corpus), "doc_id")
    quality_labels = {row["doc_id"]: row["quality"] for row in corpus.rows("labels")}
    retained_labels = [
        quality_labels[doc_id] for doc_id in actual if doc_id in quality_labels
    ]
    assert sum(retained_labels) >= 0.99 * len(retained_labels) and sum(
        retained_labels
    ) >= 0.85 * sum(quality_labels.values())
    assert len({row["text"] for row in actual.values()}) == len(actual)
    contaminated = collect_by_key(
        queries.benchmark_decontamination(spark, corpus), "doc_id", "contaminated"
    )
    for doc_id, row in actual.items():
        assert (
            row["round_trip"]
            and row["n_tokens"] > 0
            and "@" not in row["text"]
            and not contaminated[doc_id]
        )
