"""Test substring deduplication against brute-force n-gram counts."""

import re
from collections import Counter

import pytest

from orderloom.llm import queries, sql
from orderloom.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    merge_spans,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_rows_equal, collect_rows


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_duplicates(rows: list[tuple], window: int) -> list[dict]:
    tokenized_texts = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        words[pos : pos + window]
        for words in tokenized_texts
        for pos in range(len(words) - window + 1)
    )
    expected = []
    for (doc_id, _), words in zip(rows, tokenized_texts):
        starts = [
            pos
            for pos in range(len(words))
            if ngram_counts[words[pos : pos + window]] > 1
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "removed_spans": merge_spans(removed_positions),
                "clean_text": tuple(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ),
            }
        )
    return expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [35, 5, 1])
def test_matches_brute_force_ngram_counts(cluster_like, window):
    # Duplicate passages: exactly one window long at every pair of offsets, one word too short, and a hot key.
    texts = [
        f"{generate_text(offset, 10_000 + 2 * pair + side)}\n{generate_text(window, 20_000 + pair)}"
        for pair in range(21 * 21)
        for side, offset in enumerate(divmod(pair, 21))
    ]
    texts += [f"{side} {generate_text(window - 1, 1)} {side}" for side in "ab"]
    texts += [
        f"{generate_text(seed % 50, 30_000 + seed)} {generate_text(60, 2)}\t\t{generate_text(40, 40_000 + seed)}"
        for seed in range(450)
    ]
    texts += [
        "ha " * 36,
        "ho " * 35,
        f"{generate_text(40, 3)} then {generate_text(40, 3)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    input_df = create_documents_df(
        cluster_like, rows, "n_words", "bucket", "others", "a.b", "_Row_Id"
    )
    actual = remove_repeated_passages(input_df, window, bucket_bytes=60_000)
    assert actual.columns[:6] == [
        "doc_id",
        "text",
        "bucket",
        "others",
        "a.b",
        "_Row_Id",
    ]
    actual = collect_rows(actual)
    assert {row.pop("_Row_Id") for row in actual} == {"extra"}
    assert all(
        row["clean_text"] == (row["text"] or "")
        for row in actual
        if not row["n_removed"]
    )
    actual = [row | {"clean_text": split_words(row["clean_text"])} for row in actual]
    assert_rows_equal(
        actual,
        compute_expected_duplicates(rows, window),
        ignore=["text", "bucket", "others", "a.b"],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [
        row.n_words
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    ] == [0] * len(rows)


def test_query_matches_reference_sql_and_reuses_text_shuffle(cluster_like, corpus):
    result_df = queries.substring_dedup(cluster_like, corpus)
    assert_rows_equal(
        [row.asDict() for row in result_df.collect()],
        run_duckdb_query(sql.SUBSTRING_DEDUP, corpus),
    )
    assert re.search(r"ReusedExchange \[[^\]]*text#", get_executed_plan(result_df))
