"""Test benchmark decontamination against a brute-force n-gram search."""

import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import decontamination, queries, sql
from orderloom.llm.decontamination import find_benchmark_passages
from orderloom.llm.fm_index import FmIndex, build_suffix_array
from orderloom.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    merge_spans,
    generate_text,
    run_duckdb_query,
    table,
)
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_ITEMS = [
    (2, generate_text(30, 1)),
    (10, generate_text(30, 1) + " and more"),
    (3, "Short Item, here"),
    (3, generate_text(10, 2)),
    (4, "one"),
    (5, None),
    (6, " ... "),
    (None, generate_text(12, 3)),
    (7, "ha " * 12),
    (8, " ".join(generate_text(60_000, seed=-6).split()[-11:])),
]
CONTAMINATED_DOCUMENTS = list(
    enumerate(
        [
            f"{generate_text(5, 4)} {generate_text(30, 1).upper().replace(' ', ' - ')}",
            f"{generate_text(9, 1)} {generate_text(9, 2)}",
            f"{generate_text(15, 1)}. {generate_text(10, 2)}",
            "a short item",
            "here: SHORT_item here!",
            generate_text(12, 3),
            "ha " * 500,
            generate_text(200, 5),
        ]
    )
)


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_decontamination(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
            if item
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_item_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "hit_spans": merge_spans(hit_positions),
        "clean_text": [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ],
        "item_ids": sorted(map(str, matched_item_ids - {None})),
    }


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=140), st.data())
def test_fm_index_finds_all_occurrences(symbols, data):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda pos: terminated[pos:]
    )
    phrases = data.draw(
        st.lists(
            st.lists(st.sampled_from(symbols), min_size=1, max_size=4),
            min_size=1,
            max_size=5,
        )
    )
    matches = FmIndex(np.array(symbols)).find(
        np.array([phrase + [0] * (4 - len(phrase)) for phrase in phrases])
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, pos)
        for phrase_index, phrase in enumerate(phrases)
        for pos in range(len(symbols))
        if symbols[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "benchmark_bytes": 300}])
def test_matches_brute_force_search_regardless_of_sharding(spark, sizes):
    rows = CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS
    input_df = create_documents_df(spark, rows, "n_hit", "ITEM_IDS", "item_id", "a.b")
    actual = find_benchmark_passages(
        input_df, table(spark, "item_id long, text string", BENCHMARK_ITEMS), **sizes
    )
    assert actual.columns[:4] == ["doc_id", "text", "item_id", "a.b"]
    actual = collect_rows(actual)
    assert all(
        row["clean_text"] == (row["text"] or "") for row in actual if not row["n_hit"]
    )
    actual = [row | {"clean_text": split_words(row["clean_text"])} for row in actual]
    assert_rows_equal(
        actual,
        [compute_expected_decontamination(*row) for row in rows],
        ignore=["text", "item_id", "a.b"],
    )


def test_sharded_benchmark_materializes_only_hits(cluster_like, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rows = [
        *CONTAMINATED_DOCUMENTS,
        *((100 + i, CONTAMINATED_DOCUMENTS[0][1]) for i in range(50)),
        (None, None),
    ]
    benchmark_df = table(cluster_like, "item_id long, text string", BENCHMARK_ITEMS)
    extra_columns = dict.fromkeys(
        ["a.b", "_found_so_far", "_text_digest", "_salt"], "extra"
    )
    result_df = find_benchmark_passages(
        create_documents_df(cluster_like, rows, *extra_columns),
        benchmark_df,
        benchmark_bytes=300,
    )
    assert_rows_equal(
        result_df,
        [compute_expected_decontamination(*row) | extra_columns for row in rows],
        ignore=["text", "clean_text"],
    )
    assert len(materialized_dfs) > 1 and all(
        "text" not in hits_df.columns and hits_df.count() < len(CONTAMINATED_DOCUMENTS)
        for hits_df in materialized_dfs
    )


def test_handles_empty_documents_or_benchmark(spark):
    benchmark_df = table(spark, "item_id long, text string", BENCHMARK_ITEMS)
    assert (
        find_benchmark_passages(create_documents_df(spark, []), benchmark_df).collect()
        == []
    )
    result_df = find_benchmark_passages(
        create_documents_df(spark, CONTAMINATED_DOCUMENTS), benchmark_df.limit(0)
    )
    assert {row["n_hit"] for row in collect_rows(result_df)} == {0}
    assert "Exchange" not in get_executed_plan(result_df)
    assert [
        row.n_words
        for row in find_benchmark_passages(
            create_documents_df(spark, [(1, None)]), benchmark_df
        ).collect()
    ] == [0]


def test_query_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(sql.BENCHMARK_DECONTAMINATION, corpus)
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(queries.benchmark_decontamination(spark, corpus), expected)
