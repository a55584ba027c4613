"""Test SimHash deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import pytest
import xxhash

from orderloom.llm import queries
from orderloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    compute_component_ids,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, collect_rows


def compute_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[pos : pos + shingle_words]), 42):064b}"
        for pos in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def compute_expected_clusters(
    rows: list[tuple], settings: SimHashConfig = SimHashConfig()
) -> list[dict]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [
        compute_fingerprint(text, settings.shingle_words) for _, text in rows
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= settings.max_distance
    ]
    columns = ("doc_id", "fingerprint", "component_id")
    return [
        dict(zip(columns, row))
        for row in zip(ids, fingerprints, compute_component_ids(ids, edges))
    ]


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(max_distance=2, shared_blocks=1)]
)
def test_fingerprints_within_max_distance_share_blocking_key(settings):
    masks = settings.masks()
    for bits in combinations(range(64), settings.max_distance):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(lane_rows=4),
        SimHashConfig(shingle_words=2, max_distance=5, shared_blocks=1),
    ],
)
def test_components_match_pairwise_comparison(spark, settings):
    words = generate_text(900, 1).split()
    overlapping_texts = [
        " ".join(words[2 * step : 2 * step + 500]) for step in range(150)
    ]
    rows = [
        *enumerate(
            overlapping_texts
            + [generate_text(30, 2)] * 80
            + ["Two WORDS", "two\twords", "a b c d"]
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = compute_expected_clusters(rows, settings)
    bit_diffs = [
        row["fingerprint"] ^ expected[row["component_id"]]["fingerprint"]
        for row in expected[:150]
    ]
    assert max(map(int.bit_count, bit_diffs)) > 2 * settings.max_distance

    actual = collect_rows(
        simhash_components(
            create_documents_df(spark, rows, "fingerprint", "root", "component_id"),
            settings,
        )
    )
    assert_rows_equal(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual], expected
    )


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (5, generate_text(40, 1), "b"),
        (5, generate_text(40, 1), "a"),
        (5, generate_text(40, 1), "a"),
        (None, generate_text(40, 1), "a"),
        (7, generate_text(40, 1).replace(" ", "\n"), None),
        (5, generate_text(40, 2), None),
        (None, generate_text(40, 3), "c"),
        (None, generate_text(40, 3), "c"),
        (9, "", "d"),
        (8, None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string, rank string", rows)
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        (rows[i] for i in (1, 5, 6, 9)), key=repr
    )


def test_handles_empty_input(spark):
    assert simhash_components(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_pairwise_comparison(spark, corpus):
    expected = compute_expected_clusters(
        [(row["doc_id"], row["text"]) for row in corpus.rows("documents")]
    )
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_rows_equal(queries.simhash_dedup(spark, corpus), expected_hex)
