"""Tests for co-purchase analysis and name similarity against brute-force pairwise implementations."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, permutations

import pytest

from orderloom.analytics import baskets, identity, names
from orderloom.plans import audits, reports
from orderloom.schemas import CONTACTS, LINES
from tests.support import assert_rows_equal, create_df, collect_by_key, collect_rows


def build_baskets(lines) -> list[set[str]]:
    products_by_order = defaultdict(set)
    for line in lines:
        if line["order_id"] is not None and line["product_name"] is not None:
            products_by_order[line["order_id"]].add(line["product_name"])
    return list(products_by_order.values())


def compute_product_ranks(all_baskets) -> list[dict]:
    weights = defaultdict(Counter)
    for basket in all_baskets:
        for product, neighbour in permutations(basket, 2):
            weights[product][neighbour] += 1
    total_weights = {product: edges.total() for product, edges in weights.items()}
    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(20):
        contributions = {
            product: 0.85 * score / total_weights[product]
            for product, score in scores.items()
        }
        scores = {
            product: 0.15 / len(weights)
            + sum(
                contributions[neighbour] * weight for neighbour, weight in edges.items()
            )
            for product, edges in weights.items()
        }
    return [
        {"product_name": name, "neighbours": len(weights[name]), "score": scores[name]}
        for name in weights
    ]


def find_frequent_itemsets(all_baskets) -> list[dict]:
    def extend_itemset(prefix, supporting_baskets):
        counts = Counter(
            product
            for basket in supporting_baskets
            for product in basket
            if not prefix or product > prefix[-1]
        )
        for product, count in counts.items():
            if count >= 5 and count * 1000 >= len(all_baskets):
                itemset = [*prefix, product]
                yield {
                    "products": itemset,
                    "set_size": len(itemset),
                    "baskets": count,
                    "support": count / len(all_baskets),
                }
                yield from extend_itemset(
                    itemset,
                    [basket for basket in supporting_baskets if product in basket],
                )

    return list(extend_itemset([], all_baskets))


def test_copurchase_rank(spark, data):
    assert_rows_equal(
        reports.product_copurchase_rank(spark, data),
        compute_product_ranks(build_baskets(data.rows(LINES))),
    )


def test_rank_iteration_shuffles_products_not_baskets(spark, rows_shuffled_by):
    lines_df = spark.range(9_000).selectExpr(
        "string(id div 3) AS order_id", "string(pmod(hash(id), 20)) AS product_name"
    )
    one_step_rows, three_step_rows = (
        rows_shuffled_by(partial(baskets.product_copurchase_rank, lines_df, steps))
        for steps in (1, 3)
    )
    assert 0 < three_step_rows - one_step_rows < 1_000


def test_rank_is_unchanged_with_broadcast_disabled(cluster_like, monkeypatch):
    order_id_expr = "string(if(id < 1500, 0, id div 3)) AS order_id"
    lines_df = cluster_like.range(2_400).selectExpr(
        order_id_expr, "string(pmod(hash(id), 3000)) AS product_name"
    )
    expected = collect_rows(baskets.product_copurchase_rank(lines_df, steps=2))
    monkeypatch.setattr(baskets, "_BROADCAST_VALUES", 0)
    assert_rows_equal(baskets.product_copurchase_rank(lines_df, steps=2), expected)


def test_frequent_baskets(spark, data):
    assert_rows_equal(
        reports.frequent_baskets(spark, data),
        find_frequent_itemsets(build_baskets(data.rows(LINES))),
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    """A basket of 200,000 products would expand to 2e10 pairs."""
    catalogue_size = 200_000
    full_basket_df = spark.range(catalogue_size).selectExpr(
        "'all' AS order_id", "string(id) AS product_name"
    )
    small_basket = [
        {"order_id": "small", "product_name": name} for name in ("1", "2", "new")
    ]
    lines_df = full_basket_df.unionByName(
        create_df(spark, LINES, small_basket).select(full_basket_df.columns)
    )

    [pair] = collect_rows(baskets.basket_pairs(lines_df))
    assert (pair["product_a"], pair["product_b"], pair["pair_baskets"]) == ("1", "2", 2)

    ranks = collect_by_key(
        baskets.product_copurchase_rank(lines_df, steps=2), "product_name"
    )
    assert [ranks[name]["neighbours"] for name in ("0", "1", "new")] == [
        catalogue_size - 1,
        catalogue_size,
        2,
    ]
    assert sum(row["score"] for row in ranks.values()) == pytest.approx(1)


def test_rank_is_exact_for_large_overlapping_baskets(spark):
    overlap_size = 50_000
    first_df = spark.range(2 * overlap_size).selectExpr(
        "'first' AS order_id", "string(id) AS product_name"
    )
    second_df = spark.range(overlap_size, 3 * overlap_size).selectExpr(
        "'second'", "string(id)"
    )
    ranks = collect_by_key(
        baskets.product_copurchase_rank(first_df.union(second_df), steps=3),
        "product_name",
        "neighbours",
        "score",
    )

    exclusive_score = shared_score = 1 / (3 * overlap_size)
    for _ in range(3):
        exclusive_contrib, shared_contrib = exclusive_score / (
            2 * overlap_size - 1
        ), shared_score / (4 * overlap_size - 2)
        basket_total = overlap_size * (exclusive_contrib + shared_contrib)
        exclusive_score, shared_score = (
            0.05 / overlap_size + 0.85 * incoming
            for incoming in (
                basket_total - exclusive_contrib,
                2 * (basket_total - shared_contrib),
            )
        )
    assert len(ranks) == 3 * overlap_size
    assert (
        ranks["0"]
        == ranks["1"]
        == (2 * overlap_size - 1, pytest.approx(exclusive_score, rel=1e-9))
    )
    assert ranks[str(overlap_size)] == (
        3 * overlap_size - 1,
        pytest.approx(shared_score, rel=1e-9),
    )


def find_similar_pairs(all_names) -> dict[tuple[str, str], float]:
    normalized_names = {
        name: " ".join(name.lower().split()) for name in sorted(all_names)
    }
    trigrams = {
        name: {text[i : i + 3] for i in range(len(text) - 2)}
        for name, text in normalized_names.items()
        if len(text) > 2
    }
    overlaps = (
        (a, b, len(trigrams[a] & trigrams[b])) for a, b in combinations(trigrams, 2)
    )
    jaccard_scores = (
        ((a, b), overlap / (len(trigrams[a]) + len(trigrams[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return {
        pair: similarity for pair, similarity in jaccard_scores if similarity >= 0.8
    }


def collect_pairs(df) -> dict[tuple[str, str], float]:
    rows = collect_rows(df)
    pairs = {(row["name_a"], row["name_b"]): row["similarity"] for row in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_similar_names(spark, data):
    expected = find_similar_pairs(
        {line["product_name"] for line in data.rows(LINES)} - {None}
    )
    actual = collect_pairs(audits.similar_product_names(spark, data))
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_name_similarity_uses_code_points_and_inclusive_threshold(spark):
    product_names = [
        "abcdef",
        "abcdefg",
        "abcde",
        "AB",
        "ab",
        "Té \N{EM SPACE}x",
        " tÉ x",
        "te x",
    ]
    product_names += ["🙂🙃😉😊😇😍", "🙂🙃😉😊😇😍😘"]
    lines_df = create_df(
        spark, LINES, [{"product_name": name} for name in product_names]
    )
    assert collect_pairs(names.similar_product_names(lines_df)) == find_similar_pairs(
        product_names
    )
    assert len(find_similar_pairs(product_names)) == 3


def test_long_chain_and_shared_email_each_form_one_cluster(spark):
    # Synthetic contacts with shuffled IDs. Adjacent contacts in the chain alternately share an email or a phone.
    customer_ids = [
        f"c{number:03}" for number in random.Random(3).sample(range(120), 120)
    ]
    chained_contacts = [
        {
            "customer_id": customer_id,
            "email": f"{position // 2}@example.com",
            "phone": f"202555{(position + 1) // 2:04}",
        }
        for position, customer_id in enumerate(customer_ids)
    ]
    shared_email_contacts = [
        {"customer_id": f"d{number:04}", "email": " Help@Example.com"}
        for number in range(3_000)
    ]
    clusters = collect_rows(
        identity.customer_identity_clusters(
            create_df(spark, CONTACTS, chained_contacts + shared_email_contacts)
        )
    )
    member_counts = Counter(
        (row["cluster_id"], row["cluster_size"]) for row in clusters
    )
    assert member_counts == {("c000", 120): 120, ("d0000", 3_000): 3_000}
