"""Market basket analysis. A *basket* is the set of product names in one order.

A wholesale order or catch-all order number can contain most of the catalogue, so generating its product pairs
would dominate the job. To avoid this skew, pair generation skips each product's *largest* basket. That basket's
contribution is derived from its size or looked up afterwards, so all results remain exact.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    join_skewed_groups,
    join_group_summaries,
    join_salted,
    with_group_aggregates,
)
from orderloom.scratch import materialize

_LARGE_BASKET_THRESHOLD = 1000
_BASKET_ITEMS_PER_TASK = 2_000_000
_BROADCAST_VALUES = 3_000_000


def _get_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_name").dropna().distinct()


@dataclass(frozen=True)
class _Baskets:
    members: DataFrame
    """One row per basket item: ``order_id``, basket ``size``, ``product`` ID and ``is_largest`` for that product."""
    products: DataFrame
    """One row per ``product``: name, basket count (``baskets``), ``largest`` basket, total co-occurrences
    (``companions``) and a 128-bit ``basket_digest`` shared by products with identical basket sets."""

    @classmethod
    def of(cls, lines: DataFrame) -> "_Baskets":
        items = materialize(
            with_group_aggregates(
                _get_basket_items(lines),
                ["order_id"],
                ["product_name"],
                size=F.count("*"),
            )
        )
        products = items.groupBy("product_name").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "order_id")).alias("largest"),
            F.sum(F.col("size") - 1).alias("companions"),
            F.array(
                *(F.bit_xor(F.xxhash64(F.lit(seed), "order_id")) for seed in range(2))
            ).alias("basket_digest"),
        )
        products = materialize(
            products.withColumn("product", F.monotonically_increasing_id() + 1)
        )
        is_largest = (F.col("order_id") == F.col("largest.order_id")).alias(
            "is_largest"
        )
        members = join_salted(items, products, "product_name", ["order_id"], "inner")
        return cls(members.select("order_id", "size", "product", is_largest), products)

    @property
    def outside_largest(self) -> DataFrame:
        return self.members.filter(~F.col("is_largest"))

    def meetings(self, partners: DataFrame) -> DataFrame:
        """Return one row per ``product`` and ``partner`` co-occurrence, excluding the product's largest basket."""
        is_multi_item = F.col("size") > 1
        partners = partners.filter(is_multi_item).select(
            "order_id", "size", F.col("product").alias("partner")
        )
        return join_skewed_groups(
            self.outside_largest.filter(is_multi_item), partners, "order_id", "size"
        )


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    Only a pair's largest shared basket can be the largest basket of either product. Every qualifying pair therefore
    also co-occurs in another basket, and only that one basket needs a separate lookup.
    """
    baskets = _Baskets.of(lines)
    co_occurrences = baskets.meetings(baskets.outside_largest).filter(
        F.col("product") < F.col("partner")
    )
    product_stats = F.struct("product_name", "product", "baskets", "largest")
    pairs = (
        co_occurrences.groupBy("product", "partner")
        .count()
        .join(baskets.products.select("product", product_stats.alias("one")), "product")
        .join(
            baskets.products.select(
                F.col("product").alias("partner"), product_stats.alias("other")
            ),
            "partner",
        )
        .select(
            "count",
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
        )
    )
    # Only the smaller of the two largest baskets can contain both products. One is known to be in it; check the other.
    lookup_product = F.when(
        F.col("a.largest") <= F.col("b.largest"), F.col("b.product")
    ).otherwise(F.col("a.product"))
    keyed = pairs.withColumns(
        {
            "order_id": F.least("a.largest", "b.largest")["order_id"],
            "product": lookup_product,
        }
    )
    pair_count = F.col("count") + F.isnotnull("size").cast("long")
    total_baskets = (
        lines.filter(F.isnotnull("product_name"))
        .agg(F.count_distinct("order_id"))
        .scalar()
    )
    return (
        keyed.join(baskets.members, ["order_id", "product"], "left")
        .filter(pair_count >= 2)
        .select(
            F.col("a.product_name").alias("product_a"),
            F.col("b.product_name").alias("product_b"),
            pair_count.alias("pair_baskets"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            (pair_count / F.col("a.baskets")).alias("confidence_ab"),
            (pair_count / F.col("b.baskets")).alias("confidence_ba"),
            (
                pair_count / F.col("a.baskets") * total_baskets / F.col("b.baskets")
            ).alias("lift"),
        )
    )


def product_copurchase_rank(
    lines: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, weighting edges by the number of shared baskets.

    Scoring avoids pair generation: contributions are summed per basket, and each product receives that sum minus its
    own contribution. Products with identical basket sets (``twins``) have the same score and neighbour count, so each
    group is reduced to one representative. Only representatives are paired to count neighbours.
    """
    baskets = _Baskets.of(lines)
    nodes = baskets.products.filter(F.col("companions") > 0)
    nodes = with_group_aggregates(
        nodes,
        ["basket_digest"],
        ["product"],
        twins=F.count("*"),
        stand_in=F.min("product"),
    )
    nodes = materialize(nodes)
    representatives = nodes.filter(F.col("product") == F.col("stand_in"))
    product_stats = representatives.select(
        "product", "baskets", "companions", "twins", "largest"
    )
    members = materialize(
        join_salted(baskets.members, product_stats, "product", ["order_id"], "inner")
    )

    deduplicated = _Baskets(members, representatives)
    ranked = _scores(deduplicated, steps, damping).join(
        _find_co_occurring_products(deduplicated), "product"
    )
    all_ranked = join_salted(
        nodes,
        ranked.withColumnRenamed("product", "stand_in"),
        "stand_in",
        ["product"],
        "inner",
    )
    score = F.col("value") / nodes.agg(F.count("*")).scalar()
    return all_ranked.select("product_name", "neighbours", score.alias("score"))


def _scores(baskets: _Baskets, steps: int, damping: float) -> DataFrame:
    """Return each product's PageRank ``value`` after ``steps`` iterations, starting from 1.

    Basket items are partitioned by basket once and cached, so each iteration only transfers product values. Items in
    large baskets stay distributed across partitions, and their basket sums are joined back to them.
    """
    is_large = F.col("size") > _LARGE_BASKET_THRESHOLD
    large, small = (
        baskets.members.filter(cond).select("order_id", "product")
        for cond in (is_large, ~is_large)
    )
    num_products = baskets.products.count()
    num_large_baskets = large.select("order_id").distinct().count()
    num_tasks = max(
        small.count() // _BASKET_ITEMS_PER_TASK + 1,
        small.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = (
        small.repartition(num_tasks, "order_id")
        .sortWithinPartitions("order_id")
        .persist()
    )

    def sum_by_basket(contribs: DataFrame) -> DataFrame:
        total = F.sum("gift").over(Window.partitionBy("order_id"))
        sums = _join_lookup_value(
            partitioned, contribs, "product", num_products
        ).select("product", total.alias("sum"))
        if not num_large_baskets:
            return sums
        large_sums = (
            _join_lookup_value(large, contribs, "product", num_products)
            .groupBy("order_id")
            .agg(F.sum("gift").alias("sum"))
        )
        return sums.union(
            _join_lookup_value(large, large_sums, "order_id", num_large_baskets).select(
                "product", "sum"
            )
        )

    edge_contrib = F.col("value") / F.col("companions")
    next_rank = (
        1 - damping + damping * (F.col("taken") - F.col("baskets") * edge_contrib)
    )
    ranks = baskets.products.select(
        "product", "baskets", "companions", "twins", F.lit(1.0).alias("value")
    )
    try:
        # Populate the cache first: the planner only uses its partitioning once it is materialized.
        partitioned.count()
        for _ in range(steps):
            sums = sum_by_basket(
                ranks.select("product", (F.col("twins") * edge_contrib).alias("gift"))
            )
            incoming = sums.groupBy("product").agg(F.sum("sum").alias("taken"))
            ranks = materialize(
                ranks.join(incoming, "product")
                .withColumn("value", next_rank)
                .drop("taken")
            )
    finally:
        partitioned.unpersist()
    return ranks.select("product", "value")


def _join_lookup_value(
    members: DataFrame, lookup: DataFrame, key: str, num_lookup_rows: int
) -> DataFrame:
    """Join a numeric lookup to ``members`` on ``key``, using a broadcast join if small and a salted join otherwise."""
    if num_lookup_rows <= _BROADCAST_VALUES:
        return members.join(F.broadcast(lookup), key)
    return join_salted(members, lookup, key, members.columns, "inner")


def _find_co_occurring_products(baskets: _Baskets) -> DataFrame:
    """Count each product's neighbours: the other products in its largest basket, plus those found only elsewhere."""
    partners = baskets.members.selectExpr(
        "order_id", "size", "product AS partner", "twins AS met"
    )
    co_occurrences = join_skewed_groups(
        baskets.outside_largest, partners, "order_id", "size"
    )
    in_others = co_occurrences.select(
        "product", "largest.order_id", "partner", "met"
    ).distinct()
    in_others = in_others.join(
        partners.select("order_id", "partner"), ["order_id", "partner"], "left_anti"
    )
    in_largest = baskets.products.select("product", F.col("largest.size") - 1)
    return (
        in_others.select("product", "met")
        .union(in_largest)
        .groupBy("product")
        .agg(F.sum("met").alias("neighbours"))
    )


def frequent_baskets(
    lines: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find itemsets that occur in at least ``min_baskets`` baskets and have support >= ``1 / support_denominator``.

    Itemsets are extended one product at a time, in name order. Each row represents the baskets that share a frequent
    ``prefix`` and the same suffix (``rest``). Unlike an FP-tree, these rows are never collected per product.
    """
    members = materialize(_get_basket_items(lines))
    total_baskets = members.select("order_id").distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(total_baskets / support_denominator)
    )
    empty_prefix = F.array().cast("array<string>").alias("prefix")

    frequent_items = (
        members.groupBy("product_name")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    levels = [
        materialize(frequent_items.select(empty_prefix, "product_name", "baskets"))
    ]
    # At most ``support_denominator`` * mean basket size products can be frequent, which bounds the arrays below.
    projected = (
        members.join(levels[0], "product_name", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_name")).alias("rest"))
        .select(empty_prefix, "rest", F.lit(1).alias("baskets"))
    )
    while True:
        projected = materialize(_extend_prefixes(projected))
        candidate_counts = (
            projected.withColumn("product_name", F.explode("rest"))
            .groupBy("prefix", "product_name")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(candidate_counts.filter(is_frequent)))
        extensions = (
            levels[-1]
            .groupBy("prefix")
            .agg(F.collect_list("product_name").alias("endings"))
        )
        extensions = extensions.filter(F.size("endings") > 1)
        if extensions.isEmpty():
            break
        projected = join_group_summaries(projected, extensions, ["prefix"], "inner")
        projected = projected.withColumn("rest", F.array_intersect("rest", "endings"))

    return reduce(DataFrame.union, levels).select(
        F.array_append("prefix", F.col("product_name")).alias("products"),
        (F.size("prefix") + 1).alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each product in ``rest``, keeping the products after it as the new suffix."""
    suffix_length = F.size("rest") - F.col("place") - 1
    return (
        projected.select(
            "prefix",
            "rest",
            "baskets",
            F.posexplode("rest").alias("place", "product_name"),
        )
        .filter(suffix_length > 0)
        .groupBy(
            F.array_append("prefix", F.col("product_name")).alias("prefix"),
            F.slice("rest", F.col("place") + 2, suffix_length).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
