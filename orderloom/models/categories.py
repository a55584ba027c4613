"""Infer missing product categories with a naive Bayes classifier on product name tokens.

Training and scoring both use joins and aggregations over observed tokens, so neither the vocabulary nor
the set of categories has to fit on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.sales import most_frequent
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import join_group_summaries, join_salted
from orderloom.scratch import materialize

# Product names whose length is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5
SMOOTHING = 0.5

_WORD_PATTERN = r"[\p{L}\p{M}]+|[\d.]+\p{L}*"


def infer_product_category(lines: DataFrame) -> DataFrame:
    """Return the ``known_category``, ``held_out`` flag and ``predicted_category`` for each product name."""
    products = materialize(_build_product_features(lines))
    words = products.select(
        "product_name", "known_category", "held_out", F.explode("words").alias("word")
    )
    is_training_row = F.isnotnull("known_category") & ~F.col("held_out")
    category = F.col("known_category").alias("category")

    word_counts = (
        words.filter(is_training_row)
        .groupBy(category, "word")
        .agg(F.count("*").alias("uses"))
    )
    category_stats = (
        products.filter(is_training_row)
        .groupBy(category)
        .agg(F.count("*").alias("examples"), F.sum(F.size("words")).alias("all_uses"))
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()

    # Score every word at the category's unseen-word log probability, then correct for the words seen in that category.
    evidence = (
        join_salted(words, word_counts, "word", ["product_name"], "inner")
        .groupBy("product_name", "category")
        .agg(
            F.sum(F.log1p(F.col("uses") / SMOOTHING).cast("decimal(18,9)"))
            .cast("double")
            .alias("evidence")
        )
    )
    unseen_log_prob = F.ln(SMOOTHING / (F.col("all_uses") + SMOOTHING * vocab_size))
    best_categories = (
        join_group_summaries(evidence, category_stats, ["category"], "inner")
        .join(
            products.select("product_name", F.size("words").alias("length")),
            "product_name",
        )
        .withColumn(
            "likelihood",
            F.ln("examples") + F.col("length") * unseen_log_prob + F.col("evidence"),
        )
        .groupBy("product_name")
        .agg(most_frequent("category", "likelihood").alias("likeliest"))
    )
    prediction = F.coalesce(
        "likeliest", category_stats.agg(most_frequent("category", "examples")).scalar()
    )
    return products.join(best_categories, "product_name", "left").select(
        "product_name",
        "known_category",
        "held_out",
        prediction.alias("predicted_category"),
    )


def _build_product_features(lines: DataFrame) -> DataFrame:
    """Return each product name's modal category and distinct ``words``, including a token for its modal weight."""
    product_lines = lines.filter(F.isnotnull("product_name")).withColumn(
        "known_category", null_if_empty("category")
    )

    def get_mode_per_product(column: str) -> DataFrame:
        value_counts = product_lines.groupBy("product_name", column).count()
        return value_counts.groupBy("product_name").agg(
            most_frequent(column, "count").alias(column)
        )

    name_words = F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(_WORD_PATTERN), 0)
    )
    return (
        get_mode_per_product("known_category")
        .join(get_mode_per_product("weight"), "product_name")
        .select(
            "product_name",
            "known_category",
            (
                F.isnotnull("known_category")
                & (F.length("product_name") % HOLDOUT_MODULUS == 0)
            ).alias("held_out"),
            F.array_append(
                name_words, F.concat_ws(" ", F.lit("weighs:"), "weight")
            ).alias("words"),
        )
    )
