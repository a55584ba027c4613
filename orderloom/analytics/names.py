"""Fuzzy matching of product names using MinHash LSH."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import WHITE_SPACE
from orderloom.operators.joins import join_skewed_groups, join_group_summaries
from orderloom.scratch import materialize

MIN_SIMILARITY = 0.8

# Two names of similarity s share a band with probability 1 - (1 - s^7)^32: 99.95% at 0.8 and 0.7% at 0.3.
BANDS = 32
HASHES_PER_BAND = 7


def similar_product_names(lines: DataFrame) -> DataFrame:
    """Return pairs of product names whose trigram sets have a Jaccard similarity of at least 0.8.

    Names are normalized to a ``form`` (lowercased, with whitespace collapsed) and deduplicated on it before comparison.
    Exact similarity is computed only for candidate pairs that share a MinHash band.
    """
    normalized_name = F.trim(
        F.regexp_replace(F.lower("product_name"), f"[{WHITE_SPACE}]+", " ")
    )
    names = (
        lines.select("product_name")
        .dropna()
        .distinct()
        .withColumn("form", normalized_name)
    )
    names = materialize(names).filter(F.length("form") >= 3)

    forms = names.select("form").distinct()
    exact_matches = forms.select(
        F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(1.0)
    )
    is_unique_pair = (F.col("form_a") != F.col("form_b")) | (
        F.col("one") < F.col("other")
    )
    return (
        _find_similar_forms(forms)
        .union(exact_matches)
        .join(names.toDF("one", "form_a"), "form_a")
        .join(names.toDF("other", "form_b"), "form_b")
        .filter(is_unique_pair)
        .select(
            F.least("one", "other").alias("name_a"),
            F.greatest("one", "other").alias("name_b"),
            "similarity",
        )
    )


def _extract_trigrams(col_name: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(col_name, F.lit("(?s)(?=(...))."), 1))


def _compute_lsh_bands(forms: DataFrame) -> DataFrame:
    """Return one row per normalized name and band, with its trigram count (``grams``) and LSH ``bucket``."""
    min_hashes = [
        F.min(F.xxhash64("gram", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    ]
    # Repartition before exploding, so fewer rows are shuffled and the aggregation needs no further shuffle.
    num_partitions = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        forms.repartition(num_partitions, "form")
        .withColumn("gram", F.explode(_extract_trigrams("form")))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .groupBy("form", "band")
        .agg(F.count("*").alias("grams"), F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _find_similar_forms(forms: DataFrame) -> DataFrame:
    bands = materialize(_compute_lsh_bands(forms))
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = join_group_summaries(bands, shared_buckets, ["bucket"], "inner")
    sides = [
        candidates.withColumnsRenamed(
            {"form": f"form_{side}", "grams": f"grams_{side}"}
        )
        for side in "ab"
    ]
    passes_size_filter = (
        F.least("grams_a", "grams_b") / F.greatest("grams_a", "grams_b")
        >= MIN_SIMILARITY
    )
    intersection_size = F.size(
        F.array_intersect(_extract_trigrams("form_a"), _extract_trigrams("form_b"))
    )
    return (
        join_skewed_groups(*sides, "bucket", "size")
        .filter((F.col("form_a") < F.col("form_b")) & passes_size_filter)
        .groupBy("form_a", "form_b")
        .agg(F.max(F.col("grams_a") + F.col("grams_b")).alias("grams"))
        .select(
            "form_a",
            "form_b",
            (intersection_size / (F.col("grams") - intersection_size)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
