"""Recommend products that a customer has not yet purchased.

Customers are grouped into a fixed number of clusters by purchase history and recommended their cluster's most
popular products. Cost is linear in the number of purchases: customers are never scored against the full
catalogue, and no product pairs are generated.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.text import is_present
from orderloom.models.layout import in_fixed_layout
from orderloom.operators.joins import join_salted
from orderloom.operators.sequences import OrderedGroups
from orderloom.scratch import materialize

NUM_CLUSTERS = 24
NUM_HASH_FEATURES = 1 << 14
RANKS_PER_ROW = 1000
SEED = 7


def get_distinct_purchases(
    lines: DataFrame, orders: DataFrame, before: date
) -> DataFrame:
    """Return distinct customer-product pairs from orders dated earlier than ``before``."""
    customer_orders = orders.filter(
        is_present("customer_id") & (F.col("order_date") < before)
    ).select("order_id", "customer_id")
    product_lines = lines.filter(F.isnotnull("product_name"))
    return (
        product_lines.join(customer_orders, "order_id")
        .select("customer_id", "product_name")
        .distinct()
    )


def product_recommendations(
    lines: DataFrame, orders: DataFrame, before: date, top_k: int = 10
) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products per customer, based on orders dated earlier than ``before``.

    ``score`` is the product's buyer count in the customer's cluster plus the fraction of all customers who bought
    it. The fraction breaks ties and ranks products that have no buyers in the cluster.
    """
    purchases = materialize(get_distinct_purchases(lines, orders, before))
    customers = materialize(_cluster_customers(purchases))

    buyer_counts = [
        F.count_if(F.col("taste") == cluster_id) for cluster_id in range(NUM_CLUSTERS)
    ]
    global_popularity = F.col("all_buyers") / (customers.agg(F.count("*")).scalar() + 1)
    scores = (
        join_salted(purchases, customers, "customer_id", ["product_name"], "inner")
        .groupBy("product_name")
        .agg(F.array(*buyer_counts).alias("buyers"), F.count("*").alias("all_buyers"))
        .select(
            "product_name",
            "all_buyers",
            F.posexplode("buyers").alias("taste", "group_buyers"),
        )
        .select(
            "taste",
            "product_name",
            (F.col("group_buyers") + global_popularity).alias("score"),
        )
    )
    ranked_products = (
        OrderedGroups.of(scores, ["taste"], [F.desc("score"), "product_name"])
        .with_rank("rank")
        .rows
    )

    # A customer who bought n products needs only the cluster's top n + ``top_k`` as candidates.
    # A walk-in customer account covers most of the catalogue, so split the ranks into chunks to avoid skew.
    max_rank = F.col("products") + top_k
    first_rank = F.col("first_rank")
    rank_chunks = customers.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW)))
    )
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return (
        rank_chunks.repartition("customer_id", "first_rank")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    first_rank, F.least(first_rank + RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
        .join(ranked_products, ["taste", "rank"])
        .join(purchases, ["customer_id", "product_name"], "left_anti")
        .select("customer_id", position.alias("position"), "product_name", "score")
        .filter(F.col("position") <= top_k)
    )


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Cluster customers with spherical k-means on hashed TF-IDF vectors.

    Returns each customer's product count (``products``) and cluster ID (``taste``).
    """
    # Hash before collect_set to bound the array size, even for a customer who has bought every product.
    hash_bucket = F.pmod(F.xxhash64("product_name"), NUM_HASH_FEATURES)
    profiles = purchases.groupBy("customer_id").agg(
        F.collect_set(hash_bucket).alias("slots"), F.count("*").alias("products")
    )
    profiles = in_fixed_layout(profiles, "customer_id")
    if profiles.isEmpty():
        return profiles.select("customer_id", "products", F.lit(0).alias("taste"))

    hashing_tf = HashingTF(
        inputCol="slots", outputCol="counts", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    # Add an empty profile to keep every IDF weight positive. Cosine distance is undefined for a zero vector.
    empty_profile = purchases.sparkSession.range(0, 1, 1, 1).select(
        F.array().cast("array<bigint>")
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(profiles.select("slots").union(empty_profile))
    )
    vectors = idf_model.transform(hashing_tf.transform(profiles))
    kmeans = KMeans(
        k=NUM_CLUSTERS,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
        seed=SEED,
        predictionCol="taste",
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select("customer_id", "products", "taste")
    )
