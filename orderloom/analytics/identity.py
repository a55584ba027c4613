"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import trim_whitespace
from orderloom.operators.components import connected_components
from orderloom.operators.joins import with_group_aggregates

PHONE_DIGITS = 10


def customer_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster customers transitively linked by email or phone, using the lowest customer ID as the cluster ID.

    Emails are trimmed and lowercased. Phone numbers are matched on their last ten digits.
    """
    email = F.lower(trim_whitespace("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email_key = F.when(email.contains("@"), email)
    phone_key = F.when(
        F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))
    )
    keys = contacts.select(
        F.col("customer_id").alias("high"),
        F.explode(F.array(email_key, phone_key)).alias("key"),
    )
    keys = keys.filter(F.isnotnull("key"))

    # Linking to the lowest ID per key needs only one edge per customer, even for a hot key like a help-desk address.
    edges = with_group_aggregates(keys, ["key"], ["high"], low=F.min("high"))
    roots = connected_components(edges.select("high", "low")).toDF(
        "customer_id", "root"
    )

    members = contacts.join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("cluster_id")
    )
    clusters = with_group_aggregates(
        members, ["cluster_id"], ["customer_id"], cluster_size=F.count("*")
    )
    return clusters.select("customer_id", "cluster_id", "cluster_size")
