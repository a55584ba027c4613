"""Streaming customer enrichment from sightings that may arrive out of order.

A late sighting can replace the earliest one seen so far in its run, or invalidate writes made by later runs.
The stream therefore stores a baseline snapshot of the contacts and each run's enrichment attempt for every unknown
customer, and recomputes the customers affected by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.concurrency import run_concurrently
from orderloom.operators import contacts
from orderloom.operators.contacts import CONTACT_POLICY
from orderloom.operators.groups import replace_groups, stored_groups
from orderloom.operators.merge import MergePolicy, Upsert, collapse_changes
from orderloom.schemas import CONTACTS, LONG, ORDER_SIGHTINGS, SCHEMAS, TEXT, schema_of
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Publication, Version
from orderloom.streaming.deliveries import Deliveries

BASELINE = "contacts_before_enrichment"
ATTEMPTS = "enrichment_attempts"
WRITES = "enrichment_writes"

_OVERWRITE_POLICY = MergePolicy(
    CONTACTS, CONTACT_POLICY.key, overwrite=(*CONTACT_POLICY.fill, "synced_at")
)


def stream_enrichment(deliveries: Deliveries) -> StreamingQuery:
    """Maintain the contact table, attempting to enrich each unknown customer once per run until an email is found."""
    [sightings] = deliveries.read(ORDER_SIGHTINGS)
    return deliveries.publish(
        "enrichment", _enrich_batch, contacts.successful_visits(sightings)
    )


def _enrich_batch(draft: Publication, visits: DataFrame) -> None:
    if BASELINE not in draft.tables:
        draft.link(BASELINE, SCHEMAS[CONTACTS], draft.folders(CONTACTS))
    baseline = draft.read(BASELINE, near=visits.select("customer_id"))
    attempts = contacts.first_in_each_run(visits).join(
        contacts.known_customers(baseline), "customer_id", "left_anti"
    )
    affected_keys = visits.select("customer_id").distinct()
    attempts = materialize(
        stored_groups(draft, ATTEMPTS, affected_keys, attempts.schema).unionByName(
            attempts
        )
    )

    first_sightings = contacts.first_customer_sighting(attempts, baseline)
    changes = collapse_changes(
        contacts.contact_changes(first_sightings),
        CONTACT_POLICY,
        F.count("*").alias("writes"),
    )
    before = baseline.select(
        "customer_id", F.struct(*CONTACT_POLICY.fill).alias("before")
    )
    fill_exprs = {
        name: F.coalesce(name, f"before.{name}") for name in CONTACT_POLICY.fill
    }
    upsert = Upsert(
        changes.join(before, "customer_id", "left")
        .withColumns(fill_exprs)
        .drop("before"),
        _OVERWRITE_POLICY,
    )
    run_concurrently(
        draft.spark,
        lambda: upsert.write(draft),
        lambda: replace_groups(draft, ATTEMPTS, affected_keys, attempts),
        lambda: replace_groups(
            draft, WRITES, upsert.keys, upsert.rows.select("customer_id", "writes")
        ),
    )


def enriched_customers(version: Version) -> DataFrame:
    """Return each customer's contact details with the number of ``writes`` the stream made to them."""
    writes = version.read(WRITES, schema_of(customer_id=TEXT, writes=LONG))
    return (
        version.read(CONTACTS)
        .drop("id")
        .join(writes, "customer_id", "left")
        .fillna(0, ["writes"])
    )
