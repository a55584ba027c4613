"""Detect a run's new settings, pages and records, regardless of arrival order.

An *arrival* is a row of ``run_id``, ``feed`` and ``number`` (a capture ID, a record's ``seq``, or 0 for settings).
Each feed is applied once per run, using all the data that has landed by then.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_group_summaries
from orderloom.scratch import materialize

SETTINGS = "settings"
PAGES = "pages"
RECORDS = "records"


def get_feed_arrivals(df: DataFrame, feed: str, arrival_id: Column) -> DataFrame:
    return df.filter(F.isnotnull("run_id")).select(
        "run_id", F.lit(feed).alias("feed"), arrival_id.alias("number")
    )


def get_ready_arrivals(
    runs: DataFrame, captures: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the arrivals that are ready to apply.

    Pages are deferred until their run's settings land, because they would otherwise all be ignored.
    """
    pages = get_feed_arrivals(captures, PAGES, F.col("capture_id")).join(
        runs, "run_id", "left_semi"
    )
    return pages.union(get_feed_arrivals(records, RECORDS, F.col("seq"))).union(
        get_feed_arrivals(runs, SETTINGS, F.lit(0))
    )


def find_new_arrivals(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Return ``landed`` arrivals not yet ``published``, flagged ``is_late`` if their run's feed was already applied."""
    applied_feeds = published.select(
        "run_id", "feed", F.lit(True).alias("is_late")
    ).distinct()
    return join_group_summaries(
        landed.subtract(published), applied_feeds, ["run_id", "feed"]
    ).fillna(False, ["is_late"])


def filter_affected_runs(
    df: DataFrame, new_arrivals: DataFrame, *feeds: str
) -> DataFrame:
    """Filter ``df`` to the runs with new, on-time arrivals in any of ``feeds``.

    The run IDs are materialized first. Otherwise Spark would estimate their size from ``new_arrivals``, which has
    a row per page and record, and shuffle all of ``df`` before runtime statistics corrected the estimate.
    """
    run_ids = (
        new_arrivals.filter(~F.col("is_late") & F.col("feed").isin(*feeds))
        .select("run_id")
        .distinct()
    )
    return join_group_summaries(df, materialize(run_ids), ["run_id"], "left_semi")
