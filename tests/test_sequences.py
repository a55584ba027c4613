"""Test that sliced windows match standard window functions while splitting skewed groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_skewed_groups, join_group_summaries
from orderloom.operators.sequences import OrderedGroups, with_global_row_number
from tests.support import assert_rows_equal, spark_settings

NUM_ROWS = 2_000


@pytest.fixture
def rows(cluster_like):
    """Skewed DataFrame where most keys are null. ``note`` is sparse enough to be all null in some slices."""
    id_col = F.col("id")
    return cluster_like.range(NUM_ROWS).select(
        "id",
        F.when(id_col % 5 == 0, id_col % 7).alias("key"),
        F.xxhash64("id").alias("turn"),
        (id_col % 11 - 3).alias("amount"),
        F.when(id_col % 800 == 1, id_col).alias("note"),
    )


def test_skewed_group_is_split_into_slices(rows):
    sliced_df = OrderedGroups.of(rows, ["key"], ["turn"]).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 0.4 * NUM_ROWS
    )


def test_running_totals_and_previous_values_match_window_functions(rows):
    groups = OrderedGroups.of(rows, ["key"], ["turn"]).with_previous(
        "before", F.col("note")
    )
    result_df = groups.with_totals(
        total=F.col("amount"), noted=F.isnotnull("before").cast("int")
    ).rows

    window = Window.partitionBy("key").orderBy("turn")
    previous_note = F.last("note", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        "total": F.sum("amount").over(window),
        "noted": F.count("before").over(window),
    }
    assert_rows_equal(
        result_df, rows.withColumn("before", previous_note).withColumns(running_totals)
    )


def test_ties_share_a_rank(rows):
    result_df = (
        OrderedGroups.of(rows, ["key"], [F.desc("amount")]).with_rank("rank").rows
    )
    assert_rows_equal(
        result_df,
        rows.withColumn(
            "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("amount")))
        ),
    )


def test_global_row_number_matches_window_function(rows):
    sort_keys = [F.desc_nulls_first("key"), "turn"]
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.orderBy(sort_keys))
    )
    assert_rows_equal(with_global_row_number(rows, sort_keys, "number"), expected_df)
    assert with_global_row_number(rows.filter("id < 0"), sort_keys, "number").isEmpty()


def test_group_summary_join_supports_aqe_skew_handling(cluster_like):
    df = cluster_like.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).alias("key"), F.rand(1)
    )
    joined_df = join_group_summaries(df, df.groupBy("key").count(), ["key"])
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(cluster_like, low_threshold_conf):
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_does_not_drop_or_duplicate_matches(spark):
    members_df = spark.range(300).select(
        F.lit("group").alias("key"), F.lit(300).alias("size"), "id"
    )
    joined_df = join_skewed_groups(
        members_df, members_df.withColumnRenamed("id", "other"), "key", "size"
    )
    assert joined_df.count() == joined_df.distinct().count() == 300 * 300
