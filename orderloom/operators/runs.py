"""Resolve each run's date window and order limit, and compute its metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderloom.functions.dates import month_day_year, utc_date
from orderloom.functions.text import is_present, trim_whitespace
from orderloom.operators.contacts import first_customer_sighting, successful_visits
from orderloom.schemas import LONG, schema_of

# Run defaults: the lookback window, and the order limits for windows up to that length and for longer ones.
DEFAULT_DAYS_BACK = 7
DEFAULT_CAP = 1000
LONG_WINDOW_CAP = 5000

RUN_LOG_SCHEMA = schema_of(
    run_id=LONG,
    orders=LONG,
    customers=LONG,
    items=LONG,
    skipped=LONG,
    errors=LONG,
    failed=BooleanType(),
)

_COUNTER_COLUMNS = ("orders", "customers", "items", "errors")


def resolve_run_windows(runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each run's ``mode``, inclusive date window, window length and order limit, then the ``extra_columns``.

    A run with both bounds is a ``backfill``, or ``invalid`` if either cannot be parsed. Otherwise it is
    ``rolling`` and its window ends the day before the run started.
    """
    has_bounds = is_present("start_date") & is_present("end_date")
    run_date = utc_date("started_at")
    rolling_start = F.date_sub(
        run_date, F.coalesce("days_back", F.lit(DEFAULT_DAYS_BACK))
    )
    runs_with_bounds = runs.withColumns(
        {
            "first_day": F.when(
                has_bounds, month_day_year(F.col("start_date"))
            ).otherwise(rolling_start),
            "last_day": F.when(has_bounds, month_day_year(F.col("end_date"))).otherwise(
                F.date_sub(run_date, 1)
            ),
        }
    )
    window_days = F.datediff("last_day", "first_day") + 1
    is_valid = window_days.isNotNull()
    default_cap = F.when(window_days > DEFAULT_DAYS_BACK, LONG_WINDOW_CAP).otherwise(
        DEFAULT_CAP
    )
    return runs_with_bounds.select(
        "run_id",
        F.when(~is_valid, "invalid")
        .when(has_bounds, "backfill")
        .otherwise("rolling")
        .alias("mode"),
        F.when(is_valid, F.col("first_day")).alias("window_start"),
        F.when(is_valid, F.col("last_day")).alias("window_end"),
        window_days.alias("days_back"),
        F.when(is_valid, F.coalesce("max_orders", default_cap)).alias("max_orders"),
        *extra_columns,
    )


def valid_windows(runs: DataFrame, *extra_columns: str) -> DataFrame:
    return resolve_run_windows(runs, *extra_columns).filter(F.col("mode") != "invalid")


def invalid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose date bounds cannot be parsed, with the raw bounds and the ``reason``."""
    config_columns = ("account_name", "started_at", "start_date", "end_date")
    invalid_df = resolve_run_windows(runs, *config_columns).filter(
        F.col("mode") == "invalid"
    )
    return invalid_df.select(
        "run_id", *config_columns, F.lit("unreadable_bounds").alias("reason")
    )


def exceeds_error_threshold(errors_column: str, successes_column: str) -> Column:
    """Check whether there is more than one error for every two successes. An empty run is not a failure."""
    return F.col(errors_column) * 2 > F.col(successes_column)


def aggregate_run_counters(*counter_dfs: DataFrame) -> DataFrame:
    """Sum counters per run. Each input has ``run_id`` and any of ``orders``, ``customers``, ``items`` and ``errors``.

    ``skipped`` counts the orders for which no contact was written.
    """
    combined_df, *remaining_dfs = counter_dfs
    for counter_df in remaining_dfs:
        combined_df = combined_df.unionByName(counter_df, allowMissingColumns=True)
    totals = combined_df.groupBy("run_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTER_COLUMNS)
    )
    return totals.select(
        "run_id",
        "orders",
        "customers",
        "items",
        (F.col("orders") - F.col("customers")).alias("skipped"),
        "errors",
        exceeds_error_threshold("errors", "orders").alias("failed"),
    )


def _visit_counts(sightings: DataFrame) -> DataFrame:
    succeeded = F.isnull("error").cast("long")
    return sightings.select(
        "run_id", "seq", succeeded.alias("orders"), (1 - succeeded).alias("errors")
    ).distinct()


def run_stats(
    sightings: DataFrame, item_sightings: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute the counters and failure flag for each field collector run."""
    item_counts = (
        item_sightings.filter(trim_whitespace("name_text") != "")
        .groupBy("run_id", "seq")
        .agg(F.count_distinct("item_pos").alias("named"))
    )
    visits = _visit_counts(sightings).join(item_counts, ["run_id", "seq"], "left")
    written_contacts = first_customer_sighting(successful_visits(sightings), contacts)
    return aggregate_run_counters(
        visits.select(
            "run_id",
            "orders",
            "errors",
            (F.col("named") * F.col("orders")).alias("items"),
        ),
        written_contacts.select("run_id", F.lit(1).alias("customers")),
    )


def run_health(sightings: DataFrame) -> DataFrame:
    """Compute each collector run's error rate and failure flag using only its visits."""
    totals = (
        _visit_counts(sightings)
        .groupBy("run_id")
        .agg(F.sum("orders").alias("orders"), F.sum("errors").alias("errors"))
    )
    error_rate = F.col("errors") / (F.col("orders") + F.col("errors"))
    return totals.withColumns(
        {
            "error_share": error_rate,
            "failed": exceeds_error_threshold("errors", "orders"),
        }
    )
