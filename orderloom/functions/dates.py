"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MONTH_DAY_YEAR = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    )


def month_of(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of the month."""
    return F.trunc(date, "month")


def month_day_year(text: Column) -> Column:
    """Parse a month/day/year date such as ``4/1/2026`` or ``04/01/2026``; return null if it is invalid."""
    iso_date = F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return F.when(text.rlike(_MONTH_DAY_YEAR), iso_date.try_cast("date"))
