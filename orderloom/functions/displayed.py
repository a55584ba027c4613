"""Parsers for line item fields in the format displayed on a page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import (
    WHITE_SPACE,
    first_match,
    null_if_empty,
    trim_whitespace,
)
from orderloom.schemas import MONEY

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NON_ZERO_INTEGER = r"[+-]?0*+\d++"


def _trim_and_validate(text: Column, pattern: str) -> Column:
    """Return the trimmed ``text`` if it matches ``pattern``, otherwise null."""
    return first_match(text, rf"\A[{WHITE_SPACE}]*+({pattern})[{WHITE_SPACE}]*+\z", 1)


def money(text: Column) -> Column:
    """Parse an amount such as ``$1,200.50``, rounding to cents half away from zero.

    Returns 0.00 for missing or unparseable text, and null on overflow.
    """
    number = _trim_and_validate(
        F.replace(F.replace(text, F.lit("$")), F.lit(",")), _NUMBER
    )
    # Check the magnitude as a double first, since a decimal cast would expand a huge exponent digit by digit.
    magnitude_bucket = F.width_bucket(
        F.abs(number.try_cast("double")), F.lit(1e-3), F.lit(1e9), 1
    )
    return F.array(F.lit("0"), number, F.lit(None))[
        F.coalesce(magnitude_bucket, F.lit(0))
    ].try_cast(MONEY)


def is_non_zero_integer(text: Column) -> Column:
    """Check whether ``text`` is a non-zero integer."""
    return _trim_and_validate(text, _NON_ZERO_INTEGER).isNotNull()


def quantity(text: Column) -> Column:
    """Parse a quantity, defaulting to 1 if ``text`` is not a non-zero integer; return null on overflow."""
    return F.coalesce(_trim_and_validate(text, _NON_ZERO_INTEGER), F.lit("1")).try_cast(
        "int"
    )


def brand(text: Column) -> Column:
    """Extract the brand from a byline such as ``by Acme``; return null if the byline is blank.

    Every ``"by "`` is removed, even inside a word: ``by Tolby Fields`` becomes ``TolFields``. Stored line items
    already use these values, so a stricter rule would split those brands in the reports.
    """
    return trim_whitespace(
        F.replace(null_if_empty(trim_whitespace(text)), F.lit("by "))
    )
