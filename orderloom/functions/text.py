"""String column helpers, with support for the Unicode whitespace that Spark's ``trim`` ignores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_present(column_name: str) -> Column:
    """Check that the column is neither null nor empty, in a form that supports Parquet predicate pushdown."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern`` or the given capture group, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)
