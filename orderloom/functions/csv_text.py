"""Strict RFC 4180 parsing of whole CSV files stored in a string column.

Spark's CSV reader tolerates malformed quoting and ragged rows and expects the same header in all files. Here each
file has its own header and must be validated strictly. All patterns are possessive, so they run in linear time
and constant stack space regardless of file or cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderloom.schemas import DATE, TIMESTAMP, INT, MONEY

_CELL = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_LINE = r'(?:"[^"]*+"?+|[^"\r\n]++)++'

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN}[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d++)?{_TIMEZONE_PATTERN}?",
    INT: r"[+-]?\d++",
    MONEY: r"[+-]?(?:\d++\.?\d*+|\.\d++)",
}


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split ``text`` into non-empty lines, preserving line breaks inside quotes."""
    return F.regexp_extract_all(text, F.lit(_LINE), 0)


def split_cells(line: Column) -> Column:
    """Split a well-formed line into unquoted cells."""

    def unquote(cell: Column) -> Column:
        inner = F.substring(cell, 2, F.length(cell) - 2)
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1),
        unquote,
    )


def is_well_formed(text: Column, column_count: Column) -> Column:
    """Check that all quoting is valid and every non-empty line has ``column_count`` cells."""
    pattern_template = (
        rf"\A(?:\r?\n)*+(?:{_CELL}(?:,{_CELL}){{%d}}+(?:(?:\r?\n)++|\z))*+\z"
    )
    return F.rlike(text, F.format_string(pattern_template, column_count - 1))


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse ``cell`` as a date, timestamp, integer or amount; return null if it is malformed or out of range.

    Timestamps without a time zone are interpreted as UTC.
    """
    has_valid_format = cell.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type == TIMESTAMP:
        cell = F.when(cell.rlike(rf"{_TIMEZONE_PATTERN}\z"), cell).otherwise(
            F.concat(cell, F.lit("Z"))
        )
    return F.when(has_valid_format, cell.try_cast(data_type))
