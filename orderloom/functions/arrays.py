"""Array expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return a sorted array of the names whose SQL condition is true for the row."""
    entries = ", ".join(
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return F.array_compact(F.expr(f"array({entries})"))
