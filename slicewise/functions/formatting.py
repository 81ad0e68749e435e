"""Number formatting for findings and reports.

``format_number`` with a pattern rounds the exact binary value half to even,
which is how Python's ``format(x, '.2f')`` behaves (0.125 -> '0.12',
0.525 -> '0.53').  ``format_string('%.2f')`` and ``bround`` round the decimal
expansion instead and disagree on such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_text(value: Column, decimals: int) -> Column:
    """``value`` with exactly ``decimals`` decimals and no grouping separators."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", value, F.lit(pattern))


def percent_text(share: Column) -> Column:
    """A share as a whole percent: 0.7333 -> '73%', 0.125 -> '12%'."""
    return F.concat(fixed_text(share * 100, 0), F.lit("%"))


def text_or_none(value: Column) -> Column:
    """A text value as written in findings; a missing value prints as None."""
    return F.coalesce(value.cast("string"), F.lit("None"))
