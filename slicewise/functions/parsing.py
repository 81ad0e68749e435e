"""Reading measures that arrive as free text.

Feeds deliver yardage as text: whole numbers, but also padded values,
fractions, exponent forms and junk.  A value is a decimal number with an
optional sign, fraction and exponent, surrounded by optional white space;
anything else (including NaN and infinity spellings, which Spark's own cast
would accept) is unreadable.  Readable values are truncated toward zero;
unreadable and NULL values become 0.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.  Conformance parses with casts (about twice as
fast as a regular expression per value); the audit, whose job is to classify
texts, uses the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number, optionally signed, with optional fraction and exponent.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def number_text(text: Column) -> Column:
    """The trimmed number text, or '' when the text is not a decimal number."""
    return F.regexp_extract(text, DECIMAL_PATTERN, 1)


def whole_number(value: Column, data_type: T.DataType) -> Column:
    """Conform one measure to a long: parse, truncate toward zero, 0 if missing.

    ``data_type`` is the input column's type; integer inputs skip the text
    path, fractional inputs are truncated, text inputs are parsed.
    """
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        parsed = value.cast("bigint")
    elif isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        parsed = value.try_cast("bigint")
    else:
        text = value.cast("string")
        # Casts trim surrounding white space and reject NaN, infinity and type
        # suffixes.  Whole numbers go straight to a long; other decimal forms
        # (fractions, exponents) through an exact decimal, truncated toward zero.
        # Non-ASCII text (such as non-Latin digits) is not a decimal number.
        # A fraction is cut from the text, since a decimal would round a long one up.
        exact = text.try_cast("decimal(38,18)")
        whole = F.when(
            exact.isNotNull() & ~text.contains("e") & ~text.contains("E"),
            F.coalesce(F.substring_index(text, ".", 1).try_cast("bigint"), F.lit(0).cast("bigint")),
        )
        parsed = F.when(
            F.length(text) == F.octet_length(text),
            F.coalesce(text.try_cast("bigint"), whole, exact.try_cast("bigint")),
        )
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def is_unreadable(text: Column) -> Column:
    """True for a non-NULL text that is not a decimal number."""
    return text.isNotNull() & ~text.rlike(DECIMAL_PATTERN)


def is_fractional(text: Column) -> Column:
    """True for a readable text whose value is not a whole number ('12.7', not '87.0')."""
    number = number_text(text)
    value = number.try_cast("double")
    # Every double of magnitude 2**53 or more (infinity included) is whole.
    in_range = F.abs(value) < F.lit(float(2**53))
    # Without an exponent the digits after the point decide, however many there are.
    by_digits = number.rlike(r"\.[0-9]*[1-9]")
    by_value = in_range & (value != F.floor(value))
    return text.rlike(DECIMAL_PATTERN) & F.when(number.rlike("[eE]"), by_value).otherwise(by_digits)
