"""Column expressions: measure parsing and report formatting."""

from slicewise.functions.formatting import fixed_text, percent_text
from slicewise.functions.parsing import (
    is_fractional,
    is_unreadable,
    whole_number,
)

__all__ = ["fixed_text", "percent_text", "is_fractional", "is_unreadable", "whole_number"]
