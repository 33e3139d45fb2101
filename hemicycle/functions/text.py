"""Text clean-up and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_unicode_space(text: Column) -> Column:
    """Remove all leading and trailing Unicode white space (tabs, newlines, NBSP...)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only; other white space stays."""
    return F.btrim(text, F.lit(" "))


def base_name(path: Column) -> Column:
    """Part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def to_int(text: Column) -> Column:
    """Text digits to int; anything else gives null."""
    return text.try_cast("int")


def percent_one_decimal(ratio: Column) -> Column:
    """``ratio * 100`` with exactly one decimal, half-even from the exact double.

    ``format_number`` rounds the exact binary value half-even and adds
    grouping commas above 999, which ratios in [0, 1] never reach.
    """
    return F.concat(F.regexp_replace(F.format_number(ratio * 100, 1), ",", ""), F.lit("%"))
