"""Comma-separated payload fields, split the way Java's ``String.split`` does.

Java drops empty fields at the end of a split, so ``S,35,`` has two fields.
Trailing commas are stripped before splitting to match; quotes mean nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column, limit: int = -1) -> Column:
    """Split ``value`` at commas after dropping trailing empty fields.

    With a positive ``limit`` the last element holds the unsplit rest, which
    keeps long trailing junk from being cut into many pieces.
    """
    return F.split(F.rtrim(value, F.lit(",")), ",", limit)


def field(fields: Column, index: int) -> Column:
    """The field at 0-based ``index``, or null when there are fewer fields."""
    return F.get(fields, index)


def field_count(fields: Column) -> Column:
    """Number of fields; an empty value (after stripping commas) has one."""
    return F.size(fields)
