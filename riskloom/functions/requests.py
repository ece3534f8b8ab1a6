"""Checks on scoring-request bodies: presence, type and range of the four features.

Each field is read as its raw JSON text, so a number and a string holding a
number are treated alike, and anything else (a boolean, an object, ``''`` or
``'two'``) fails.  Counts must be whole and at least 0; the mean amount must
be at least 0 and the max amount above 0.  NaN fails everywhere; infinity
passes for the amounts.  There is no cross-field check.  Whole numbers keep all their
digits, also beyond what a double can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FEATURE_COLUMNS

COUNT_FIELDS = ("transaction_count_1m", "fraud_count_1m")

# A decimal number, optionally signed, with optional fraction and exponent;
# the non-finite tokens (which the JSON reader renders in quotes) are let
# through here and judged by the range checks.
NUMBER_TEXT = r'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^"?[+-]?(NaN|Infinity)"?$'

# The four fields as raw text.
BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEATURE_COLUMNS])


def as_number(text: Column) -> Column:
    """The field's value as a double, or null when it is not a number."""
    return F.when(text.rlike(NUMBER_TEXT), F.trim(F.regexp_replace(text, '"', "")).try_cast("double"))


def as_count(text: Column, number: Column) -> Column:
    """A valid count as a 64-bit integer; ``number`` is :func:`as_number` of its text."""
    return F.coalesce(F.trim(F.regexp_replace(text, r"\.0*\s*$", "")).try_cast("bigint"), number.try_cast("bigint"))


def field_ok(name: str, value: Column) -> Column:
    """Whether a converted field value passes its type and range rule."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    if name in COUNT_FIELDS:
        return (value.isNotNull() & finite & (value == F.floor(value)) & (value >= 0)
                & (value < F.lit(9.2e18)))
    if name == "avg_amount_1m":
        return value.isNotNull() & ~F.isnan(value) & (value >= 0)
    return value.isNotNull() & ~F.isnan(value) & (value > 0)
