"""Numeric helper expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, greatest, lit, when


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_negative(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace magnitudes below ``tolerance`` with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_significant(col_name: str) -> Column:
    """Round a column to 12 significant digits.

    The last digits of a distributed sum depend on summation order. Rounding them off lets equal sums compare equal.
    """
    return format_string("%.11e", col_name).try_cast("double")


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate to true if the group has at least two distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)
