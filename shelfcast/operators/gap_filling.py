"""Filling nulls of an ordered sequence from their neighbours.

Each function takes the window partition ``keys`` and the ``order`` column. Without keys the sequence is one
partition, which suits tables of one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    struct,
    try_divide,
    when,
)


def _cumulative_window(keys: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_fill(value: Column, order: str, keys: Sequence[str] = ()) -> Column:
    """The last non-null value up to the row."""
    return last(value, ignorenulls=True).over(_cumulative_window(keys, asc(order)))


def backward_fill(value: Column, order: str, keys: Sequence[str] = ()) -> Column:
    """The first non-null value from the row on."""
    # A frame that ends at the last row is evaluated anew for every row; the reversed order takes one pass.
    return last(value, ignorenulls=True).over(_cumulative_window(keys, desc(order)))


def interpolate(value: Column, position: str, keys: Sequence[str] = ()) -> Column:
    """``value``, a null between known values being interpolated linearly along the column ``position``."""
    known = when(value.isNotNull(), struct(col(position).alias("x"), value.alias("y")))
    left = forward_fill(known, position, keys)
    right = backward_fill(known, position, keys)
    return coalesce(
        value,
        left.y
        + (right.y - left.y) * try_divide(col(position) - left.x, right.x - left.x),
    )
