"""Expressions over arrays that hold one value per day, oldest first."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    concat,
    lit,
    try_element_at,
)


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite values. Unlike ``forall``, supports codegen."""
    # array_contains returns null rather than false if the array has no NaN but contains a null.
    has_no_nan = ~array_contains(values, math.nan)
    return coalesce(
        has_no_nan & (array_min(values) > -math.inf) & (array_max(values) < math.inf),
        lit(False),
    )


def last_n_days(values: Column | str, days: int) -> Column:
    """Return the last ``days`` elements. The array must have at least that many."""
    return F.slice(values, -days, days)


def trailing_mean(values: Column | str, days: int) -> Column:
    return array_sum(last_n_days(values, days)) / days


def ewma_step(prev_ewma: Column, value: Column, span: int) -> Column:
    """Update an exponentially weighted moving average (EWMA). A null ``prev_ewma`` initializes it to ``value``."""
    alpha = 2 / (span + 1)
    return coalesce((1 - alpha) * prev_ewma + alpha * value, value)


def ewma_last(values: Column | str, span: int) -> Column:
    """Return the EWMA at the last element."""
    return aggregate(
        values, lit(None).cast("double"), lambda acc, x: ewma_step(acc, x, span)
    )


def ewma_series(values: Column | str, span: int) -> Column:
    """Return an array of the EWMA at every element."""

    def append_next(acc: Column, value: Column) -> Column:
        return concat(acc, array(ewma_step(try_element_at(acc, lit(-1)), value, span)))

    return aggregate(values, array().cast("array<double>"), append_next)
