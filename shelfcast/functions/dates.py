"""Calendar features derived from a date column."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, get, lit, month, weekday, year

from shelfcast.functions.numbers import indicator

_SATURDAY = 5


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= _SATURDAY


def cyclical(position: Column, period: int) -> tuple[Column, Column]:
    """Encode an integer ``position`` in [0, ``period``] as sine and cosine, so that the cycle wraps around."""
    angles = [2 * math.pi * step / period for step in range(period + 1)]
    lookups = ([trig_fn(angle) for angle in angles] for trig_fn in (math.sin, math.cos))
    sine, cosine = (
        lit([0.0 if abs(value) < 1e-12 else value for value in lookup])
        for lookup in lookups
    )
    return get(sine, position), get(cosine, position)


def calendar_columns(date: Column | str = "date") -> dict[str, Column]:
    """Return date parts (``dayofweek`` is 0 on Monday), a weekend flag and cyclical month and weekday encodings."""
    month_sin, month_cos = cyclical(month(date), 12)
    dow_sin, dow_cos = cyclical(weekday(date), 7)
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "dayofweek": weekday(date),
        "is_weekend": indicator(is_weekend(date)),
        "month_sin": month_sin,
        "month_cos": month_cos,
        "dow_sin": dow_sin,
        "dow_cos": dow_cos,
    }
