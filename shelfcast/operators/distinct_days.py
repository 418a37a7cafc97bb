"""Exact distinct date counts per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    floor,
    lit,
    pmod,
    unix_date,
)


def count_distinct_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact distinct date count ``n_days``, along with its ``first_date`` and ``last_date``.

    ``count_distinct`` would shuffle one row per group and date. This packs 64 dates into one bitmap before the shuffle.
    """
    epoch_day = unix_date("date")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, 64))
    buckets_df = df.groupBy(*keys, floor(epoch_day / 64)).agg(
        bit_count(bit_or(day_bit)).alias("n_days"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    return buckets_df.groupBy(*keys).agg(
        F.sum("n_days").alias("n_days"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
