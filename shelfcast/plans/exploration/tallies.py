"""Additive partial aggregates of sales, used by the exploratory queries.

A partial aggregate holds a row count (``n_rows``), a non-null sales count (``n_values``) and a sales sum
(``total_sales``). These can be rolled up from single rows along any key, so each query can pre-aggregate
before joining, and the full report can start from store-day totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from shelfcast.functions.numbers import zero_if_null
from shelfcast.plans.features.holidays import with_copy_count

_AGGREGATE_COLUMNS = ["n_rows", "n_values", "total_sales"]


def to_partial_aggregates(sales_df: DataFrame) -> DataFrame:
    """Convert each sales row to a single-row partial aggregate."""
    non_null_count = isnotnull("sales").cast("long")
    return sales_df.withColumns(
        {
            "n_rows": lit(1),
            "n_values": non_null_count,
            "total_sales": zero_if_null("sales"),
        }
    )


def merge_aggregates(aggregates_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the partial aggregates, grouped by ``keys``."""
    return aggregates_df.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in _AGGREGATE_COLUMNS]
    )


def weight_by_copies(aggregates_df: DataFrame) -> DataFrame:
    """Multiply each partial aggregate by its ``copies`` column, then drop that column."""
    return aggregates_df.withColumns(
        {measure: col(measure) * col("copies") for measure in _AGGREGATE_COLUMNS}
    ).drop("copies")


def weight_by_holiday_copies(
    aggregates_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Weight partial aggregates by the holiday join fan-out of their date, to match the merged table."""
    return weight_by_copies(with_copy_count(aggregates_df, holidays_df))


def mean_sales() -> Column:
    """Return the mean of a partial aggregate's non-null sales, or null if there are none."""
    return try_divide("total_sales", "n_values").alias("mean_sales")
