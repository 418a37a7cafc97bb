"""Relationship between a store's daily sales and its transaction count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    isnotnull,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from shelfcast.columns import STORE_DAY_KEYS
from shelfcast.functions.numbers import has_multiple_values
from shelfcast.plans.exploration.tallies import to_partial_aggregates, merge_aggregates
from shelfcast.sources.tables import Tables


def join_sales_and_transactions(
    aggregates_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Aggregate row count and total sales per store-day, then left join transactions (null if missing)."""
    return (
        merge_aggregates(aggregates_df, *STORE_DAY_KEYS)
        .drop("n_values")
        .join(transactions_df, STORE_DAY_KEYS, "left")
    )


def traffic_line(store_days_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of total sales on transactions, with ``r2``. Undefined statistics are null."""
    y, x = "total_sales", "transactions"
    return store_days_df.filter(isnotnull(x)).agg(
        count("*").alias("n"),
        when(has_multiple_values(x), regr_slope(y, x)).alias("slope"),
        when(has_multiple_values(x), regr_intercept(y, x)).alias("intercept"),
        when(has_multiple_values(x) & has_multiple_values(y), regr_r2(y, x)).alias(
            "r2"
        ),
    )


def store_day_sales_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and transaction count per store-day."""
    tables = Tables(spark, data_dir)
    return join_sales_and_transactions(
        to_partial_aggregates(tables.train), tables.transactions
    )


def sales_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of store-day sales on transaction count."""
    return traffic_line(store_day_sales_traffic(spark, data_dir))
