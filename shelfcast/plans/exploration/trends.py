"""Chain-wide sales and transactions over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    month,
    quarter,
    sort_array,
    struct,
    weekday,
    when,
    year,
)

from shelfcast.functions.arrays import ewma_series
from shelfcast.operators.correlation import correlation_matrix
from shelfcast.plans.exploration.tallies import (
    to_partial_aggregates,
    mean_sales,
    merge_aggregates,
)
from shelfcast.plans.features.oil import impute_oil_prices
from shelfcast.sources.tables import Tables

TREND_SPAN = 7
TRAINING_PERIOD = (date(2013, 1, 1), date(2017, 8, 15))


def compute_daily_means(
    aggregates_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Compute ``n_values`` and ``daily_mean`` per ``measure`` ('sales' or 'transactions') and date with data."""
    daily_sales_df = merge_aggregates(aggregates_df, "date").select(
        lit("sales"), "date", "n_values", mean_sales()
    )
    daily_transactions_df = transactions_df.groupBy("date").agg(
        count("transactions"), avg("transactions")
    )
    combined_df = daily_sales_df.union(
        daily_transactions_df.select(lit("transactions"), "*")
    )
    return combined_df.toDF("measure", "date", "n_values", "daily_mean").filter(
        col("n_values") > 0
    )


def compute_ewma_trends(daily_means_df: DataFrame, span: int = TREND_SPAN) -> DataFrame:
    """Add the EWMA of the daily means. Each measure is collected into an array with one element per date."""
    daily_series = sort_array(collect_list(struct("date", "n_values", "daily_mean")))
    return (
        daily_means_df.groupBy("measure")
        .agg(daily_series.alias("day"))
        .withColumn("smoothed", ewma_series("day.daily_mean", span))
        .select("measure", inline(arrays_zip("day", "smoothed")))
        .select("measure", "day.*", "smoothed")
    )


def compute_calendar_profiles(daily_means_df: DataFrame) -> DataFrame:
    """Average the daily means by weekday (1 is Monday), month, quarter and year."""
    periods = {
        "day_of_week": weekday("date") + 1,
        "month": month("date"),
        "quarter": quarter("date"),
        "year": year("date"),
    }
    return (
        daily_means_df.withColumns(periods)
        .unpivot(["measure", "daily_mean"], list(periods), "grain", "period")
        .groupBy("measure", "grain", "period")
        .agg(count("*").alias("n_days"), avg("daily_mean").alias("mean_value"))
    )


def compute_oil_correlation(daily_means_df: DataFrame, oil_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the imputed oil price and the daily means over oil trading days."""
    measures = ["sales", "transactions"]
    pivot_columns = [
        F.max(when(col("measure") == name, col("daily_mean"))).alias(name)
        for name in measures
    ]
    daily_df = impute_oil_prices(oil_df).join(
        daily_means_df.groupBy("date").agg(*pivot_columns), "date", "left"
    )
    return correlation_matrix(daily_df, ["dcoilwtico", *measures])


def compute_holiday_sales(
    aggregates_df: DataFrame,
    holidays_df: DataFrame,
    period: tuple[date, date] = TRAINING_PERIOD,
) -> DataFrame:
    """Join chain-wide daily mean sales onto each holiday or event in ``period`` that has a non-null type."""
    events_df = holidays_df.filter(
        col("date").between(*period) & isnotnull("holiday_type")
    )
    daily_sales_df = merge_aggregates(
        aggregates_df.join(events_df, "date", "left_semi"), "date"
    )
    return events_df.join(daily_sales_df.select("date", mean_sales()), "date", "left")


def _load_daily_means(tables: Tables) -> DataFrame:
    return compute_daily_means(to_partial_aggregates(tables.train), tables.transactions)


def daily_trends(
    spark: SparkSession, data_dir: str, span: int = TREND_SPAN
) -> DataFrame:
    """Return daily mean sales and transactions with their EWMA trend (weekly span by default)."""
    return compute_ewma_trends(_load_daily_means(Tables(spark, data_dir)), span)


def calendar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales and transactions by weekday, month, quarter and year, weighting all dates equally."""
    return compute_calendar_profiles(_load_daily_means(Tables(spark, data_dir)))


def oil_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of oil price, daily mean sales and daily mean transactions."""
    tables = Tables(spark, data_dir)
    return compute_oil_correlation(_load_daily_means(tables), tables.oil)


def holiday_sales_impact(
    spark: SparkSession,
    data_dir: str,
    first: date = TRAINING_PERIOD[0],
    last: date = TRAINING_PERIOD[1],
) -> DataFrame:
    """Return chain-wide mean sales for each holiday and event in the date range (the training period by default)."""
    tables = Tables(spark, data_dir)
    return compute_holiday_sales(
        to_partial_aggregates(tables.train), tables.holidays, (first, last)
    )
