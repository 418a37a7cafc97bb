"""Enrich the sales rows with the other source tables and audit join coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    pmod,
    unix_date,
    when,
)

from shelfcast.columns import (
    HOLIDAY_ATTRIBUTES,
    SERIES_KEYS,
    STORE_ATTRIBUTES,
    STORE_DAY_KEYS,
    DAYS_PER_WEEK,
)
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.daily_arrays import DailyAggregation
from shelfcast.operators.distinct_days import count_distinct_days
from shelfcast.operators.skew import skew_aware_join
from shelfcast.plans.features.holidays import with_copy_count, with_holiday_copies
from shelfcast.plans.features.oil import with_oil_price
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import Tables

ENRICHED_COLUMNS = [
    *(
        "split",
        "id",
        "copy_no",
        "date",
        *SERIES_KEYS,
        "sales",
        "onpromotion",
        "dcoilwtico",
    ),
    *STORE_ATTRIBUTES,
    *HOLIDAY_ATTRIBUTES,
    "transactions",
]


def _week() -> Column:
    return floor(unix_date("date") / DAYS_PER_WEEK).alias("week")


def _day_index_in_week() -> Column:
    return pmod(unix_date("date"), DAYS_PER_WEEK)


def build_weekly_transactions(transactions_df: DataFrame) -> DataFrame:
    """Build a seven-day ``transactions`` array (0 if missing) per store and ``week``, counted from 1970-01-01."""
    daily_counts = DailyAggregation(F.max, col("transactions")).of_week(
        _day_index_in_week()
    )
    return transactions_df.groupBy("store_nbr", _week()).agg(
        daily_counts.alias("transactions")
    )


def join_weekly_transactions(
    df: DataFrame, weekly_transactions_df: DataFrame
) -> DataFrame:
    """Add each store-day's ``transactions`` from the output of ``build_weekly_transactions``."""
    joined_df = skew_aware_join(
        df.select("*", _week()), weekly_transactions_df, ["store_nbr", "week"], "left"
    )
    return joined_df.select(
        *df.columns,
        zero_if_null(col("transactions")[_day_index_in_week()]).alias("transactions")
    )


def with_transactions(df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Add each store-day's ``transactions``, or 0 if missing. ``transactions_df`` may contain duplicates.

    Aggregating to one row per store and week before the join deduplicates it and moves a seventh as many rows.
    """
    return join_weekly_transactions(df, build_weekly_transactions(transactions_df))


def sales_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table: all train and test rows joined with oil prices, stores, holidays and transactions."""
    tables = Tables(spark, data_dir)
    # Run the joins that may shuffle first, while the rows are still narrow.
    enriched_df = with_transactions(tables.sales, tables.receipts).join(
        tables.stores, "store_nbr", "left"
    )
    return with_holiday_copies(
        with_oil_price(enriched_df, tables.oil), tables.holidays
    ).select(*ENRICHED_COLUMNS)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per split, the rows that the enrichment joins would duplicate or leave unmatched."""
    tables = Tables(spark, data_dir)
    store_days_df = tables.sales.groupBy("split", *STORE_DAY_KEYS).agg(
        count("*").alias("rows"), count_if(isnull("onpromotion")).alias("unplanned")
    )
    joined_df = (
        with_copy_count(store_days_df, tables.holidays)
        .join(tables.transactions, STORE_DAY_KEYS, "left")
        .join(
            tables.stores.select("store_nbr", lit(True).alias("listed")),
            "store_nbr",
            "left",
        )
        .join(tables.oil.withColumn("traded", lit(True)), "date", "left")
    )
    row_count = col("rows")
    metrics = {
        "n_rows": row_count,
        "n_merged_rows": row_count * col("copies"),
        "n_no_oil_row": when(isnull("traded"), row_count),
        "n_null_oil": when(col("traded") & isnull("dcoilwtico"), row_count),
        "n_unlisted_store": when(isnull("listed"), row_count),
        "n_no_transactions": when(isnull("transactions"), row_count),
        "n_null_onpromotion": col("unplanned"),
    }
    audit_df = joined_df.groupBy("split").agg(
        *[F.sum(metric).alias(name) for name, metric in metrics.items()]
    )
    key_counts_df = (
        count_distinct_days(tables.sales, ["split", *SERIES_KEYS])
        .groupBy("split")
        .agg(F.sum("n_days").alias("n_keys"))
    )
    audit_df = (
        audit_df.join(key_counts_df, "split")
        .withColumn("n_repeated_keys", col("n_rows") - col("n_keys"))
        .drop("n_keys")
    )
    return (
        create_small_df(spark, [["train"], ["test"]], "split string")
        .join(audit_df, "split", "left")
        .fillna(0)
    )
