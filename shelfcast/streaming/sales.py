"""Streaming aggregations over incoming sales records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_diff,
    inline_outer,
    lit,
    struct,
    try_divide,
    when,
)

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS, STORE_DAY_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.plans.exploration.tallies import (
    to_partial_aggregates,
    mean_sales,
    merge_aggregates,
)
from shelfcast.plans.features.promotions import PROMO_WINDOWS, days_since, promo_date
from shelfcast.sources.keyed_table import KeyedTable, partition_by_month
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables
from shelfcast.streaming.sinks import Pace, store_partition, upsert_stream

_PROMO_STATE_SCHEMA = """
    store_nbr bigint, family string, last_date date, promo_sum_7d bigint, promo_sum_30d bigint, last_promo_date date,
    days_since_last_promo int, recent_days array<struct<date date, onpromotion bigint>>
"""


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the row count, total sales and mean sales per date across all stores, including late-arriving records."""
    sales = Tables(spark, data_dir).stream("sales_train", pace.files_per_batch)
    daily_sales = merge_aggregates(to_partial_aggregates(sales), "date").select(
        "*", mean_sales()
    )
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "daily_sales",
        ["date"],
        daily_sales.schema,
    )
    return upsert_stream(table, daily_sales, pace)


def stream_sales_traffic_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain sales, transactions and their ratio per store and date, regardless of which input arrives first.

    The two streams are unioned into one aggregation. This keeps one state row per store and date, whereas a
    stream-stream join would buffer every sales record.
    """
    tables = Tables(spark, data_dir)
    sales, transactions = (
        tables.stream(name, pace.files_per_batch)
        for name in ("sales_train", "store_transactions")
    )
    daily_store_metrics = (
        sales.unionByName(transactions, allowMissingColumns=True)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            count("id").alias("bookings"),
            zero_if_null(F.sum("sales")).alias("total_sales"),
            F.max("transactions").alias("transactions"),
        )
        .filter(col("bookings") > 0)
        .drop("bookings")
        .withColumn("sales_per_transaction", try_divide("total_sales", "transactions"))
    )
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "sales_traffic",
        STORE_DAY_KEYS,
        daily_store_metrics.schema,
        partition_by_month(),
    )
    return upsert_stream(table, daily_store_metrics, pace)


def update_promo_state(state: DataFrame, sales: DataFrame) -> DataFrame:
    """Merge new ``sales`` records, which may have any date, into the per-series promotion state.

    Each series retains daily sums only for the days with promotions within its last 30 days. Its last date never
    decreases, so older days can be safely evicted.
    """
    state_rows = state.select(
        *SERIES_KEYS, "last_date", "last_promo_date", inline_outer("recent_days")
    )
    date_cols = {"last_date": col("date"), "last_promo_date": promo_date()}
    new_rows = sales.withColumns(
        {**date_cols, "date": when(col("onpromotion") != 0, col("date"))}
    )
    max_date_exprs = [F.max(name).alias(name) for name in date_cols]
    merged_state = (
        state_rows.unionByName(new_rows.select(*state_rows.columns))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.sum("onpromotion").alias("onpromotion"), *max_date_exprs)
        .groupBy(*SERIES_KEYS)
        .agg(collect_list(struct("date", "onpromotion")).alias("days"), *max_date_exprs)
    )

    def filter_recent_days(window_days: int) -> Column:
        return F.filter(
            "days", lambda day: date_diff("last_date", day.date) < window_days
        )

    promo_sums = {
        f"promo_sum_{window_days}d": aggregate(
            filter_recent_days(window_days),
            lit(0).cast("long"),
            lambda acc, day: acc + day.onpromotion,
        )
        for window_days in PROMO_WINDOWS
    }
    days_since_promo = days_since("last_promo_date", "last_date")
    return merged_state.withColumns(
        {
            **promo_sums,
            "days_since_last_promo": days_since_promo,
            "recent_days": filter_recent_days(max(PROMO_WINDOWS)),
        }
    )


def stream_promo_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest promotion features of each series for use in the next forecast.

    Each micro-batch reads state only from the store partitions for which it has sales records.
    """
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "promo_state",
        SERIES_KEYS,
        _PROMO_STATE_SCHEMA,
        store_partition(),
    )

    def compute_state_updates(batch_df: DataFrame, _: int) -> DataFrame:
        return update_promo_state(
            table.read(matching=batch_df.select(*SERIES_KEYS).distinct()), batch_df
        )

    sales = (
        Tables(spark, data_dir)
        .stream("sales_train", pace.files_per_batch)
        .select(*SERIES_DAY_KEYS, "onpromotion")
    )
    return upsert_stream(table, sales, pace, compute_state_updates).drop("recent_days")
