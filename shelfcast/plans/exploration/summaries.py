"""Exact and approximate summary statistics for the dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    format_string,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.quantiles import compute_value_counts, with_quantiles
from shelfcast.plans.features.oil import impute_oil_prices
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import Tables

REPORTED_PERCENTILES = [25, 50, 75, 95, 99]

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of 0.6%.
SKETCH_BITS = 15


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, exact median and sample stddev of sales, transactions and oil price, plus total sales."""
    tables = Tables(spark, data_dir)
    sources = {
        "sales": tables.train,
        "transactions": tables.transactions,
        "dcoilwtico": impute_oil_prices(tables.oil),
    }
    sales_df, transactions_df, prices_df = (
        df.select(lit(name).alias("measure"), col(name).cast("double").alias("value"))
        for name, df in sources.items()
    )
    value_counts_df = compute_value_counts(
        sales_df.union(transactions_df).union(prices_df), ["measure"], "value"
    )

    # Center on the median for numerical stability: it is always within one standard deviation of the mean.
    n = col("n")
    weight = col("weight")
    deviation = col("value") - col("median")
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - F.sum(weight * deviation) ** 2 / n
    )
    stats_df = (
        with_quantiles(value_counts_df, ["measure"], "value", {"median": 0.5}, "weight")
        .groupBy("measure", "n", "median")
        .agg(
            F.sum(weight * col("value")).alias("sum"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
        )
    )
    measures_df = create_small_df(spark, [[name] for name in sources], "measure string")
    return measures_df.join(stats_df, "measure", "left").select(
        "measure",
        zero_if_null(n).alias("n"),
        (col("sum") / n).alias("mean"),
        "median",
        "std",
        when(col("measure") == "sales", zero_if_null("sum")).alias("total"),
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the dataset's row, store, city, state, family and day counts."""
    tables = Tables(spark, data_dir)
    store_stats = struct(
        count("*").alias("n_stores"),
        count_distinct("city").alias("n_cities"),
        count_distinct("state").alias("n_states"),
        sort_array(collect_set("store_type")).alias("store_types"),
    )
    # One row per store, per family and per date; none of these columns is ever null in the sales data.
    group_counts_df = tables.train.groupingSets(
        [["store_nbr"], ["family"], ["date"]], *SERIES_KEYS, "date"
    ).count()
    train_stats_df = group_counts_df.agg(
        zero_if_null(F.sum(when(isnotnull("date"), col("count")))).alias(
            "n_train_rows"
        ),
        count("store_nbr").alias("n_selling_stores"),
        count("family").alias("n_families"),
        count("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    subqueries = {
        "n_test_rows": tables.test.agg(count("*")).scalar(),
        "register": tables.stores.agg(store_stats).scalar(),
    }
    return train_stats_df.withColumns(subqueries).select(
        "n_train_rows", "n_test_rows", "register.*", *train_stats_df.columns[1:]
    )


def store_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores of each type in the stores table."""
    stores_df = Tables(spark, data_dir).stores.dropna(subset="store_type")
    return stores_df.groupBy("store_type").agg(count("*").alias("n_stores"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of sales per family and overall, using mergeable sketches."""
    sales_df = Tables(spark, data_dir).train.dropna(subset="sales")
    probabilities = [percentile / 100 for percentile in REPORTED_PERCENTILES]
    is_grand_total = grouping("family") == 1
    rollup_df = sales_df.rollup("family").agg(
        when(is_grand_total, "all").otherwise("family").alias("scope"),
        count("*").alias("n"),
        percentile_approx("sales", probabilities, QUANTILE_ACCURACY).alias("estimate"),
    )
    return (
        rollup_df.withColumn("percentile", lit(REPORTED_PERCENTILES))
        .select("scope", "family", "n", inline(arrays_zip("percentile", "estimate")))
        .select(
            "scope",
            coalesce("family", lit("")).alias("family"),
            "percentile",
            "n",
            "estimate",
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stores, families and series per month and overall (``period`` 'all').

    HyperLogLog sketches are built once per month, then merged to get the overall counts.
    """
    keys_by_metric = {
        "approx_stores": ["store_nbr"],
        "approx_families": ["family"],
        "approx_series": SERIES_KEYS,
    }
    sketches = [
        hll_sketch_agg(xxhash64(*keys), SKETCH_BITS).alias(name)
        for name, keys in keys_by_metric.items()
    ]
    monthly_df = (
        Tables(spark, data_dir)
        .sales.groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("n_rows"), *sketches)
        .select(
            format_string("%04d-%02d", year("month"), month("month")).alias("period"),
            "n_rows",
            *keys_by_metric,
        )
    )
    overall_df = monthly_df.agg(
        lit("all"),
        zero_if_null(F.sum("n_rows")),
        *[hll_union_agg(name) for name in keys_by_metric],
    )
    return monthly_df.union(overall_df).withColumns(
        {name: hll_sketch_estimate(name) for name in keys_by_metric}
    )
