"""Distributions of the engineered training features and their relationship to sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, map_from_arrays, nullif

from shelfcast.columns import CYCLICAL_FEATURES
from shelfcast.functions.numbers import snap_to_zero, zero_if_null
from shelfcast.operators.correlation import correlation_matrix, correlations_with
from shelfcast.operators.histograms import compute_histogram
from shelfcast.operators.quantiles import compute_value_counts
from shelfcast.operators.ranking import highest_first, top
from shelfcast.plans.exploration.sales_levels import (
    SALES_CATEGORIES,
    compute_quartile_edges,
    assign_sales_level,
)
from shelfcast.plans.features.holidays import with_copy_count
from shelfcast.plans.features.promotions import NEVER_PROMOTED, build_promo_features
from shelfcast.plans.features.table import FeatureTable, build_date_features
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.tables import Tables

NUMERIC_FEATURES = [
    *(
        "onpromotion",
        "dcoilwtico",
        "transactions",
        "year",
        "month",
        "day",
        "dayofweek",
        "cluster",
    ),
    *(
        "promo_roll_sum_7",
        "promo_roll_sum_30",
        "is_weekend",
        "is_holiday",
        "promo_weekend_interaction",
    ),
    *CYCLICAL_FEATURES,
    *(
        "oil_pct_change",
        "days_since_last_promo",
        "days_to_holiday",
        "days_from_holiday",
    ),
]

# Histogram bin counts for the row-level and date-level features.
ROW_HISTOGRAM_BINS = {
    "promo_roll_sum_7": 30,
    "promo_roll_sum_30": 30,
    "days_since_last_promo": 50,
}
DATE_HISTOGRAM_BINS = {
    "days_to_holiday": 50,
    "days_from_holiday": 50,
    "oil_pct_change": 50,
}


def _build_training_features(tables: Tables) -> DataFrame:
    return FeatureTable.derive(tables.train_split, tables).rows()


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among sales and the 21 numeric features."""
    return correlation_matrix(
        _build_training_features(Tables(spark, data_dir)), ["sales", *NUMERIC_FEATURES]
    )


def top_sales_correlations(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the ``count`` features with the highest signed correlation with sales."""
    correlations_df = correlations_with(
        _build_training_features(Tables(spark, data_dir)), "sales", NUMERIC_FEATURES
    )
    return top(correlations_df, count, highest_first("r", "feature")).select(
        "feature", "rank", "n", "r"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the promotion, holiday and oil features.

    Rows with no promotion to date are excluded from the ``days_since_last_promo`` histogram.
    """
    tables = Tables(spark, data_dir)
    promo_df = build_promo_features(tables.train_split, tables.holidays).withColumns(
        {
            "days_since_last_promo": nullif(
                col("days_since_last_promo"), lit(NEVER_PROMOTED)
            ),
            "n_rows": lit(1),
        }
    )
    row_values_df = promo_df.unpivot(
        "n_rows", list(ROW_HISTOGRAM_BINS), "feature", "value"
    )
    date_values_df = build_date_features(tables.train, tables).unpivot(
        "n_rows", list(DATE_HISTOGRAM_BINS), "feature", "value"
    )
    value_counts_df = compute_value_counts(
        row_values_df.union(date_values_df), ["feature"], "value", "n_rows"
    )
    bins_by_feature = ROW_HISTOGRAM_BINS | DATE_HISTOGRAM_BINS
    num_bins = map_from_arrays(
        lit(list(bins_by_feature)), lit(list(bins_by_feature.values()))
    )[col("feature")]
    return compute_histogram(
        value_counts_df, ["feature"], "value", num_bins, "weight"
    ).withColumnRenamed("n", "n_rows")


def feature_means_by_sales_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric feature per sales quartile, including empty quartiles."""
    tables = Tables(spark, data_dir)
    edges, features_df = run_concurrently(
        spark,
        lambda: compute_quartile_edges(with_copy_count(tables.train, tables.holidays)),
        lambda: _build_training_features(tables),
    )
    level_stats_df = features_df.groupBy(assign_sales_level(edges).alias("level")).agg(
        array(*[F.count(name) for name in NUMERIC_FEATURES]).alias("counts"),
        array(*[avg(name) for name in NUMERIC_FEATURES]).alias("means"),
    )
    grid_rows = [
        (*level, *feature)
        for level in enumerate(SALES_CATEGORIES)
        for feature in enumerate(NUMERIC_FEATURES)
    ]
    grid_df = create_small_df(
        spark, grid_rows, "level int, sales_category string, place int, feature string"
    )
    return grid_df.join(level_stats_df, "level", "left").select(
        "sales_category",
        "feature",
        zero_if_null(get("counts", "place")).alias("n"),
        snap_to_zero(get("means", "place"), 1e-12).alias("mean_value"),
    )
