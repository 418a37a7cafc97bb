"""Quartile bucketing and outlier filtering for sales rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    compute_value_counts,
    compute_quantiles,
    remove_outliers,
)
from shelfcast.plans.features.holidays import with_copy_count
from shelfcast.sources.tables import Tables

# The four sales levels from low to high, as labels and as column names.
SALES_CATEGORIES = ["Low", "Medium-Low", "Medium-High", "High"]
QUARTILE_COLUMNS = ["q1_low", "q2_med_low", "q3_med_high", "q4_high"]


def compute_quartile_edges(df: DataFrame) -> list[Column]:
    """Return the exact quartiles of ``sales``, weighted by ``copies``, as literal columns q1, q2 and q3."""
    edges = compute_quantiles(
        compute_value_counts(df, [], "sales", "copies"),
        [],
        "sales",
        QUARTILES,
        "weight",
    ).first()
    return [lit(edges[name]).cast("double").alias(name) for name in QUARTILES]


def assign_sales_level(edges: Sequence[Column]) -> Column:
    """Return the zero-based bucket index of ``sales``, or null for null sales. Upper edges are inclusive."""
    return sum((col("sales") > edge).cast("int") for edge in edges)


def build_promotion_crosstab(df: DataFrame) -> DataFrame:
    """Count rows by ``onpromotion`` and sales quartile, weighted by ``copies``."""
    bucketed_df = df.dropna(subset=["sales", "onpromotion"]).withColumn(
        "level", assign_sales_level(compute_quartile_edges(df))
    )
    counts = [
        zero_if_null(F.sum(when(col("level") == level, col("copies")))).alias(name)
        for level, name in enumerate(QUARTILE_COLUMNS)
    ]
    return bucketed_df.groupBy("onpromotion").agg(*counts)


def sales_quartile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sales row with its chain-wide quartile and the three edges, computed over the merged table."""
    tables = Tables(spark, data_dir)
    edges = compute_quartile_edges(with_copy_count(tables.train, tables.holidays))
    category = get(lit(SALES_CATEGORIES), assign_sales_level(edges))
    return tables.train.select("id", "sales", category.alias("sales_category"), *edges)


def promo_quartile_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the merged table by number of promoted items and sales quartile."""
    tables = Tables(spark, data_dir)
    return build_promotion_crosstab(with_copy_count(tables.train, tables.holidays))


def sales_outlier_filter(
    spark: SparkSession, data_dir: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the sales rows within ``factor`` * IQR of their series' quartiles, along with the bounds."""
    inliers_df = remove_outliers(
        Tables(spark, data_dir).train, SERIES_KEYS, "sales", factor=factor
    )
    return inliers_df.select(
        "id", "date", *SERIES_KEYS, "sales", "lower_bound", "upper_bound"
    )
