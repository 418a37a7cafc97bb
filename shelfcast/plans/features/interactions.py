"""Pairwise interaction features (feature crosses)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from shelfcast.functions.dates import is_weekend
from shelfcast.functions.numbers import indicator
from shelfcast.plans.features.promotions import build_promo_features
from shelfcast.sources.tables import Tables


def _cross_features(left: Column, right: Column) -> Column:
    return concat(left.cast("string"), lit("_"), right)


def series_interaction() -> dict[str, Column]:
    """Return the store and family cross as a string, such as '7_BAKERY'."""
    return {
        "store_family_interaction": _cross_features(col("store_nbr"), col("family"))
    }


def promotion_interactions() -> dict[str, Column]:
    """Return the pairwise string crosses of ``onpromotion``, its 7-row rolling sum and ``state``."""
    onpromotion = col("onpromotion")
    state = col("state")
    # Cast to long first, because doubles of ten million or more are formatted in scientific notation.
    rolling_sum_str = concat(
        col("promo_roll_sum_7").cast("long").cast("string"), lit(".0")
    )
    return {
        "onpromo_promo_sum7_interaction": _cross_features(onpromotion, rolling_sum_str),
        "onpromo_state_interaction": _cross_features(onpromotion, state),
        "promo_sum7_state_interaction": _cross_features(rolling_sum_str, state),
    }


def weekend_interaction() -> dict[str, Column]:
    """Return the weekend cross: ``onpromotion`` on Saturdays and Sundays, and 0 on other days."""
    return {
        "promo_weekend_interaction": col("onpromotion") * indicator(is_weekend("date"))
    }


def interaction_columns() -> dict[str, Column]:
    """Return all five interaction columns. Each is null if either of its inputs is null."""
    return {**weekend_interaction(), **series_interaction(), **promotion_interactions()}


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion, weekend, state and store-family interactions for every row of the merged table."""
    tables = Tables(spark, data_dir)
    interactions = interaction_columns()
    df = build_promo_features(tables.sales, tables.holidays).join(
        tables.stores, "store_nbr", "left"
    )
    return df.withColumns(interactions).select("split", "id", "copy_no", *interactions)
