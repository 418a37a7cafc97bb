"""Oil price imputation and derived features."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    row_number,
    try_divide,
)

from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.gap_filling import backward_fill, forward_fill, interpolate
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)


def impute_oil_prices(oil: DataFrame) -> DataFrame:
    """Impute null prices and add the relative change between consecutive trading days.

    Interior nulls become the mean of the forward-filled price and the linear interpolation by row position.
    Leading and trailing nulls take the nearest price. The table has one row per date, so an unpartitioned window is safe.
    """
    date_window = Window.orderBy("date")
    price = col("dcoilwtico")
    forward_filled = forward_fill(price, "position")
    blended = (forward_filled + interpolate(price, "position")) / 2
    imputed = coalesce(price, blended, forward_filled, backward_fill(price, "position"))
    return (
        oil.withColumn("position", row_number().over(date_window))
        .select(
            "date", imputed.alias("dcoilwtico"), price.isNull().alias("was_missing")
        )
        .withColumn(
            "oil_pct_change",
            zero_if_null(try_divide(price, lag(price).over(date_window)) - 1),
        )
    )


def with_oil_price(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Join the imputed ``dcoilwtico`` and ``oil_pct_change`` by date. Both are null on non-trading days."""
    return df.join(impute_oil_prices(oil).drop("was_missing"), "date", "left")


def oil_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every oil row with its imputed price, a missing-value flag and its change from the previous row."""
    prices = impute_oil_prices(Tables(spark, data_dir).oil)
    n_missing, n_still_missing = prices.agg(
        count_if("was_missing"), count_if(isnull("dcoilwtico"))
    ).first()
    log.info("%d oil prices were missing, %d still are", n_missing, n_still_missing)
    return prices
