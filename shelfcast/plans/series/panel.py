"""Daily values of each series as aggregated rows, arrays, a dense long-format panel and a wide matrix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    date_add,
    expr,
    lit,
    posexplode,
)

from shelfcast.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.daily_arrays import (
    DailyAggregation,
    DayRange,
    daily_means,
    to_daily_arrays,
)
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate by series and date into ``n_rows`` and the mean ``sales`` and ``onpromotion`` (0 if null)."""
    means = [zero_if_null(avg(name)).alias(name) for name in ("sales", "onpromotion")]
    return sales.groupBy(*SERIES_DAY_KEYS).agg(count("*").alias("n_rows"), *means)


def dense_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and calendar day across train and test, filling missing days with 0."""
    sales = Tables(spark, data_dir).sales
    day_range = DayRange.covering(sales)
    aggregations = {
        "n_rows": DailyAggregation(count, lit(1)),
        **daily_means("sales", "onpromotion"),
    }
    return (
        to_daily_arrays(sales, SERIES_KEYS, day_range, aggregations)
        .select(
            *SERIES_KEYS, posexplode(arrays_zip(*aggregations)).alias("index", "day")
        )
        .select(
            *SERIES_KEYS, date_add(lit(day_range.first), "index").alias("date"), "day.*"
        )
    )


def pivot_to_wide_matrix(df: DataFrame, value_col: str) -> DataFrame:
    """Pivot to one row per series and one ``yyyy-MM-dd`` column per date with a non-null value, filling gaps with 0."""
    non_null_df = df.dropna(subset=value_col)
    dates = sorted(row.date for row in non_null_df.select("date").distinct().collect())
    if not dates:
        return non_null_df.select(*SERIES_KEYS)
    arrays = to_daily_arrays(
        non_null_df,
        SERIES_KEYS,
        DayRange(dates[0], dates[-1]),
        {"cells": DailyAggregation(avg, col(value_col))},
    )
    return arrays.selectExpr(
        *SERIES_KEYS, *[f"cells[{(day - dates[0]).days}] AS `{day}`" for day in dates]
    )


def read_wide_matrix(source: Location, value_col: str) -> DataFrame:
    """Read a saved wide matrix and unpivot it to long format, parsing its column names as dates."""
    matrix = source.spark.read.parquet(source.path)
    date_cols = [name for name in matrix.columns if name not in SERIES_KEYS]
    dates = expr(
        f"CAST(array({', '.join(repr(str(date.fromisoformat(name))) for name in date_cols)}) AS array<date>)"
    )
    values = expr(
        f"CAST(array({', '.join(f'`{name}`' for name in date_cols)}) AS array<double>)"
    )
    return matrix.select(
        *SERIES_KEYS, posexplode(values).alias("index", value_col)
    ).select(*SERIES_KEYS, dates[col("index")].alias("date"), value_col)


def sales_wide_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export mean daily sales with a row per series and a column per date, and return the export in long format."""
    target = resolve_output_location(spark, output_dir) / "sales_matrix"
    target.write_table(pivot_to_wide_matrix(Tables(spark, data_dir).train, "sales"))
    return read_wide_matrix(target, "sales")
