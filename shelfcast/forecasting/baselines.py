"""Rule-based baseline forecasts that trained models are benchmarked against."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    concat,
    count,
    date_add,
    element_at,
    explode,
    flatten,
    lit,
    sequence,
    when,
)

from shelfcast.columns import HISTORY_DAYS, HORIZON_DAYS, SERIES_KEYS, DAYS_PER_WEEK
from shelfcast.functions.arrays import last_n_days, ewma_last, trailing_mean
from shelfcast.functions.errors import root_mean_square, horizon_segment_conditions
from shelfcast.functions.numbers import clip_negative
from shelfcast.operators.daily_arrays import DailyAggregation, DayRange, to_daily_arrays
from shelfcast.operators.forecast_metrics import explode_forecasts
from shelfcast.plans.series.samples import slice_windows
from shelfcast.plans.series.splits import PRESETS
from shelfcast.sources.tables import Tables

FORECAST_START = PRESETS["standard"].test_start
BACKTEST_STARTS = tuple(PRESETS["standard"].starts("train"))


def predicted_date() -> Column:
    return date_add("pred_start", col("horizon_day") - 1).alias("date")


def build_sales_windows(
    sales_df: DataFrame, starts: Sequence[date], history: int = HISTORY_DAYS
) -> DataFrame:
    """Build the ``sales_hist`` and ``targets`` arrays for each series and ``pred_start``, clipping negatives to 0."""
    day_range = DayRange.around(starts, history, HORIZON_DAYS)
    clipped_mean = DailyAggregation(
        lambda amounts: clip_negative(avg(amounts)), col("sales")
    )
    series = to_daily_arrays(sales_df, SERIES_KEYS, day_range, {"sales": clipped_mean})
    windows = slice_windows(
        series.withColumn("pred_start", explode(lit(list(starts)))),
        day_range,
        history=history,
    )
    return windows.withColumnRenamed("sales_target", "targets")


def predict_baselines(windows: DataFrame) -> DataFrame:
    """Apply the four baselines to ``windows``, returning one row per ``model``, window and horizon day."""
    last_week = last_n_days("sales_hist", DAYS_PER_WEEK)
    baselines = {
        "last_value": array_repeat(element_at("sales_hist", -1), HORIZON_DAYS),
        "same_weekday": F.slice(
            flatten(array_repeat(last_week, HORIZON_DAYS // DAYS_PER_WEEK + 1)),
            1,
            HORIZON_DAYS,
        ),
        "history_mean": array_repeat(
            trailing_mean("sales_hist", HISTORY_DAYS), HORIZON_DAYS
        ),
        "smoothed": array_repeat(
            ewma_last("sales_hist", span=DAYS_PER_WEEK), HORIZON_DAYS
        ),
    }
    id_cols = [*SERIES_KEYS, "pred_start", "targets"]
    return explode_forecasts(
        windows.withColumns(baselines).unpivot(
            id_cols, list(baselines), "model", "predictions"
        )
    )


def baseline_forecasts(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast every series with the last-value, seasonal naive, historical mean and EWMA baselines."""
    forecast_df = predict_baselines(
        build_sales_windows(Tables(spark, data_dir).train, [start])
    )
    return forecast_df.select(
        "model", *SERIES_KEYS, "horizon_day", predicted_date(), "prediction", "target"
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = BACKTEST_STARTS
) -> DataFrame:
    """Compute each baseline's overall, public and private RMSLE per start date (twenty weekly starts by default)."""
    rmsle_cols = [
        root_mean_square(when(in_segment, col("log_error"))).alias(f"{segment}_rmsle")
        for segment, in_segment in horizon_segment_conditions().items()
    ]
    forecast_df = predict_baselines(
        build_sales_windows(Tables(spark, data_dir).train, starts)
    )
    return forecast_df.groupBy("model", "pred_start").agg(
        count("*").alias("n_cells"), *rmsle_cols
    )


def recursive_baseline_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast recursively with a 7-day moving average, feeding each prediction back in as history."""

    def append_next(acc: Column, _: Column) -> Column:
        return concat(acc, array(trailing_mean(acc, DAYS_PER_WEEK)))

    rollout = aggregate(
        sequence(lit(1), lit(HORIZON_DAYS)),
        col("sales_hist").cast("array<double>"),
        append_next,
    )
    windows = build_sales_windows(
        Tables(spark, data_dir).train, [start], history=DAYS_PER_WEEK
    )
    forecast_df = explode_forecasts(
        windows.withColumn("predictions", last_n_days(rollout, HORIZON_DAYS))
    )
    return forecast_df.select(
        *SERIES_KEYS, "horizon_day", predicted_date(), "prediction", "target"
    )
