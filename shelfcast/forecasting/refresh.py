"""Incremental refresh of the forecasts table using a previously saved model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.columns import SERIES_KEYS, DAYS_PER_WEEK
from shelfcast.forecasting.baselines import predicted_date
from shelfcast.forecasting.data import Windows
from shelfcast.forecasting.jobs import HOLDOUT, SUBMISSION_START
from shelfcast.forecasting.runs import Run
from shelfcast.forecasting.settings import Settings
from shelfcast.forecasting.training import train
from shelfcast.operators.daily_arrays import DayRange
from shelfcast.plans.series.cache import refresh_cache_if_stale
from shelfcast.plans.series.splits import SplitPlan
from shelfcast.session import session_settings
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import resolve_output_location, low_footprint_writes
from shelfcast.sources.tables import Tables

# Keeping one writer open per pred_start partition lets a task skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def scheduled_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    first_start: date = HOLDOUT.test_start,
    weeks: int = 4,
    unlabelled_from: date = SUBMISSION_START,
) -> DataFrame:
    """Forecast from weekly start dates with one saved model, write to the ``forecasts`` table and return that table.

    The run at ``model_path`` is never modified. If no path is given, a model is first trained on the data before
    ``first_start``. Each start date covers all series with sales records before it, including new ones, and uses their
    current history from the sources. Rerunning a start date overwrites only its partition. The target is null for
    dates on or after ``unlabelled_from``.
    """
    if weeks < 1:
        raise ValueError("There must be at least one week to forecast.")
    output_location = resolve_output_location(spark, output_dir)
    model = model_path and Run(Location(spark, model_path)).load_model()
    cache = refresh_cache_if_stale(Tables(spark, data_dir), output_location)
    if not model:
        plan = SplitPlan.ending_at(first_start)
        (model,) = train(
            [Run.start(output_location / "runs", Settings(), plan)],
            cache,
            plan,
            DayRange.before(first_start),
        )

    starts = [first_start + timedelta(DAYS_PER_WEEK * week) for week in range(weeks)]
    forecast_df = model.forecast(
        cache, *[Windows("test", [start], DayRange.before(start)) for start in starts]
    )
    target = when(predicted_date() < unlabelled_from, col("target")).alias("target")
    output_df = forecast_df.select(
        "pred_start",
        *SERIES_KEYS,
        "horizon_day",
        predicted_date(),
        target,
        "prediction"
    )
    with low_footprint_writes(spark), session_settings(spark, _CONCURRENT_WRITERS_CONF):
        return (output_location / "forecasts").write_table(
            output_df, partition_by="pred_start", partitionOverwriteMode="dynamic"
        )
