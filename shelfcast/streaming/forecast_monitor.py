"""Streaming evaluation of stored forecasts against incoming actual sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    date_diff,
    isnotnull,
    isnull,
    sqrt,
)

from shelfcast.columns import HORIZON_DAYS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.errors import log_error
from shelfcast.functions.numbers import indicator, clip_negative, zero_if_null
from shelfcast.plans.evaluation.error_analysis import RUN_DAY_KEY
from shelfcast.plans.evaluation.scoring import (
    FORECAST_KEY,
    explode_forecast_dates,
    get_valid_forecasts,
)
from shelfcast.sources.keyed_table import (
    KeyedTable,
    partition_by_range,
    partition_by_month,
)
from shelfcast.sources.scratch import Workspace, resolve_output_location
from shelfcast.sources.tables import Tables
from shelfcast.streaming.sinks import Pace, store_partition, upsert_stream

# Sum squared log errors as decimals so that retracting a value leaves no rounding error.
_SCORE_SCHEMA = """
    run_id bigint, horizon_day int, n_cells bigint, rmsle double, mae double, squared decimal(38, 20), absolute double
"""
_SQUARE_TYPE = "decimal(26, 20)"
_RUN_BLOCK_BITS = 10


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update RMSLE and MAE per run and horizon day, over the forecast dates that have actual sales.

    The stream maintains the target for each series and date; a duplicate sales record updates it. Each micro-batch
    joins the updated targets to their forecasts, subtracts the previous errors from the stored sums and adds the new
    ones. Forecasts are snapshotted when the job first runs.
    """
    tables = Tables(spark, data_dir)
    output_location = resolve_output_location(spark, output_dir)
    valid_forecasts = get_valid_forecasts(tables.read("run_forecasts"))
    forecasts = KeyedTable(
        output_location / "forecasts",
        FORECAST_KEY,
        valid_forecasts.schema,
        store_partition(),
    )
    if forecasts.version < 0:
        forecasts.upsert(valid_forecasts)

    forecast_dates = sorted(
        {row.date for row in explode_forecast_dates(forecasts.read()).collect()}
    )
    actuals = (
        tables.stream("sales_train", pace.files_per_batch)
        .filter(col("date").isin(forecast_dates) & isnotnull("sales"))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(clip_negative(avg("sales")).alias("target"))
    )
    targets = KeyedTable(
        output_location / "targets",
        SERIES_DAY_KEYS,
        actuals.schema,
        concat_ws("_", partition_by_month(), store_partition()),
    )
    scores = KeyedTable(
        output_location / "forecast_scores",
        RUN_DAY_KEY,
        _SCORE_SCHEMA,
        partition_by_range("run_id", _RUN_BLOCK_BITS),
    )

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Scores are committed before targets, so a replayed batch is either already scored or still reads the old targets.
        if not scores.holds_batch(batch_id):
            old_targets = targets.read(
                matching=batch_df.select(*SERIES_DAY_KEYS)
            ).withColumnRenamed("target", "old_target")
            target_updates = batch_df.join(old_targets, SERIES_DAY_KEYS, "left")
            with Workspace(spark) as workspace:
                deltas = workspace.save(
                    _compute_error_deltas(
                        forecasts.read(matching=batch_df.select(*SERIES_KEYS)),
                        target_updates,
                    )
                )
                scores.upsert(
                    _update_scores(
                        scores.read(matching=deltas.select(*RUN_DAY_KEY)), deltas
                    ),
                    batch_id,
                )
        return batch_df

    upsert_stream(targets, actuals, pace, upsert_scores)
    return scores.read().drop("squared", "absolute")


def _update_scores(stored_scores: DataFrame, deltas: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_cells", "squared", "absolute")]
    totals = (
        stored_scores.select(deltas.columns)
        .union(deltas)
        .groupBy(*RUN_DAY_KEY)
        .agg(*sum_exprs)
    )
    count = col("n_cells")
    metrics = {
        "rmsle": sqrt(col("squared").cast("double") / count),
        "mae": clip_negative("absolute") / count,
    }
    return totals.withColumns(metrics)


def _compute_error_deltas(forecasts: DataFrame, target_updates: DataFrame) -> DataFrame:
    """Compute the change in count and error sums per run and horizon day when `target` replaces `old_target`."""
    day_offset = date_diff("date", "pred_start")
    joined_df = (
        forecasts.join(target_updates, SERIES_KEYS)
        .filter(day_offset.between(0, HORIZON_DAYS - 1))
        .withColumn("horizon_day", day_offset + 1)
    )
    prediction = col("predictions")[day_offset]

    def squared_log_error(target_col: str) -> Column:
        return zero_if_null((log_error(prediction, target_col) ** 2).cast(_SQUARE_TYPE))

    def absolute_error(target_col: str) -> Column:
        return zero_if_null(F.abs(prediction - col(target_col)))

    return joined_df.groupBy(*RUN_DAY_KEY).agg(
        F.sum(indicator(isnull("old_target"))).alias("n_cells"),
        F.sum(squared_log_error("target") - squared_log_error("old_target")).alias(
            "squared"
        ),
        F.sum(absolute_error("target") - absolute_error("old_target")).alias(
            "absolute"
        ),
    )
