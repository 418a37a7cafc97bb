"""Join stored forecasts to actual sales and score them."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from shelfcast.columns import HORIZON_DAYS, PUBLIC_DAYS, SERIES_KEYS
from shelfcast.functions.arrays import all_finite
from shelfcast.functions.errors import array_rmsle
from shelfcast.functions.numbers import clip_negative
from shelfcast.operators.forecast_metrics import (
    explode_forecasts,
    compute_forecast_metrics,
)
from shelfcast.operators.skew import skew_aware_join
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

WINDOW_KEY = [*SERIES_KEYS, "pred_start"]
FORECAST_KEY = ["run_id", *WINDOW_KEY]


def _rejection_reason() -> Column:
    return (
        when(isnull("predictions"), "no predictions")
        .when(size("predictions") != HORIZON_DAYS, "wrong length")
        .when(~all_finite("predictions"), "not finite")
    )


def get_valid_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return deduplicated forecasts that have exactly 16 finite predictions, with negative values clipped to 0."""
    # Deduplicate on scalar columns so Spark uses hash aggregation. An array column would force a sort.
    day_cols = {
        f"day_{step}": clip_negative(get("predictions", step))
        for step in range(HORIZON_DAYS)
    }
    valid_df = (
        forecasts_df.filter(_rejection_reason().isNull())
        .withColumns(day_cols)
        .select(*FORECAST_KEY, *day_cols)
        .distinct()
    )
    return valid_df.select(*FORECAST_KEY, array(*day_cols).alias("predictions"))


def get_invalid_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return deduplicated forecasts that cannot be scored, each with its rejection ``reason``."""
    return (
        forecasts_df.select(*FORECAST_KEY, _rejection_reason().alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def explode_forecast_dates(forecasts_df: DataFrame) -> DataFrame:
    """Explode each distinct ``pred_start`` into its 0-based ``step`` and ``date`` rows, at most 16 per calendar day."""
    horizon_dates = sequence("pred_start", date_add("pred_start", HORIZON_DAYS - 1))
    return (
        forecasts_df.select("pred_start")
        .distinct()
        .select("pred_start", posexplode(horizon_dates).alias("step", "date"))
    )


def join_forecast_targets(forecasts_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join valid forecasts to their ``targets``: mean recorded sales per day, or 0 if missing or negative.

    Targets are computed once per series and start date, shared across runs, and use only the forecast dates.
    """
    start_date, end_date = forecasts_df.agg(
        F.min("pred_start"), date_add(F.max("pred_start"), HORIZON_DAYS - 1)
    ).first()
    daily_targets = [
        clip_negative(avg(when(col("step") == step, col("sales"))))
        for step in range(HORIZON_DAYS)
    ]
    targets_df = (
        sales_df.filter(col("date").between(start_date, end_date))
        .join(broadcast(explode_forecast_dates(forecasts_df)), "date")
        .groupBy(*WINDOW_KEY)
        .agg(array(*daily_targets).alias("targets"))
    )
    joined_df = skew_aware_join(
        get_valid_forecasts(forecasts_df), targets_df, WINDOW_KEY, "left"
    )
    zero_targets = array_repeat(lit(0.0), HORIZON_DAYS)
    return joined_df.select(
        *FORECAST_KEY, "predictions", coalesce("targets", zero_targets).alias("targets")
    )


def read_scored_forecasts(tables: Tables) -> DataFrame:
    return join_forecast_targets(tables.read("run_forecasts"), tables.train)


def unscorable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecasts excluded from all evaluations, with their rejection reasons."""
    return get_invalid_forecasts(Tables(spark, data_dir).read("run_forecasts"))


def run_test_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each run against actual sales: overall, per segment (public or private) and per horizon day.

    Writes one JSON record per run to ``test_metrics`` and one per skipped forecast to ``unscorable``.
    """
    tables = Tables(spark, data_dir)
    output_location = resolve_output_location(spark, output_dir)
    cells_df = explode_forecasts(read_scored_forecasts(tables))
    metrics_df, skipped_count = run_concurrently(
        spark,
        lambda: (output_location / "test_metrics").write_json_lines(
            compute_forecast_metrics(cells_df, ["run_id"])
        ),
        lambda: (output_location / "unscorable")
        .write_json_lines(unscorable_forecasts(spark, data_dir))
        .count(),
    )
    log.info(
        "%d forecasts cannot be scored; see %s",
        skipped_count,
        output_location / "unscorable",
    )
    return metrics_df


def errors_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall, public and private RMSLE of each forecast."""

    def compute_rmsle(start_day: int, num_days: int) -> Column:
        return array_rmsle(
            F.slice("predictions", start_day, num_days),
            F.slice("targets", start_day, num_days),
        )

    return read_scored_forecasts(Tables(spark, data_dir)).select(
        *FORECAST_KEY,
        compute_rmsle(1, HORIZON_DAYS).alias("rmsle"),
        compute_rmsle(1, PUBLIC_DAYS).alias("public_rmsle"),
        compute_rmsle(PUBLIC_DAYS + 1, HORIZON_DAYS - PUBLIC_DAYS).alias(
            "private_rmsle"
        ),
    )
