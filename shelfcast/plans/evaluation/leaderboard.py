"""Leaderboard of saved runs, ranked by test error."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, count, isnotnull, isnull

from shelfcast.functions.numbers import round_significant
from shelfcast.operators.forecast_metrics import (
    explode_forecasts,
    compute_forecast_metrics,
)
from shelfcast.operators.ranking import ranked
from shelfcast.plans.evaluation.run_logs import (
    CONFIG_DEFAULTS,
    config_status,
    parse_runs,
    validation_scores,
)
from shelfcast.plans.evaluation.scoring import read_scored_forecasts
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

# Published RMSLE used as the baseline for comparison.
BENCHMARK_RMSLE = 0.514

_RESULT_SCHEMA = """
    run_id bigint, run_name string, model_type string, n_forecasts bigint, overall_rmsle double, overall_r2 double,
    public_rmsle double, private_rmsle double, val_rmsle double, lr double, latent_dim int, dropout double,
    batch_size int
"""


def build_run_results(runs_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return hyperparameters, best validation score and test metrics for each run with a valid config and forecasts."""
    run_metadata_df = (
        parse_runs(runs_df)
        .filter(isnotnull("config"))
        .select(
            "run_id",
            "run_name",
            "config.*",
            array_min(validation_scores()).alias("val_rmsle"),
        )
        .fillna({"model_type": CONFIG_DEFAULTS["model_type"]})
    )
    return run_metadata_df.join(
        compute_forecast_metrics(explode_forecasts(scored_df), ["run_id"]), "run_id"
    )


def evaluate_runs(
    runs_df: DataFrame, scored_df: DataFrame, output_location: Location
) -> None:
    """Write results as JSON to a timestamped path and to ``results_latest``, and skipped runs to ``skipped_runs``."""
    snapshot_location = (
        output_location / f"results_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    )
    invalid_runs_df = (
        parse_runs(runs_df)
        .filter(isnull("config"))
        .select("run_id", "run_name", config_status())
    )
    _, skipped_count = run_concurrently(
        output_location.spark,
        lambda: (output_location / "results_latest").write_json_lines(
            snapshot_location.write_json_lines(build_run_results(runs_df, scored_df))
        ),
        lambda: (output_location / "skipped_runs")
        .write_json_lines(invalid_runs_df)
        .count(),
    )
    log.info(
        "Skipped %d runs without a usable configuration; see %s",
        skipped_count,
        output_location / "skipped_runs",
    )


def publish_leaderboard(output_location: Location) -> DataFrame:
    """Rank the latest saved results, without scoring again, and write them to ``leaderboard.csv`` in rank order."""
    results_df = output_location.spark.read.schema(_RESULT_SCHEMA).json(
        (output_location / "results_latest").path
    )
    leaderboard_df = ranked(
        results_df, [round_significant("overall_rmsle"), "run_id"]
    ).select(
        "run_id",
        "rank",
        *results_df.columns[1:],
        (col("overall_rmsle") - BENCHMARK_RMSLE).alias("benchmark_gap"),
    )
    write_csv(leaderboard_df.orderBy("rank"), output_location / "leaderboard.csv")
    for run in leaderboard_df.orderBy("rank").take(10):
        scores = run.overall_rmsle, run.benchmark_gap
        log.info(
            "%2d. %s: RMSLE %.4f (%+.4f to the benchmark)",
            run.rank,
            run.run_name,
            *scores,
        )
    return leaderboard_df


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all saved runs and rank them by test RMSLE, with hyperparameters, validation score and benchmark gap."""
    tables = Tables(spark, data_dir)
    output_location = resolve_output_location(spark, output_dir)
    evaluate_runs(
        tables.read("model_runs"), read_scored_forecasts(tables), output_location
    )
    return publish_leaderboard(output_location)


def model_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and the mean, minimum and maximum test RMSLE per model type."""
    tables = Tables(spark, data_dir)
    metric_col = "overall_rmsle"
    return (
        build_run_results(tables.read("model_runs"), read_scored_forecasts(tables))
        .groupBy("model_type")
        .agg(
            count("*").alias("n_runs"),
            avg(metric_col).alias("mean_rmsle"),
            F.min(metric_col).alias("min_rmsle"),
            F.max(metric_col).alias("max_rmsle"),
        )
    )
