"""Parse and summarize the JSON configs and training histories of saved runs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions.json_objects import parse_json_strict
from shelfcast.functions.numbers import finite_or_null
from shelfcast.sources.schemas import get_column_names
from shelfcast.sources.scratch import materialize, resolve_output_location
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

# This directory is stored alongside the saved runs but holds evaluation output, not a run.
RESULTS_FOLDER = "evaluation_results"

CONFIG_SCHEMA = "model_type string, timesteps int, latent_dim int, dropout double, batch_size int, lr double"
_MAIN_METRICS_SCHEMA = (
    "overall_rmsle double, overall_r2 double, public_rmsle double, private_rmsle double"
)

# Defaults used when loading a model whose config omits these keys.
CONFIG_DEFAULTS = {
    "model_type": "cnn",
    "timesteps": 200,
    "latent_dim": 32,
    "dropout": 0.25,
    "batch_size": 32,
}

# Training stops after this many consecutive epochs without improvement.
EARLY_STOPPING_PATIENCE = 5


def parse_runs(
    runs_df: DataFrame, metrics_schema: str = _MAIN_METRICS_SCHEMA
) -> DataFrame:
    """Parse each run's JSON into ``config`` and ``history`` structs, each null if missing or malformed.

    ``metrics_schema`` specifies the metrics to read for each epoch.
    """
    history_fields = [
        f"{split}_losses array<double>, {split}_metrics array<struct<{metrics_schema}>>"
        for split in ("train", "val")
    ]
    return runs_df.filter(col("run_name") != RESULTS_FOLDER).withColumns(
        {
            "config": parse_json_strict("config_json", CONFIG_SCHEMA),
            "history": parse_json_strict("history_json", ", ".join(history_fields)),
        }
    )


def config_status() -> Column:
    return (
        when(isnull("config_json"), "missing")
        .when(isnull("config"), "broken")
        .otherwise("ok")
        .alias("status")
    )


def validation_scores() -> Column:
    """Return an array of the validation RMSLE per epoch, with null for missing or non-finite values."""
    return transform("history.val_metrics.overall_rmsle", finite_or_null)


def replay_early_stopping(scores: Column | str, patience: int) -> Column:
    """Replay early stopping on ``scores``. Return a struct of the last ``epoch``, ``best_epoch`` (or 0) and ``best``."""

    def build_state(epoch: Column, best_epoch: Column, best_score: Column) -> Column:
        return struct(
            epoch.alias("epoch"),
            best_epoch.alias("best_epoch"),
            best_score.alias("best"),
        )

    def update_state(state: Column, score: Column) -> Column:
        epoch = state.epoch + 1
        return (
            when(state.epoch - state.best_epoch >= patience, state)
            .when(
                score < coalesce(state.best, lit(float("inf"))),
                build_state(epoch, epoch, score),
            )
            .otherwise(build_state(epoch, state.best_epoch, state.best))
        )

    return aggregate(
        scores, build_state(lit(0), lit(0), lit(None).cast("double")), update_state
    )


def saved_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List saved runs with their config status and hyperparameters, and flag the latest valid run."""
    is_valid = col("status") == "ok"
    config_cols = [
        when(
            isnotnull("config"),
            coalesce(f"config.{name}", lit(CONFIG_DEFAULTS.get(name))),
        ).alias(name)
        for name in get_column_names(CONFIG_SCHEMA)
    ]
    runs_df = parse_runs(Tables(spark, data_dir).read("model_runs"))
    catalogue_df = materialize(
        runs_df.select("run_id", "run_name", config_status(), *config_cols, "saved_at")
    )
    latest_run_id, missing_count, malformed_count = catalogue_df.agg(
        F.max(when(is_valid, struct("saved_at", "run_id")))["run_id"],
        *[count_if(col("status") == status) for status in ("missing", "broken")],
    ).first()
    log.info(
        "%d runs have no configuration and %d a broken one",
        missing_count,
        malformed_count,
    )
    return catalogue_df.drop("saved_at").withColumn(
        "is_latest", col("run_id").eqNullSafe(latest_run_id)
    )


def epoch_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return losses and metrics per run and epoch, and write them as JSON to ``epoch_summary``."""
    metric_paths = {
        "train_loss": "train_losses",
        "val_loss": "val_losses",
        "train_rmsle": "train_metrics.overall_rmsle",
        "val_rmsle": "val_metrics.overall_rmsle",
        "train_r2": "train_metrics.overall_r2",
        "val_r2": "val_metrics.overall_r2",
        "val_public_rmsle": "val_metrics.public_rmsle",
        "val_private_rmsle": "val_metrics.private_rmsle",
    }
    metric_cols = [
        finite_or_null(get(f"history.{path}", "place")).alias(name)
        for name, path in metric_paths.items()
    ]
    epochs_df = (
        parse_runs(Tables(spark, data_dir).read("model_runs"))
        .select(
            "run_id",
            "history",
            posexplode("history.train_losses").alias("place", "loss"),
        )
        .select("run_id", (col("place") + 1).alias("epoch"), *metric_cols)
    )
    return (
        resolve_output_location(spark, output_dir) / "epoch_summary"
    ).write_json_lines(epochs_df)


def early_stopping_replay(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each run's best epoch and the epoch at which early stopping triggers. Later epochs are ignored."""
    epochs_since_best = col("epoch") - col("best_epoch")
    return (
        parse_runs(Tables(spark, data_dir).read("model_runs"))
        # Explode blocks predicate pushdown, so the filter below does not parse the scores a second time.
        .select("run_id", explode(array(validation_scores())).alias("scores"))
        .filter(size("scores") > 0)
        .select(
            "run_id",
            size("scores").alias("n_epochs"),
            replay_early_stopping("scores", patience).alias("end"),
        )
        .select("run_id", "n_epochs", "end.*")
        .select(
            "run_id",
            "n_epochs",
            when(epochs_since_best >= patience, col("epoch")).alias("stop_epoch"),
            nullif(col("best_epoch"), lit(0)).alias("best_epoch"),
            col("best").alias("best_val_rmsle"),
            epochs_since_best.alias("epochs_since_best"),
        )
    )
