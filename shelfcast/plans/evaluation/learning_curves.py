"""Per-epoch training metrics of saved runs, reshaped for plotting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from shelfcast.functions.errors import horizon_segment_name
from shelfcast.functions.numbers import finite_or_null
from shelfcast.plans.evaluation.run_logs import (
    EARLY_STOPPING_PATIENCE,
    parse_runs,
    replay_early_stopping,
    validation_scores,
)
from shelfcast.sources.tables import Tables

# Metrics logged in the training history for each epoch and split.
LOGGED_METRICS = [
    *("overall_rmsle", "overall_r2", "overall_mae", "overall_rmse"),
    *(
        "public_rmsle",
        "public_r2",
        "public_mae",
        "private_rmsle",
        "private_r2",
        "private_mae",
    ),
    *("mean_prediction", "mean_target", "std_prediction", "std_target"),
]

# Relative margin by which a score must beat the best so far, and the learning rate multiplier applied on a plateau.
PLATEAU_MARGIN, PLATEAU_FACTOR = 1e-4, 0.5

_ALL_METRICS_SCHEMA = ", ".join(
    [*(f"{name} double" for name in LOGGED_METRICS), "per_day_rmsle array<double>"]
)


def _read_parsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_runs(Tables(spark, data_dir).read("model_runs"), _ALL_METRICS_SCHEMA)


def _finite_metrics(metrics_col: str) -> list[Column]:
    return [
        finite_or_null(col(metrics_col)[name]).alias(name) for name in LOGGED_METRICS
    ]


def replay_lr_schedule(scores: Column | str, lr_patience: int) -> Column:
    """Return one struct per epoch with its ``score``, learning rate ``scale`` and whether it ends a ``plateau``.

    A plateau is more than ``lr_patience`` consecutive epochs without improvement. The counter resets after each one.
    """

    def append_epoch(acc: Column, score: Column) -> Column:
        prev = element_at(acc, -1)
        is_improvement = score < prev.best * (1 - PLATEAU_MARGIN)
        stalled_epochs = (
            when(is_improvement, 0).when(prev.plateau, 1).otherwise(prev.stalled + 1)
        )
        epoch_state = struct(
            score.alias("score"),
            when(prev.plateau, prev.scale * PLATEAU_FACTOR)
            .otherwise(prev.scale)
            .alias("scale"),
            when(is_improvement, score).otherwise(prev.best).alias("best"),
            stalled_epochs.alias("stalled"),
            (stalled_epochs > lr_patience).alias("plateau"),
        )
        return concat(acc, array(epoch_state))

    initial_state = array(struct(*map(lit, [None, 1.0, float("inf"), 0, False])))
    state_schema = "array<struct<score double, scale double, best double, stalled int, plateau boolean>>"
    return aggregate(
        scores,
        initial_state.cast(state_schema),
        append_epoch,
        lambda acc: F.slice(acc, 2, size(acc)),
    )


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and logged metrics per run, epoch and split ('train' or 'val'). Non-finite values become null."""
    split_structs = [
        struct(
            lit(split).alias("split"),
            col(f"history.{split}_losses").alias("losses"),
            col(f"history.{split}_metrics").alias("epochs"),
        )
        for split in ("train", "val")
    ]
    loss = finite_or_null(get("losses", "place")).alias("loss")
    return (
        _read_parsed_runs(spark, data_dir)
        .select("run_id", inline(array(*split_structs)))
        .select(
            "run_id", "split", "losses", posexplode("epochs").alias("place", "metrics")
        )
        .select(
            "run_id",
            (col("place") + 1).alias("epoch"),
            "split",
            loss,
            *_finite_metrics("metrics"),
        )
    )


def last_epoch_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSLE per horizon day for each run's last epoch, labeled 'public' or 'private'."""
    val_metrics = col("history.val_metrics")
    daily_rmsle = posexplode(try_element_at(val_metrics, lit(-1))["per_day_rmsle"])
    return (
        _read_parsed_runs(spark, data_dir)
        .select(
            "run_id",
            size(val_metrics).alias("epoch"),
            daily_rmsle.alias("step", "score"),
        )
        .withColumn("horizon_day", col("step") + 1)
        .select(
            "run_id",
            "epoch",
            "horizon_day",
            horizon_segment_name(),
            finite_or_null(col("score")).alias("val_rmsle"),
        )
    )


def best_epoch_metrics(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return all validation metrics for each run's best epoch under early stopping, omitting runs without one."""
    best_epoch = replay_early_stopping(validation_scores(), patience)["best_epoch"]
    # Drop runs without a best epoch via explode, since a row filter would parse the history JSON a second time.
    best_epoch_or_empty = F.filter(array(best_epoch), lambda epoch: epoch > 0)
    return (
        _read_parsed_runs(spark, data_dir)
        .select("run_id", "history", explode(best_epoch_or_empty).alias("best_epoch"))
        .withColumn("metrics", element_at("history.val_metrics", col("best_epoch")))
        .select("run_id", "best_epoch", *_finite_metrics("metrics"))
    )


def learning_rate_schedule(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Reconstruct the learning rate per run and epoch, since training histories do not log it.

    The rate starts at its configured value and is halved whenever validation stalls for more than ``patience // 2``
    epochs. ``lr_scale`` is the multiplier on the configured rate; ``lr`` is null if no rate is configured.
    """
    schedule = posexplode(replay_lr_schedule(validation_scores(), patience // 2))
    return (
        _read_parsed_runs(spark, data_dir)
        .select("run_id", "config.lr", schedule.alias("place", "replayed"))
        .select(
            "run_id",
            (col("place") + 1).alias("epoch"),
            col("replayed.score").alias("val_rmsle"),
            col("replayed.scale").alias("lr_scale"),
            (col("lr") * col("replayed.scale")).alias("lr"),
            col("replayed.plateau").alias("halved_after"),
        )
    )
