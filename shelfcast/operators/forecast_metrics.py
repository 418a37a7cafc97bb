"""Forecast evaluation metrics."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.errors import log_error, horizon_segment_conditions

_VALUE_COLUMNS = ["prediction", "target"]
_MEAN_COLUMNS = [
    "msle",
    "mse",
    "mae",
    *[f"mean_{col_name}" for col_name in _VALUE_COLUMNS],
]
_MOMENT_COLUMNS = [
    "n",
    "lowest",
    "highest",
    *_MEAN_COLUMNS,
    *[f"variance_{col_name}" for col_name in _VALUE_COLUMNS],
]


def explode_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Explode ``predictions`` and ``targets`` into one row per ``horizon_day`` (one-based) and add ``log_error``."""
    other_cols = forecasts_df.drop("predictions", "targets").columns
    return (
        forecasts_df.select("*", posexplode("predictions").alias("step", "prediction"))
        .withColumns(
            {"horizon_day": col("step") + 1, "target": col("targets")[col("step")]}
        )
        .select(
            *other_cols,
            "horizon_day",
            "prediction",
            "target",
            log_error().alias("log_error"),
        )
    )


def compute_forecast_metrics(exploded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per group: overall, public and private RMSLE, R-squared and MAE, plus RMSE, moments and per-day RMSLE.

    Rows are aggregated by horizon day first. All days have the same row count, so daily means are pooled unweighted.
    """
    return (
        exploded_df.groupBy(*keys, "horizon_day")
        .agg(*_daily_moment_aggs())
        .groupBy(*keys)
        .agg(*_pooled_metric_aggs())
    )


def compute_candidate_metrics(
    df: DataFrame, forecast_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    """Like ``compute_forecast_metrics`` per ``candidate`` and ``split``, for when there are too many forecasts to explode.

    ``forecast_fn`` takes the batches of a partition and yields tuples of the split, the index of the first candidate,
    ln(1 + prediction) with shape (candidate, day, forecast), and the targets with shape (day, forecast).
    """

    def compute_moments(
        log_predictions: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        def mean_square(values: np.ndarray) -> np.ndarray:
            return np.vecdot(values, values) / n

        n = targets.shape[-1]
        predictions = np.expm1(log_predictions)
        errors = predictions - targets
        moments = {"n": n, "lowest": targets.min(-1), "highest": targets.max(-1)}
        moments |= {
            "msle": mean_square(log_predictions - np.log1p(targets)),
            "mse": mean_square(errors),
        }
        for col_name, values in zip(_VALUE_COLUMNS, (predictions, targets)):
            mean = values.mean(-1)
            moments |= {
                f"mean_{col_name}": mean,
                f"variance_{col_name}": mean_square(values - mean[..., None]),
            }
        return moments | {"mae": np.abs(errors, out=errors).mean(-1)}

    def merge_moments(
        acc: dict[str, np.ndarray], new: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        weight = new["n"] / (acc["n"] + new["n"])
        merged = {
            name: acc[name] + weight * (new[name] - acc[name])
            for name in _MOMENT_COLUMNS
        } | {"n": acc["n"] + new["n"]}
        for col_name in _VALUE_COLUMNS:
            merged[f"variance_{col_name}"] += (
                weight
                * (1 - weight)
                * (new[f"mean_{col_name}"] - acc[f"mean_{col_name}"]) ** 2
            )
        merged["lowest"] = np.minimum(acc["lowest"], new["lowest"])
        return merged | {"highest": np.maximum(acc["highest"], new["highest"])}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for split, offset, log_predictions, targets in forecast_fn(batches):
            moments = compute_moments(log_predictions, targets)
            totals[split, offset] = (
                merge_moments(totals[split, offset], moments)
                if (split, offset) in totals
                else moments
            )
        for (split, offset), moments in totals.items():
            candidate_index, step = np.indices(moments["msle"].shape, "i4").reshape(
                2, -1
            )
            keys = {
                "candidate": candidate_index + offset,
                "split": pa.repeat(split, len(step)),
                "horizon_day": step + 1,
            }
            values = np.broadcast_arrays(*[moments[name] for name in _MOMENT_COLUMNS])
            yield pa.record_batch(
                keys
                | {
                    name: array.astype(float).ravel()
                    for name, array in zip(_MOMENT_COLUMNS, values)
                }
            )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n") * value) / F.sum("n")

    keys, n = ["candidate", "split"], col("n")
    schema = ", ".join(
        [
            "candidate int, split string, horizon_day int",
            *[f"{name} double" for name in _MOMENT_COLUMNS],
        ]
    )
    day_window = Window.partitionBy(*keys, "horizon_day")
    means = {name: col(f"mean_{name}") for name in _VALUE_COLUMNS}
    deviations = {
        f"gap_{name}": mean
        - F.sum(n * mean).over(day_window) / F.sum(n).over(day_window)
        for name, mean in means.items()
    }
    variances = {
        f"variance_{name}": col(f"variance_{name}") + col(f"gap_{name}") ** 2
        for name in _VALUE_COLUMNS
    }
    partials_df = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition(*keys)
        .withColumns(deviations)
    )
    daily_df = partials_df.groupBy(*keys, "horizon_day").agg(
        F.sum(n).cast("long").alias("n"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        *[weighted_mean(col(name)).alias(name) for name in _MEAN_COLUMNS],
        *[weighted_mean(variance).alias(name) for name, variance in variances.items()],
    )
    return daily_df.groupBy(*keys).agg(*_pooled_metric_aggs())


# Training computes the metrics after every epoch, so cache the many expressions instead of rebuilding them.
@cache
def _daily_moment_aggs() -> list[Column]:
    error = col("prediction") - col("target")
    return [
        count("*").alias("n"),
        avg(log_error() * log_error()).alias("msle"),
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
        F.min("target").alias("lowest"),
        F.max("target").alias("highest"),
        *[
            avg(col_name).alias(f"mean_{col_name}")
            for col_name in ("prediction", "target")
        ],
        *[
            var_pop(col_name).alias(f"variance_{col_name}")
            for col_name in ("prediction", "target")
        ],
    ]


@cache
def _pooled_metric_aggs() -> list[Column]:
    per_day_rmsle = sort_array(
        collect_list(struct("horizon_day", sqrt("msle").alias("rmsle")))
    )["rmsle"]
    return [
        F.max("n").alias("n_forecasts"),
        *[
            metric
            for name, in_segment in horizon_segment_conditions().items()
            for metric in _segment_metric_aggs(name, in_segment)
        ],
        *[
            avg(f"mean_{col_name}").alias(f"mean_{col_name}")
            for col_name in ("prediction", "target")
        ],
        *[
            sqrt(_pooled_variance(col_name, lit(True))).alias(f"std_{col_name}")
            for col_name in ("prediction", "target")
        ],
        per_day_rmsle.alias("per_day_rmsle"),
    ]


def _pooled_variance(col_name: str, in_segment: Column) -> Column:
    return avg(when(in_segment, col(f"variance_{col_name}"))) + var_pop(
        when(in_segment, col(f"mean_{col_name}"))
    )


def _segment_metric_aggs(segment: str, in_segment: Column) -> list[Column]:
    msle, mse, mae = (
        avg(when(in_segment, col(name))) for name in ("msle", "mse", "mae")
    )
    targets_vary = F.min(when(in_segment, col("lowest"))) < F.max(
        when(in_segment, col("highest"))
    )
    unexplained_ratio = try_divide(mse, _pooled_variance("target", in_segment))
    # R-squared is undefined for constant targets, so score a perfect forecast as 1 and any other as 0.
    r2 = when(targets_vary, 1 - unexplained_ratio).when(mae == 0, 1.0).otherwise(0.0)
    metrics = {"rmsle": sqrt(msle), "r2": r2, "mae": mae}
    if segment == "overall":
        metrics["rmse"] = sqrt(mse)
    return [metric.alias(f"{segment}_{name}") for name, metric in metrics.items()]
