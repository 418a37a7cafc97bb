"""Forecast error metrics. Predictions and targets are expected to be non-negative."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, lit, log1p, size, sqrt, when, zip_with

from shelfcast.columns import PUBLIC_DAYS
from shelfcast.functions.arrays import array_sum


def log_error(
    prediction: Column | str = "prediction", target: Column | str = "target"
) -> Column:
    return log1p(prediction) - log1p(target)


def root_mean_square(error: Column) -> Column:
    """Aggregate the non-null errors into their root mean square. Applied to log errors, this gives the RMSLE."""
    return sqrt(avg(error * error))


def array_rmsle(predictions: Column | str, targets: Column | str) -> Column:
    """Compute the RMSLE of one forecast from its prediction and target arrays."""
    squared_errors = zip_with(
        predictions,
        targets,
        lambda prediction, target: log_error(prediction, target) ** 2,
    )
    return sqrt(array_sum(squared_errors) / size(predictions))


def horizon_segment_conditions() -> dict[str, Column]:
    """Return the ``horizon_day`` predicates for the overall, public and private segments of the horizon."""
    is_public = col("horizon_day") <= PUBLIC_DAYS
    return {"overall": lit(True), "public": is_public, "private": ~is_public}


def horizon_segment_name() -> Column:
    """Label each row 'public' or 'private' based on its ``horizon_day``."""
    return (
        when(horizon_segment_conditions()["public"], "public")
        .otherwise("private")
        .alias("segment")
    )
