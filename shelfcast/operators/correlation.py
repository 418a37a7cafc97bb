"""Pairwise-complete Pearson correlations: each pair of columns uses the rows where both are non-null.

Hundreds of ``corr`` aggregates generate more code than Spark can compile, and the correlation in
``pyspark.ml`` does not support nulls. Instead, each task reduces its partition to pairwise moments with a few
matrix products, and Spark merges these partial results by pair.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.numbers import has_multiple_values
from shelfcast.sources.schemas import create_small_df

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PER_COLUMN_MOMENTS = ("mean", "squares", "min", "max")
_MOMENTS_SCHEMA = (
    "feature_a string, feature_b string, n bigint, products double, "
    + ", ".join(
        f"{moment}_{side} double" for moment in _PER_COLUMN_MOMENTS for side in "ab"
    )
)


def _pairwise_moments(
    batches: Iterator[pa.RecordBatch], col_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute the central moments of one partition. Matrix entry (a, b) describes column a where b is also non-null."""
    num_cols = len(col_names)
    n, sums, squares, products = np.zeros((4, num_cols, num_cols))
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    shift = np.full(num_cols, np.nan)
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        # Shift each column by its first non-null value to avoid catastrophic cancellation.
        shift = np.where(
            np.isnan(shift), values[np.arange(num_cols), not_null.argmax(axis=1)], shift
        )
        shifted = np.where(not_null, values - shift[:, None], 0.0)
        mask = not_null.astype(float)
        n += mask @ mask.T
        sums += shifted @ mask.T
        squares += np.square(shifted) @ mask.T
        products += shifted @ shifted.T
        no_nulls = not_null.all(axis=1)
        for cols, subset in [
            (no_nulls, values),
            *(([b], values[:, not_null[b]]) for b in np.flatnonzero(~no_nulls)),
        ]:
            mins[:, cols] = np.fmin(
                mins[:, cols], np.fmin.reduce(subset, axis=1, initial=np.inf)[:, None]
            )
            maxs[:, cols] = np.fmax(
                maxs[:, cols], np.fmax.reduce(subset, axis=1, initial=-np.inf)[:, None]
            )

    shifted_mean = sums / np.maximum(n, 1)
    moment_matrices = (
        np.nan_to_num(shift)[:, None] + shifted_mean,
        squares - sums * shifted_mean,
        mins,
        maxs,
    )
    columns = {
        "feature_a": np.repeat(col_names, num_cols),
        "feature_b": np.tile(col_names, num_cols),
        "n": n.astype(np.int64),
        "products": products - sums * shifted_mean.T,
    }
    for moment, matrix in zip(_PER_COLUMN_MOMENTS, moment_matrices):
        columns |= {f"{moment}_a": matrix, f"{moment}_b": matrix.T}
    yield pa.RecordBatch.from_pydict(
        {name: column.ravel() for name, column in columns.items()}
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair ``feature_a``, ``feature_b`` with its count ``n`` and correlation ``r``.

    ``r`` is null unless both columns vary over the rows where both are non-null.
    """
    col_names = list(columns)
    values_df = df.select(*[col(name).cast("double") for name in col_names])
    # An all-null row does not affect any count, but guarantees that at least one task emits every pair.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        *[lit(None).cast("double").alias(name) for name in col_names]
    )
    moments_df = values_df.union(null_row_df).mapInArrow(
        lambda batches: _pairwise_moments(batches, col_names), _MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("feature_a", "feature_b")
    n = col("n")

    def deviation_from_pooled_mean(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + n * col(f"gap_{left}") * col(f"gap_{right}"))

    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    r = greatest(
        lit(-1.0), least(lit(1.0), pool_moment("products", "a", "b") / denominator)
    )
    both_vary = (
        (F.min("min_a") < F.max("max_a"))
        & (F.min("min_b") < F.max("max_b"))
        & (denominator > 0)
    )
    upper_triangle_df = (
        moments_df.filter(col("feature_a") <= col("feature_b"))
        .withColumns({f"gap_{side}": deviation_from_pooled_mean(side) for side in "ab"})
        .groupBy("feature_a", "feature_b")
        .agg(F.sum(n).alias("n"), when(both_vary, r).alias("r"))
    )
    swapped = struct(
        col("feature_b").alias("feature_a"), col("feature_a").alias("feature_b")
    )
    return upper_triangle_df.select(
        inline(array_distinct(array(struct("feature_a", "feature_b"), swapped))),
        "n",
        "r",
    )


def correlations_with(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and correlation ``r`` of each ``feature`` with ``target``, using built-in aggregates."""
    exploded = posexplode(
        array(*[col(name).cast("double") for name in features])
    ).alias("place", "x")
    pairs_df = df.select(col(target).alias("y"), exploded).dropna()
    r = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    clipped_r = when(
        has_multiple_values("x") & has_multiple_values("y") & r.isNotNull(),
        greatest(lit(-1.0), least(lit(1.0), r)),
    )
    correlations_df = pairs_df.groupBy("place").agg(
        count("*").alias("n"), clipped_r.alias("r")
    )
    features_df = create_small_df(
        df.sparkSession, list(enumerate(features)), "place int, feature string"
    )
    return (
        features_df.join(correlations_df, "place", "left")
        .fillna({"n": 0})
        .drop("place")
    )
