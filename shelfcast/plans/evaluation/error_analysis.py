"""Log error distributions per run, and forecast samples for plotting.

The transformations scan their input twice, so the scored forecasts are materialized first. Each row holds
16 cells, one per horizon day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from shelfcast.functions.errors import (
    array_rmsle,
    root_mean_square,
    horizon_segment_name,
)
from shelfcast.operators.forecast_metrics import explode_forecasts
from shelfcast.operators.histograms import compute_histogram
from shelfcast.operators.quantiles import (
    QUARTILES,
    get_outlier_bounds,
    compute_quantiles,
    with_quantiles,
)
from shelfcast.operators.sampling import DEFAULT_SEED, sample_per_group
from shelfcast.plans.evaluation.scoring import WINDOW_KEY, read_scored_forecasts
from shelfcast.sources.scratch import materialize, resolve_output_location
from shelfcast.sources.tables import Tables

RUN_DAY_KEY = ["run_id", "horizon_day"]


def compute_daily_metrics(cells_df: DataFrame) -> DataFrame:
    """Compute ``n_cells``, ``rmsle`` and ``mae`` per run and horizon day."""
    return cells_df.groupBy(*RUN_DAY_KEY).agg(
        count("*").alias("n_cells"),
        root_mean_square(col("log_error")).alias("rmsle"),
        avg(F.abs(col("prediction") - col("target"))).alias("mae"),
    )


def error_statistics(scored: DataFrame) -> DataFrame:
    """Compute log error statistics and tail percentiles per run, with daily metrics in ``errors_by_day``."""
    cells_df = explode_forecasts(scored).withColumn("size", F.abs("log_error"))
    stats_df = cells_df.groupBy("run_id").agg(
        count("*").alias("n_cells"),
        avg("size").alias("mean_absolute_error"),
        stddev_pop("log_error").alias("std_errors"),
        F.max("size").alias("max_absolute_error"),
    )
    quantiles_df = compute_quantiles(
        cells_df,
        ["run_id"],
        "size",
        {"percentile_95_error": 0.95, "percentile_99_error": 0.99},
    )
    errors_by_day = sort_array(
        collect_list(struct("horizon_day", "rmsle", "mae"))
    ).alias("errors_by_day")
    return stats_df.join(quantiles_df.drop("n"), "run_id").join(
        compute_daily_metrics(cells_df).groupBy("run_id").agg(errors_by_day), "run_id"
    )


def error_growth(scored: DataFrame) -> DataFrame:
    """Compute error metrics and exact percentiles of the absolute log error per run and horizon day."""
    cells_df = explode_forecasts(scored).withColumn("size", F.abs("log_error"))
    quantiles = {
        f"p{percentile}": percentile / 100 for percentile in (25, 50, 75, 90, 95)
    }
    return compute_daily_metrics(cells_df).join(
        compute_quantiles(cells_df, RUN_DAY_KEY, "size", quantiles).drop("n"),
        RUN_DAY_KEY,
    )


def error_boxes(scored: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of signed log errors per run and segment (public or private)."""
    group_cols = ["run_id", "segment"]
    log_error = col("log_error")
    cells_df = explode_forecasts(scored).select(
        "run_id", horizon_segment_name(), log_error
    )
    is_inlier = log_error.between(*get_outlier_bounds())
    return (
        with_quantiles(cells_df, group_cols, "log_error", QUARTILES)
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, log_error)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, log_error)), "q3").alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
        .withColumnsRenamed({"n": "n_cells", "q2": "median"})
    )


def error_bins(scored: DataFrame, bins: int = 50) -> DataFrame:
    return compute_histogram(
        explode_forecasts(scored), ["run_id"], "log_error", lit(bins)
    ).withColumnRenamed("n", "n_cells")


def sampled_cells(
    scored: DataFrame, size: int = 5_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    return sample_per_group(
        explode_forecasts(scored), ["run_id"], [*WINDOW_KEY, "horizon_day"], size, seed
    )


def sampled_curves(
    scored: DataFrame, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    sampled_df = sample_per_group(scored, ["run_id"], WINDOW_KEY, size, seed)
    return sampled_df.withColumn("rmsle", array_rmsle("predictions", "targets"))


def _materialize_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_scored_forecasts(Tables(spark, data_dir)))


def run_error_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return summary statistics and exact tail percentiles of each run's log errors.

    Writes one JSON record per run to ``error_analysis``. The records also include metrics for each horizon day.
    """
    output_location = resolve_output_location(spark, output_dir) / "error_analysis"
    return output_location.write_json_lines(
        error_statistics(_materialize_scored_forecasts(spark, data_dir))
    ).drop("errors_by_day")


def errors_by_horizon_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's error metrics for each of the 16 horizon days."""
    return error_growth(_materialize_scored_forecasts(spark, data_dir))


def error_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each run's signed log errors for the public and private segments."""
    return error_boxes(_materialize_scored_forecasts(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of each run's signed log errors."""
    return error_bins(_materialize_scored_forecasts(spark, data_dir))


def residual_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to 5,000 cells per run for predicted-versus-actual and residual plots."""
    return sampled_cells(_materialize_scored_forecasts(spark, data_dir), seed=seed)


def forecast_curve_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample five forecasts per run, with their predicted and actual curves."""
    return sampled_curves(_materialize_scored_forecasts(spark, data_dir), seed=seed)
