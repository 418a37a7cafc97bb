"""Model samples: history and horizon windows sliced from date-aligned series.

Each series is stored as one row of arrays and sliced once per prediction start, so windowing requires no shuffle.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    assert_true,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from shelfcast.columns import CYCLICAL_FEATURES, HISTORY_DAYS, HORIZON_DAYS, SERIES_KEYS
from shelfcast.functions.arrays import all_finite, trailing_mean
from shelfcast.functions.numbers import indicator, zero_if_null
from shelfcast.operators.daily_arrays import (
    DailyAggregation,
    DayRange,
    daily_means,
    daily_presence,
    to_daily_arrays,
)
from shelfcast.operators.ranking import ranked
from shelfcast.operators.sampling import DEFAULT_SEED, uniform
from shelfcast.plans.features.promotions import build_promo_features
from shelfcast.plans.features.table import build_date_features
from shelfcast.plans.series.cache import (
    DATE_FEATURES,
    SeriesCache,
    build_daily_calendar,
    load_or_build_cache,
)
from shelfcast.plans.series.categories import encode_static_features, static_cat
from shelfcast.plans.series.splits import PRESETS, SPLITS, SplitPlan
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import (
    materialize,
    resolve_output_location,
    new_scratch_location,
)
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)

# Covariates whose future values are known at prediction time.
KNOWN_FUTURE_FEATURES = [
    *("onpromotion", "dcoilwtico", "promo_roll_sum_7", "is_weekend", "is_holiday"),
    *CYCLICAL_FEATURES,
    "days_to_holiday",
]
RECENT_SPANS = (1, 2, 4, 8, 16)


def with_prediction_starts(
    series: DataFrame, plan: SplitPlan, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Expand each series to one row per ``split`` and ``pred_start``. Training keeps only ``active`` series."""
    starts = [(split, start) for split in splits for start in plan.starts(split)]
    windows = array(
        *[
            struct(lit(split).alias("split"), lit(day).alias("pred_start"))
            for split, day in starts
        ]
    )
    return series.select(inline(windows), "*").filter(
        (col("split") != "train") | col("active")
    )


def slice_windows(
    series: DataFrame,
    day_range: DayRange,
    features: Sequence[str] = (),
    history: int = HISTORY_DAYS,
) -> DataFrame:
    """Slice daily arrays covering ``day_range`` at each row's ``pred_start``.

    ``sales`` is split into ``sales_hist`` and ``sales_target``; each of ``features`` spans both history and horizon.
    """
    start = day_range.index("pred_start") + 1
    slices = {
        "sales_hist": F.slice("sales", start - history, history),
        "sales_target": F.slice("sales", start, HORIZON_DAYS),
    }
    slices |= {
        name: F.slice(name, start - history, history + HORIZON_DAYS)
        for name in features
    }
    return series.withColumns(slices).drop("sales")


def validate_windows(samples: DataFrame, history: int = HISTORY_DAYS) -> DataFrame:
    """Add a lazy assertion that each history and target has the expected length and only finite, non-null values."""

    def is_valid_window(col_name: str, length: int) -> Column:
        return (size(col_name) == length) & all_finite(col_name)

    is_valid = is_valid_window("sales_hist", history) & is_valid_window(
        "sales_target", HORIZON_DAYS
    )
    message = concat_ws(" ", lit("Malformed sample:"), *SERIES_KEYS, "pred_start")
    return samples.filter(assert_true(is_valid, message).isNull())


def read_cached_windows(
    cache: SeriesCache, pred_start: date, history: int = HISTORY_DAYS
) -> DataFrame:
    """Return the full model input at ``pred_start`` for every series with sales records."""
    day_range = DayRange.around([pred_start], history, HORIZON_DAYS)
    covariates = [name for name in cache.features if name != "sales"]
    series = cache.booked_series(day_range)
    # The arrays already span exactly one window, so only sales needs slicing.
    windows = slice_windows(
        series.withColumn("pred_start", lit(pred_start)), day_range, history=history
    )
    return windows.select(
        *SERIES_KEYS,
        "pred_start",
        "sales_hist",
        "sales_target",
        *covariates,
        "static_cat",
    )


def build_split_samples(
    sales: DataFrame, plan: SplitPlan, history: int = HISTORY_DAYS
) -> DataFrame:
    """Build sales and promotion windows for all three splits, for each series with 'train' rows in ``sales``."""
    day_range = plan.days(history)
    is_train = col("split") == "train"
    arrays = to_daily_arrays(
        sales,
        SERIES_KEYS,
        day_range,
        daily_means("sales", "onpromotion"),
        in_train=is_train,
        active=is_train & plan.makes_active(),
    )
    windows = with_prediction_starts(materialize(arrays.filter("in_train")), plan)
    log.info("Samples per split: %s", dict(windows.groupBy("split").count().collect()))
    samples = slice_windows(windows, day_range, ["onpromotion"], history)
    return samples.select(
        "split", *SERIES_KEYS, "pred_start", "sales_hist", "sales_target", "onpromotion"
    )


def window_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pred_start: date = PRESETS["standard"].test_start,
    history: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the history, horizon and encoded static features of each series with sales records.

    Reads from the series cache in ``output_dir``, building it first if it does not exist.
    """
    cache = load_or_build_cache(
        Tables(spark, data_dir), resolve_output_location(spark, output_dir)
    )
    return read_cached_windows(cache, pred_start, history)


def temporal_split_samples(
    spark: SparkSession, data_dir: str, plan: SplitPlan = PRESETS["standard"]
) -> DataFrame:
    """Split each series by start date into training samples at weekly offsets, one validation and one test sample."""
    return build_split_samples(Tables(spark, data_dir).train_split, plan)


def submission_split_samples(
    spark: SparkSession, data_dir: str, plan: SplitPlan = PRESETS["submission"]
) -> DataFrame:
    """Build samples for forecasting the unlabelled period. Test windows have planned promotions and a null target."""
    samples = build_split_samples(Tables(spark, data_dir).sales, plan)
    return samples.withColumn(
        "sales_target", when(col("split") != "test", col("sales_target"))
    )


def sample_validation(
    spark: SparkSession, data_dir: str, plan: SplitPlan = PRESETS["standard"]
) -> DataFrame:
    """Count samples, series, zero-filled days, and samples with no history or a negative target, per split.

    Fails if a sample is malformed.
    """
    day_range = plan.days(HISTORY_DAYS)
    train_df = Tables(spark, data_dir).train
    aggregations = {
        **daily_means("sales"),
        "observed": DailyAggregation(F.max, indicator(isnotnull("sales"))),
    }
    series = to_daily_arrays(
        train_df, SERIES_KEYS, day_range, aggregations, active=plan.makes_active()
    )
    samples = validate_windows(
        slice_windows(with_prediction_starts(series, plan), day_range, ["observed"])
    )

    def count_filled_days(start: int, length: int) -> Column:
        return size(array_remove(F.slice("observed", start, length), 1))

    report = samples.groupBy("split").agg(
        count("*").alias("n_samples"),
        count_distinct(*SERIES_KEYS).alias("n_series"),
        F.sum(count_filled_days(1, HISTORY_DAYS)).alias("n_filled_history"),
        F.sum(count_filled_days(HISTORY_DAYS + 1, HORIZON_DAYS)).alias(
            "n_filled_target"
        ),
        count_if(count_filled_days(1, HISTORY_DAYS) == HISTORY_DAYS).alias(
            "n_no_history"
        ),
        count_if(array_min("sales_target") < 0).alias("n_negative_target"),
    )
    return (
        create_small_df(spark, [[split] for split in SPLITS], "split string")
        .join(report, "split", "left")
        .fillna(0)
    )


def random_offset_epoch(
    spark: SparkSession,
    data_dir: str,
    plan: SplitPlan = PRESETS["standard"],
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one shuffled training epoch with ``plan.offsets`` windows per active series, each at a random offset."""
    day_range = plan.days(HISTORY_DAYS)
    train_df = Tables(spark, data_dir).train
    draw_keys = [*SERIES_KEYS, "draw_no"]
    arrays = to_daily_arrays(
        train_df,
        SERIES_KEYS,
        day_range,
        daily_means("sales"),
        active=plan.makes_active(),
    )
    series = materialize(arrays.filter("active"))

    # Rank only the draw keys and join the arrays afterwards, which keeps the arrays out of the sort.
    draws = series.select(
        *SERIES_KEYS, explode(sequence(lit(1), lit(plan.offsets))).alias("draw_no")
    )
    draws = (
        ranked(
            draws, [uniform(draw_keys, seed, "position"), *draw_keys], name="position"
        )
        .withColumn("batch_no", ceil(col("position") / batch_size))
        .withColumn(
            "time_offset",
            floor(uniform(draw_keys, seed, "offset") * plan.offsets).cast("int"),
        )
        .withColumn(
            "pred_start",
            date_sub(lit(plan.train_start), plan.step_days * col("time_offset")),
        )
    )
    samples = slice_windows(series.join(draws, SERIES_KEYS), day_range)
    return samples.select(
        *draw_keys,
        "time_offset",
        "pred_start",
        "position",
        "batch_no",
        "sales_hist",
        "sales_target",
    )


def horizon_training_rows(
    spark: SparkSession, data_dir: str, plan: SplitPlan = PRESETS["standard"]
) -> DataFrame:
    """Flatten the training windows into a table for any regressor, with one row per forecast day.

    Each row has the trailing mean sales over 1 to 16 days before the prediction start, the known future
    covariates for that day, the encoded static features and the ``target``.
    """
    tables = Tables(spark, data_dir)
    history = max(RECENT_SPANS)
    day_range = DayRange.around(plan.starts("train"), history, HORIZON_DAYS)
    series_features = [
        name for name in KNOWN_FUTURE_FEATURES if name not in DATE_FEATURES
    ]

    def build_series_arrays() -> DataFrame:
        aggregations = {
            **daily_means("sales", *series_features),
            "booked": daily_presence(),
        }
        is_active = (col("split") == "train") & plan.makes_active()
        promo_df = build_promo_features(tables.sales, tables.holidays)
        return materialize(
            to_daily_arrays(
                promo_df, SERIES_KEYS, day_range, aggregations, active=is_active
            )
        )

    series, static_df, calendar = run_concurrently(
        spark,
        build_series_arrays,
        lambda: encode_static_features(tables, new_scratch_location(spark)).select(
            *SERIES_KEYS, static_cat()
        ),
        lambda: materialize(
            build_daily_calendar(
                build_date_features(
                    tables.sales.filter(day_range.holds("date")), tables
                )
            )
        ),
    )
    windows = slice_windows(
        with_prediction_starts(series.join(static_df, SERIES_KEYS), plan, ["train"]),
        day_range,
        [*series_features, "booked"],
        history,
    )

    day_index = history + col("step")
    trailing_means = {
        f"sales_mean_{span}": trailing_mean("sales_hist", span) for span in RECENT_SPANS
    }
    future_features = {
        name: zero_if_null(when(col("booked")[day_index] == 1, col(name)))
        for name in DATE_FEATURES
    }
    future_features |= {name: col(name)[day_index] for name in series_features}
    return (
        windows.withColumns(trailing_means)
        .select("*", posexplode("sales_target").alias("step", "target"))
        .join(calendar, col("date") == date_add("pred_start", "step"), "left")
        .withColumns({"horizon_day": col("step") + 1, **future_features})
        .select(
            *SERIES_KEYS,
            "pred_start",
            "horizon_day",
            *trailing_means,
            *KNOWN_FUTURE_FEATURES,
            "static_cat",
            "target",
        )
    )
