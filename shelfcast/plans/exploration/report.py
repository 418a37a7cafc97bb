"""Run the full exploratory analysis of the source tables as a single job."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, to_json
from pyspark.sql.types import NumericType, StructField

from shelfcast.columns import HOLIDAY_ATTRIBUTES, STORE_DAY_KEYS
from shelfcast.plans.exploration import rankings, summaries, traffic, trends
from shelfcast.plans.exploration.tallies import (
    to_partial_aggregates,
    weight_by_holiday_copies,
    merge_aggregates,
)
from shelfcast.plans.features.oil import impute_oil_prices
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize, resolve_output_location
from shelfcast.sources.tables import Tables

# A section's key columns and the function that builds its DataFrame.
ReportSection = tuple[list[str], Callable[[], DataFrame]]


def _build_sections(spark: SparkSession, data_dir: str) -> dict[str, ReportSection]:
    tables = Tables(spark, data_dir)
    aggregates_df = to_partial_aggregates(tables.train)
    stores_df = tables.stores
    holidays_df = tables.holidays
    store_days_df, transactions_df = run_concurrently(
        spark,
        lambda: materialize(merge_aggregates(aggregates_df, *STORE_DAY_KEYS)),
        lambda: materialize(tables.transactions),
    )
    weighted_df = weight_by_holiday_copies(store_days_df, holidays_df)
    daily_means_df = materialize(
        trends.compute_daily_means(store_days_df, transactions_df)
    )
    return {
        "overview": ([], lambda: summaries.dataset_overview(spark, data_dir)),
        "summary": (["measure"], lambda: summaries.summary_statistics(spark, data_dir)),
        "oil_price": (["date"], lambda: impute_oil_prices(tables.oil)),
        "daily_trend": (
            ["measure", "date"],
            lambda: trends.compute_ewma_trends(daily_means_df),
        ),
        "calendar_profile": (
            ["measure", "grain", "period"],
            lambda: trends.compute_calendar_profiles(daily_means_df),
        ),
        "oil_correlation": (
            ["feature_a", "feature_b"],
            lambda: trends.compute_oil_correlation(daily_means_df, tables.oil),
        ),
        "holiday_sales": (
            ["date", *HOLIDAY_ATTRIBUTES, "description", "transferred"],
            lambda: trends.compute_holiday_sales(store_days_df, holidays_df).distinct(),
        ),
        "traffic_line": (
            [],
            lambda: traffic.traffic_line(
                traffic.join_sales_and_transactions(store_days_df, transactions_df)
            ),
        ),
        "families": (
            ["family"],
            lambda: rankings.best_families(
                weight_by_holiday_copies(aggregates_df, holidays_df)
            ),
        ),
        "stores": (["store_nbr"], lambda: rankings.best_stores(store_days_df)),
        "store_types": (
            ["store_type"],
            lambda: rankings.rank_store_types(weighted_df, stores_df),
        ),
        "clusters": (
            ["cluster"],
            lambda: rankings.rank_clusters(weighted_df, stores_df),
        ),
        "places": (
            ["level", "place"],
            lambda: rankings.rank_places(store_days_df, stores_df),
        ),
    }


def _to_metric_struct(field: StructField) -> Column:
    column, null_col = col(field.name), lit(None)
    value, text = (
        (column, null_col)
        if isinstance(field.dataType, NumericType)
        else (null_col, column)
    )
    metric_name = lit(field.name).alias("figure")
    return struct(
        metric_name,
        value.cast("double").alias("value"),
        text.cast("string").alias("text"),
    )


def _unpivot_section(name: str, keys: list[str], section_df: DataFrame) -> DataFrame:
    metrics = [_to_metric_struct(field) for field in section_df.drop(*keys).schema]
    key_json = to_json(struct(*keys)) if keys else lit("{}")
    return section_df.select(
        lit(name).alias("section"), key_json.alias("subject"), inline(array(*metrics))
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trends, correlations, rankings, calendar profiles, holiday effects and summary statistics in one run.

    Each section is written to its own table in ``output_dir``, ready for charting. Most are derived from
    shared store-day aggregates rather than the raw sales rows. The result has one row per metric: its ``section``,
    its key as a JSON object (``subject``), its name (``figure``), and either a numeric ``value`` or a ``text``.
    """
    output_location = resolve_output_location(spark, output_dir)
    sections = _build_sections(spark, data_dir)

    def write_section(name: str) -> DataFrame:
        keys, build = sections[name]
        return _unpivot_section(
            name, keys, (output_location / name).write_table(build())
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(write_section, name) for name in sections]),
    )
