"""Test that the series cache is built, stored and read as packed binary arrays."""

import random
from datetime import date, timedelta

import pyarrow.dataset as ds
import pytest

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators.daily_arrays import (
    DayRange,
    daily_means,
    reindex_daily_array,
    to_daily_arrays,
)
from shelfcast.plans.features.table import FeatureTable
from shelfcast.plans.series.cache import (
    CACHED_FEATURES,
    SALES_FEATURES,
    SeriesCache,
    build_cache_from_sources,
)
from shelfcast.plans.series.samples import read_cached_windows
from shelfcast.sources.location import Location
from shelfcast.sources.tables import Tables
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def cache(spark, odd_dir, tmp_path_factory) -> SeriesCache:
    return build_cache_from_sources(
        Tables(spark, odd_dir), Location(spark, str(tmp_path_factory.mktemp("packed")))
    )


def test_features_are_stored_as_binary_columns(cache):
    schema = ds.dataset((cache.folder / "series").path).schema
    assert {str(schema.field(name).type) for name in CACHED_FEATURES} == {"binary"}


def test_describe_avoids_higher_order_functions(cache):
    assert "lambdafunction" not in get_executed_plan(cache.describe())


def test_windows_are_sliced_before_arrays_are_unpacked(cache):
    plan = get_executed_plan(read_cached_windows(cache, date(2017, 7, 26)))
    assert "slice(sales" in plan and "slice(onpromotion" not in plan


def test_cache_includes_transactions_without_joining_them_to_fact_table(
    spark, odd_dir, cache, tmp_path
):
    tables = Tables(spark, odd_dir)
    location = Location(spark, str(tmp_path))
    unjoined_table = FeatureTable.load(
        Location(spark, cache.folder.path.removesuffix("cache")) / "features"
    )
    joined_table = FeatureTable.derive(tables.sales, tables).save(location / "features")
    assert "transactions" not in unjoined_table.facts.columns
    assert_same_rows(unjoined_table.rows(), joined_table.rows())
    assert_same_rows(
        cache.series(),
        SeriesCache.prepare(location / "features", location / "cache").series(),
    )


def test_sales_only_cache_uses_packed_arrays(spark, odd_dir, tmp_path):
    sales_df = Tables(spark, odd_dir).train
    sales_cache = SeriesCache.prepare_from_bookings(
        sales_df, Location(spark, str(tmp_path))
    )
    schema = ds.dataset(tmp_path / "series").schema
    assert {
        str(schema.field(name).type) for name in (*sales_cache.features, "booked")
    } == {"binary"}
    expected_df = to_daily_arrays(
        sales_df, SERIES_KEYS, sales_cache.days, daily_means(*SALES_FEATURES)
    )
    assert_same_rows(sales_cache.series(SALES_FEATURES, sales_cache.days), expected_df)


def test_sales_only_cache_tracks_days_with_sales_records(spark, tmp_path):
    month_ranges = {
        month: DayRange(date(2017, month, 1), date(2017, month, 28))
        for month in (1, 2, 3)
    }
    rows = [
        (month, "A", date_range.last, 1.0, 0)
        for month, date_range in month_ranges.items()
    ]
    sales_df = spark.createDataFrame(
        rows, "store_nbr long, family string, date date, sales double, onpromotion long"
    )
    sales_cache = SeriesCache.prepare_from_bookings(
        sales_df, Location(spark, str(tmp_path))
    )
    for month, date_range in month_ranges.items():
        assert_same_rows(
            sales_cache.series(found=sales_cache.has_booking(date_range))
            .filter("found")
            .select("store_nbr"),
            [(month,)],
        )


@pytest.mark.parametrize(
    ("first", "length"), [(-9, 5), (-3, 10), (4, 20), (30, 5000), (9000, 3)]
)
def test_only_requested_date_range_is_unpacked(cache, first, length):
    date_range = DayRange.around([cache.days.first + timedelta(first)], 0, length)
    result_df = cache.series(["sales"], date_range)
    assert "substring(sales" in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        cache.series(["sales"]).select(
            *SERIES_KEYS,
            reindex_daily_array("sales", cache.days, date_range).alias("sales")
        ),
    )


def test_cached_windows_need_no_shuffle_on_large_data(cache, large_data_paths):
    assert "Exchange" not in get_executed_plan(
        read_cached_windows(cache, date(2017, 7, 26))
    )
