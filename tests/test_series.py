import math
from datetime import date, timedelta

import numpy as np
import pytest

from shelfcast.plans.series import cache, categories, duckdb_sql, panel, samples, splits
from shelfcast.session import session_settings
from shelfcast.sources.location import Location
from shelfcast.sources.tables import Tables
from tests.conftest import LARGE_DATA_CONF
from tests.support import as_tuples, assert_matches_sql, assert_same_rows, run_sql

QUERIES = {
    categories.label_dictionary: duckdb_sql.LABEL_DICTIONARY,
    categories.vocabulary_sizes: duckdb_sql.VOCABULARY_SIZES,
    categories.series_static_features: duckdb_sql.SERIES_STATIC_FEATURES,
    panel.dense_daily_panel: duckdb_sql.DENSE_DAILY_PANEL,
    panel.sales_wide_matrix: duckdb_sql.SALES_MATRIX_CELLS,
    cache.series_cache_prepare: duckdb_sql.SERIES_CACHE,
    cache.series_cache_reload: duckdb_sql.SERIES_CACHE_DESCRIPTION,
    splits.active_series: duckdb_sql.ACTIVE_SERIES,
    splits.split_leakage_check: duckdb_sql.SPLIT_LEAKAGE,
    samples.window_samples: duckdb_sql.WINDOW_SAMPLES,
    samples.temporal_split_samples: duckdb_sql.TEMPORAL_SPLIT_SAMPLES,
    samples.submission_split_samples: duckdb_sql.SUBMISSION_SPLIT_SAMPLES,
    samples.sample_validation: duckdb_sql.SAMPLE_VALIDATION,
    samples.horizon_training_rows: duckdb_sql.HORIZON_TRAINING_ROWS,
}


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


def test_wide_matrix_has_sorted_column_per_observed_date(spark, odd_dir, tmp_path):
    panel.sales_wide_matrix(spark, odd_dir, str(tmp_path))
    columns = spark.read.parquet(str(tmp_path / "sales_matrix")).columns
    assert columns[:3] == ["store_nbr", "family", "2017-05-20"]
    assert columns[2:] == sorted(columns[2:]) and "2017-07-04" not in columns


def test_series_cache_lifecycle(spark, sample_dir, odd_dir, tmp_path):
    location = Location(spark, str(tmp_path))
    with pytest.raises(cache.IncompleteCacheError, match="no finished"):
        cache.SeriesCache(location / "cache")

    cache.build_cache_from_sources(Tables(spark, sample_dir), location)
    series_cache = cache.build_cache_from_sources(Tables(spark, odd_dir), location)
    reloaded_df = cache.series_cache_reload(spark, "no/such/sources", location.path)
    assert_matches_sql(reloaded_df, duckdb_sql.SERIES_CACHE_DESCRIPTION, odd_dir)
    assert_matches_sql(
        series_cache.dictionary().entries(), duckdb_sql.LABEL_DICTIONARY, odd_dir
    )
    assert_matches_sql(
        series_cache.static().filter("in_train").drop("in_train"),
        duckdb_sql.SERIES_STATIC_FEATURES,
        odd_dir,
    )

    window = (
        samples.read_cached_windows(series_cache, date(2017, 9, 1), history=18)
        .filter("family = 'steady'")
        .first()
    )
    assert window.sales_hist == [0.1, 0.1, *[0.0] * 16]
    assert window.days_since_last_promo == [1.0, 0.0, *[-1.0] * 17, *[0.0] * 15]

    without_oil_df = spark.createDataFrame(
        series_cache.series().drop("dcoilwtico").toArrow()
    )
    (location / "cache" / "series").write_table(without_oil_df)
    with pytest.raises(cache.IncompleteCacheError, match="dcoilwtico"):
        cache.series_cache_reload(spark, odd_dir, location.path)

    (location / "cache" / "dictionary" / "codes" / "feature=city").write_table(
        spark.range(0)
    )
    with pytest.raises(cache.IncompleteCacheError, match="lacks codes of city"):
        cache.series_cache_reload(spark, odd_dir, location.path)


def test_strict_mode_raises_only_on_split_leakage(spark, odd_dir):
    with pytest.raises(splits.LeakageError, match="val and test share 15"):
        splits.split_leakage_check(spark, odd_dir, strict=True)
    disjoint_df = splits.split_leakage_check(
        spark, odd_dir, {"disjoint": splits.PRESETS["disjoint"]}, strict=True
    )
    assert [row.leaks for row in disjoint_df.collect()] == [False] * 3


@pytest.mark.parametrize("history", [[1.0], [1.0, None], None])
def test_malformed_sample_fails_validation(spark, history):
    schema = "store_nbr long, family string, pred_start date, sales_hist array<double>, sales_target array<double>"
    sample_df = spark.createDataFrame(
        [(7, "A", date(2017, 1, 1), history, [0.0] * 16)], schema
    )
    with pytest.raises(Exception, match="Malformed sample: 7 A 2017-01-01"):
        samples.validate_windows(sample_df, history=2).count()


def test_random_epoch_is_uniformly_shuffled_and_matches_reference_windows(
    spark, larger_sample_dir
):
    epoch = (
        samples.random_offset_epoch(spark, larger_sample_dir)
        .orderBy("store_nbr", "family", "draw_no")
        .collect()
    )
    expected_windows = {
        row[1:4]: row[4:6]
        for row in as_tuples(
            run_sql(duckdb_sql.TEMPORAL_SPLIT_SAMPLES, larger_sample_dir)
        )
    }
    num_samples = len(epoch)
    positions = [row.position for row in epoch]

    assert num_samples == 20 * len(run_sql(duckdb_sql.ACTIVE_SERIES, larger_sample_dir))
    assert sorted(positions) == list(range(1, num_samples + 1))
    for row in epoch:
        assert row.batch_no == math.ceil(row.position / 32)
        assert row.pred_start == date(2017, 7, 9) - timedelta(7 * row.time_offset)
        assert (row.sales_hist, row.sales_target) == expected_windows[
            row.store_nbr, row.family, row.pred_start
        ]
    assert np.abs(
        np.bincount([row.time_offset for row in epoch]) - num_samples / 20
    ).max() < 4 * math.sqrt(num_samples / 20)
    for covariate in (
        range(num_samples),
        [row.draw_no for row in epoch],
        [row.time_offset for row in epoch],
    ):
        assert abs(np.corrcoef(positions, covariate)[0, 1]) < 4 / math.sqrt(num_samples)


def test_random_epoch_depends_on_seed_but_not_partitioning(spark, odd_dir):
    epoch = samples.random_offset_epoch(spark, odd_dir).orderBy("position").collect()
    assert (
        samples.random_offset_epoch(spark, odd_dir, seed=1)
        .orderBy("position")
        .collect()
        != epoch
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(samples.random_offset_epoch(spark, odd_dir), epoch)
