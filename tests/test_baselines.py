import pytest

from shelfcast.forecasting import baselines, duckdb_sql
from tests.support import assert_matches_sql

QUERIES = {
    baselines.baseline_forecasts: duckdb_sql.BASELINE_FORECASTS_SQL,
    baselines.baseline_backtest: duckdb_sql.BASELINE_BACKTEST_SQL,
    baselines.recursive_baseline_forecast: duckdb_sql.RECURSIVE_BASELINE_FORECAST_SQL,
}


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)
