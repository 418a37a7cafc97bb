import json
from datetime import date

import numpy as np
import pytest

from shelfcast.plans.exploration import (
    duckdb_sql,
    feature_profiles,
    report,
    sales_levels,
    summaries,
    traffic,
    trends,
)
from shelfcast.plans.features.duckdb_sql import ALL_SALES
from tests.support import as_tuples, assert_matches_sql, run_sql, write_tables

QUERIES = {
    trends.daily_trends: duckdb_sql.DAILY_TRENDS,
    trends.calendar_profiles: duckdb_sql.CALENDAR_PROFILES,
    trends.oil_sales_correlation: duckdb_sql.OIL_SALES_CORRELATION,
    trends.holiday_sales_impact: duckdb_sql.HOLIDAY_SALES_IMPACT,
    traffic.store_day_sales_traffic: duckdb_sql.STORE_DAY_SALES_TRAFFIC,
    traffic.sales_traffic_regression: duckdb_sql.SALES_TRAFFIC_REGRESSION,
    summaries.summary_statistics: duckdb_sql.SUMMARY_STATISTICS,
    summaries.dataset_overview: duckdb_sql.DATASET_OVERVIEW,
    summaries.store_type_counts: duckdb_sql.STORE_TYPE_COUNTS,
    sales_levels.sales_quartile_labels: duckdb_sql.SALES_QUARTILE_LABELS,
    sales_levels.promo_quartile_crosstab: duckdb_sql.PROMO_QUARTILE_CROSSTAB,
    sales_levels.sales_outlier_filter: duckdb_sql.SALES_OUTLIER_FILTER,
    feature_profiles.feature_correlation_matrix: duckdb_sql.FEATURE_CORRELATION_MATRIX,
    feature_profiles.top_sales_correlations: duckdb_sql.TOP_SALES_CORRELATIONS,
    feature_profiles.feature_histograms: duckdb_sql.FEATURE_HISTOGRAMS,
    feature_profiles.feature_means_by_sales_level: duckdb_sql.FEATURE_MEANS_BY_SALES_LEVEL,
}

SAMPLE_DATE = date(2017, 3, 1)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


def test_value_on_quartile_boundary_gets_lower_label(spark, tmp_path):
    amounts = [1.0, 2.0, 2.0, 2.0, 9.0, None]
    input_dir = write_tables(
        tmp_path,
        sales_train=[
            (i, SAMPLE_DATE, 1, "A", amount, 0) for i, amount in enumerate(amounts)
        ],
    )
    labels = [
        row.sales_category
        for row in sales_levels.sales_quartile_labels(spark, input_dir)
        .orderBy("id")
        .collect()
    ]
    assert labels == ["Low", "Low", "Low", "Low", "High", None]


def test_approx_quantiles_are_within_rank_error_bound(spark, larger_sample_dir):
    sorted_sales_sql = """
        SELECT family, list(sales ORDER BY sales) FROM sales_train WHERE sales IS NOT NULL GROUP BY ROLLUP (family)
    """
    sales_by_family = dict(as_tuples(run_sql(sorted_sales_sql, larger_sample_dir)))
    estimates = summaries.approx_sales_quantiles(spark, larger_sample_dir).collect()
    assert len(estimates) == 5 * len(sales_by_family)
    for row in estimates:
        sorted_sales = sales_by_family[row.family if row.scope == "family" else None]
        probability = row.percentile / 100
        assert row.n == len(sorted_sales)
        assert (
            np.searchsorted(sorted_sales, row.estimate, "left")
            <= (probability + 0.001) * row.n + 1
        )
        assert (
            np.searchsorted(sorted_sales, row.estimate, "right")
            >= (probability - 0.001) * row.n - 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, larger_sample_dir):
    exact_counts_sql = f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT store_nbr), count(DISTINCT family),
               count(DISTINCT (store_nbr, family))
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({ALL_SALES})) GROUP BY ROLLUP (month) ORDER BY 1
    """
    estimates = (
        summaries.approx_distinct_counts(spark, larger_sample_dir)
        .orderBy("period")
        .collect()
    )
    for estimate, exact in zip(
        estimates, as_tuples(run_sql(exact_counts_sql, larger_sample_dir)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)


def test_report_matches_individual_queries(spark, odd_dir, tmp_path):
    report_rows = report.exploration_report(spark, odd_dir, str(tmp_path)).collect()
    sql_by_section = {
        "daily_trend": duckdb_sql.DAILY_TRENDS,
        "calendar_profile": duckdb_sql.CALENDAR_PROFILES,
        "oil_correlation": duckdb_sql.OIL_SALES_CORRELATION,
        "traffic_line": duckdb_sql.SALES_TRAFFIC_REGRESSION,
        "families": duckdb_sql.TOP_FAMILIES,
        "stores": duckdb_sql.TOP_STORES,
        "store_types": duckdb_sql.STORE_TYPE_SALES_SHARE,
        "clusters": duckdb_sql.CLUSTER_SALES_RANKING,
        "places": duckdb_sql.GEOGRAPHIC_SALES_RANKING,
    }
    for section, sql in sql_by_section.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / section)), sql, odd_dir)

    metrics = {
        (row.section, *json.loads(row.subject).items(), row.figure): row
        for row in report_rows
    }
    assert len(metrics) == len(report_rows)
    assert metrics["overview", "n_stores"].value == 8
    assert metrics["overview", "last_date"].text == "2017-08-15"
    assert metrics["stores", ("store_nbr", 12), "total_sales"].value == pytest.approx(
        375.6
    )
