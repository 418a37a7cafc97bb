import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import lit

from shelfcast.functions.distributions import chi_square_p_value, f_p_value, t_p_value
from shelfcast.operators.significance import chi_square_test, trimmed_t_test
from shelfcast.plans.hypotheses import duckdb_sql, sales_effects
from tests.support import assert_matches_sql, assert_same_rows, write_tables
from tests.tails import chi_square_survival, f_survival

QUERIES = {
    sales_effects.ttest_promotion: duckdb_sql.PROMOTION_T_STATISTIC,
    sales_effects.ttest_weekend: duckdb_sql.WEEKEND_T_STATISTIC,
    sales_effects.ttest_pre_holiday: duckdb_sql.PRE_HOLIDAY_T_STATISTIC,
    sales_effects.ttest_oil_shock: duckdb_sql.OIL_SHOCK_T_STATISTIC,
    sales_effects.promo_effect_by_family: duckdb_sql.FAMILY_PROMOTION_T_STATISTICS,
    sales_effects.anova_store_type: duckdb_sql.STORE_TYPE_F_STATISTIC,
    sales_effects.chi_square_promo_quartile: duckdb_sql.PROMOTION_LEVEL_CHI_SQUARE,
    sales_effects.chi_square_state_performance: duckdb_sql.STATE_PERFORMANCE_CHI_SQUARE,
}


@pytest.mark.parametrize("query", QUERIES)
def test_statistics_match_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(
        outcomes[query].result().drop_columns(["p_value", "reject"]),
        QUERIES[query],
        data_dir,
    )


def test_p_values_match_series_expansions(spark):
    statistics = (1e-6, 0.3, 1.0, 1.1, 2.9, 3.1, 12.0, 300.0)
    cases = product(
        statistics,
        (1, 2, 5, 170, 20_000),
        (1, 4, 33, 19_999, 20_001, 1_200_000, 60_000_000),
    )
    df = spark.createDataFrame(list(cases), "f double, d1 long, d2 long")
    p_value_cols = f_p_value(df.f, df.d1, df.d2), chi_square_p_value(
        df.f * df.d1, df.d1
    )
    for f_stat, dof_between, dof_within, p_f, p_chi_square in df.select(
        "*", *p_value_cols
    ).collect():
        assert p_chi_square == pytest.approx(
            chi_square_survival(f_stat * dof_between, dof_between), rel=1e-8, abs=1e-300
        )
        assert p_f == pytest.approx(
            f_survival(f_stat, dof_between, dof_within), rel=1e-6, abs=1e-300
        )


@pytest.mark.parametrize("t", [0.0, 0.5, 1.7, 1.96, 6.0, 30.0])
def test_t_p_value_converges_to_normal_for_large_dof(spark, t):
    p_value = spark.range(1).select(t_p_value(lit(t), lit(10**12))).first()[0]
    assert p_value == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-4, abs=0)


def test_trimmed_t_test_matches_manual_calculation_and_removes_outliers(spark):
    values = [("a", 1.0), ("a", 3.0), *[("b", 5.0)] * 2, (None, 7.0), ("a", None)]
    result = trimmed_t_test(
        spark.createDataFrame(values, "group string, x double"), "x"
    )
    assert_same_rows(
        result, [(2, 2, 2.0, 5.0, -3.0, 2, 1 - 3 / math.sqrt(11), False, -3.0, "large")]
    )

    with_outlier_df = spark.createDataFrame(
        [*values, ("b", 5.0), ("b", 5.0), ("b", 500.0)], "group string, x double"
    )
    assert trimmed_t_test(with_outlier_df, "x").first()[:4] == (2, 4, 2.0, 5.0)


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    crosstab = spark.createDataFrame(
        [(30, 0, 10), (10, 0, 30)], "left long, unused long, right long"
    )
    expected = (
        80,
        1,
        18.05,
        math.erfc(math.sqrt(18.05 / 2)),
        True,
        math.sqrt(18.05 / 80),
    )
    assert_same_rows(chi_square_test(crosstab, crosstab.columns), [expected])


def test_report_matches_individual_hypothesis_tests(spark, sample_dir):
    report = sales_effects.hypothesis_test_report(spark, sample_dir).collect()
    assert len({report_row.test for report_row in report}) == 7
    for test_name, *actual in report:
        rows = getattr(sales_effects, test_name)(spark, sample_dir).collect()
        row = rows[0]
        if test_name.startswith("ttest"):
            expected = (
                row.n_a + row.n_b,
                row.t_stat,
                row.dof,
                row.p_value,
                row.cohens_d,
                row.reject,
            )
        elif test_name.startswith("chi"):
            expected = row.n, row.chi2, row.dof, row.p_value, row.cramers_v, row.reject
        else:
            expected = (
                sum(group.n_rows for group in rows),
                row.f_stat,
                row.dof_between,
                row.p_value,
                None,
                row.reject,
            )
        assert_same_rows([actual], [expected])
        assert row.reject == (row.p_value < 0.05)


def test_constant_sales_yield_null_statistics(spark, tmp_path):
    rows = [(i, date(2017, 3, 1 + i % 7), i % 2, "A", 0.1, i % 2) for i in range(42)]
    input_dir = write_tables(
        tmp_path,
        sales_train=rows,
        stores=[(0, "C", "S", "A", 1), (1, "C", "T", "B", 1)],
    )
    report = sales_effects.hypothesis_test_report(spark, input_dir).collect()
    assert sorted(row.n for row in report) == [0, 0, 42, 42, 42, 42, 42]
    assert {row[2:] for row in report} == {(None,) * 5}
