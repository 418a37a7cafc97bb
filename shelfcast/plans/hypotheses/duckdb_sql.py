"""DuckDB reference SQL for the significance test statistics, used in parity tests. DuckDB provides no p-values."""

from shelfcast.plans.exploration.duckdb_sql import (
    SALES_BY_PROMOTION_AND_LEVEL,
    SALES_BY_STATE_AND_PERFORMANCE,
)
from shelfcast.plans.features.duckdb_sql import (
    SALES_WITH_HOLIDAY_COPIES,
    HOLIDAY_DISTANCE_BY_DATE,
    OIL_PRICE_IMPUTATION,
)

_TRIMMED_T_TEST = """
    WITH grouped AS (
        SELECT {key} sales, CASE WHEN {a} THEN 'a' WHEN {b} THEN 'b' END AS side FROM ({rows})
        WHERE sales IS NOT NULL AND side IS NOT NULL
    ),
    kept AS (
        SELECT *, quantile_cont(sales, [0.25, 0.75]) OVER (PARTITION BY {key} side) AS q FROM grouped
        QUALIFY sales BETWEEN q[1] - 1.5 * (q[2] - q[1]) - 1e-9 AND q[2] + 1.5 * (q[2] - q[1]) + 1e-9
    ),
    sides AS (
        SELECT {key} count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b,
               avg(sales) FILTER (side = 'a') AS mean_a, avg(sales) FILTER (side = 'b') AS mean_b,
               var_samp(sales) FILTER (side = 'a') AS var_a, var_samp(sales) FILTER (side = 'b') AS var_b
        FROM kept GROUP BY ALL
    ),
    pooled AS (SELECT *, nullif(sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)), 0) AS s FROM sides)
    SELECT {key} n_a, n_b, mean_a, mean_b, (mean_a - mean_b) / (s * sqrt(1 / n_a + 1 / n_b)) AS t_stat,
           CASE WHEN s > 0 THEN n_a + n_b - 2 END AS dof, (mean_a - mean_b) / s AS cohens_d,
           CASE WHEN abs(cohens_d) < 0.2 THEN 'small' WHEN abs(cohens_d) < 0.5 THEN 'medium'
                WHEN abs(cohens_d) >= 0.5 THEN 'large' END AS effect
    FROM pooled
"""

PROMOTION_T_STATISTIC = _TRIMMED_T_TEST.format(
    key="", a="onpromotion = 1", b="onpromotion = 0", rows=SALES_WITH_HOLIDAY_COPIES
)

FAMILY_PROMOTION_T_STATISTICS = _TRIMMED_T_TEST.format(
    key="family,", a="onpromotion = 1", b="onpromotion = 0", rows="FROM sales_train"
)

WEEKEND_T_STATISTIC = _TRIMMED_T_TEST.format(
    key="", a="isodow(date) >= 6", b="true", rows=SALES_WITH_HOLIDAY_COPIES
)

PRE_HOLIDAY_T_STATISTIC = _TRIMMED_T_TEST.format(
    key="",
    a="days_to_holiday BETWEEN 1 AND 3",
    b="days_to_holiday > 10",
    rows=f"FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN ({HOLIDAY_DISTANCE_BY_DATE}) USING (date)",
)

OIL_SHOCK_T_STATISTIC = _TRIMMED_T_TEST.format(
    key="",
    a="abs(oil_pct_change) > 2 * deviation",
    b="abs(oil_pct_change) <= deviation",
    rows=f"""
        SELECT *, stddev_samp(oil_pct_change) OVER () AS deviation
        FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN ({OIL_PRICE_IMPUTATION}) USING (date)
    """,
)

STORE_TYPE_F_STATISTIC = f"""
    WITH types AS (
        SELECT coalesce(type, 'missing') AS store_type, count(*) AS n_rows, avg(sales) AS mean_sales,
               count(*) * var_pop(sales) AS squares, sum(sum(sales)) OVER () / sum(count(*)) OVER () AS grand_mean
        FROM ({SALES_WITH_HOLIDAY_COPIES}) LEFT JOIN stores USING (store_nbr) WHERE sales IS NOT NULL GROUP BY 1
    )
    SELECT store_type, n_rows, mean_sales, count(*) OVER () - 1 AS dof_between,
           (sum(n_rows) OVER () - count(*) OVER ())::BIGINT AS dof_within,
           sum(n_rows * pow(mean_sales - grand_mean, 2)) OVER () / nullif(dof_between, 0)
               / nullif(sum(squares) OVER () / nullif(dof_within, 0), 0) AS f_stat
    FROM types
"""

_CHI_SQUARE = """
    WITH observed AS (SELECT {row} AS r, {column} AS c, count(*) AS o FROM ({rows}) GROUP BY ALL),
    shape AS (
        SELECT coalesce(sum(o), 0)::BIGINT AS n, least(count(DISTINCT r), count(DISTINCT c)) AS narrower,
               CASE WHEN narrower >= 2 THEN (count(DISTINCT r) - 1) * (count(DISTINCT c) - 1) END AS dof
        FROM observed
    ),
    cells AS (
        SELECT coalesce(o, 0) AS o, row_total * column_total / n AS e, CASE WHEN dof = 1 THEN 0.5 ELSE 0 END AS yates
        FROM shape
        JOIN (SELECT r, sum(o) AS row_total FROM observed GROUP BY r) ON dof > 0
        JOIN (SELECT c, sum(o) AS column_total FROM observed GROUP BY c) ON dof > 0
        LEFT JOIN observed USING (r, c)
    )
    SELECT n, dof, chi2, sqrt(chi2 / (n * (narrower - 1))) AS cramers_v
    FROM (SELECT *, (SELECT sum(pow(greatest(abs(o - e) - yates, 0), 2) / e) FROM cells) AS chi2 FROM shape)
"""

PROMOTION_LEVEL_CHI_SQUARE = _CHI_SQUARE.format(
    row="onpromotion", column="sales_category", rows=SALES_BY_PROMOTION_AND_LEVEL
)

STATE_PERFORMANCE_CHI_SQUARE = _CHI_SQUARE.format(
    row="state", column="high_performance", rows=SALES_BY_STATE_AND_PERFORMANCE
)
