"""DuckDB reference queries for the streaming tables. Tests compare against them once all files are processed."""

from shelfcast.plans.evaluation.duckdb_sql import SCORED_CELLS
from shelfcast.plans.exploration.duckdb_sql import STORE_DAY_SALES_TRAFFIC
from shelfcast.plans.ingest.duckdb_sql import LATEST_REVISIONS

DAILY_SALES = """
    SELECT date, count(*) AS n_rows, count(sales) AS n_values, coalesce(sum(sales), 0) AS total_sales,
           avg(sales) AS mean_sales
    FROM sales_train GROUP BY date
"""

PROMO_STATE = """
    SELECT store_nbr, family, last_date,
           coalesce(sum(onpromotion) FILTER (date > last_date - 7), 0)::BIGINT AS promo_sum_7d,
           coalesce(sum(onpromotion) FILTER (date > last_date - 30), 0)::BIGINT AS promo_sum_30d,
           max(date) FILTER (onpromotion = 1) AS last_promo_date,
           coalesce(last_date - last_promo_date, -1)::INT AS days_since_last_promo
    FROM (SELECT *, max(date) OVER (PARTITION BY store_nbr, family) AS last_date FROM sales_train)
    GROUP BY store_nbr, family, last_date
"""

REVISED_ROWS = f"""
    SELECT id, revision_id, date, store_nbr, family, sales, onpromotion, n_revisions
    FROM ({LATEST_REVISIONS})
    JOIN (SELECT id, count(DISTINCT revision_id) AS n_revisions FROM sales_revisions GROUP BY id) USING (id)
"""

SALES_PER_TRANSACTION = f"""
    SELECT date, store_nbr, total_sales, transactions, total_sales / nullif(transactions, 0) AS sales_per_transaction
    FROM ({STORE_DAY_SALES_TRAFFIC})
"""

FORECAST_SCORES = f"""
    SELECT run_id, horizon_day, count(*) AS n_cells, sqrt(avg(log_error * log_error)) AS rmsle,
           avg(abs(prediction - target)) AS mae
    FROM ({SCORED_CELLS}) WHERE actual IS NOT NULL GROUP BY ALL
"""
