"""What the rule-based forecasts compute, stated in plain DuckDB SQL. The tests compare the two."""

_SALES_WINDOWS_SQL = """
    SELECT store_nbr, family, pred_start, list(greatest(coalesce(sales, 0), 0) ORDER BY date) AS days
    FROM (
        SELECT *, pred_start + unnest(range(-200, 16))::INT AS date
        FROM (SELECT *, {start} AS pred_start FROM (SELECT DISTINCT store_nbr, family FROM sales_train))
    )
    LEFT JOIN (SELECT store_nbr, family, date, avg(sales) AS sales FROM sales_train GROUP BY ALL)
        USING (store_nbr, family, date)
    GROUP BY ALL
"""

TEST_WINDOWS_SQL = _SALES_WINDOWS_SQL.format(start="DATE '2017-07-26'")
BACKTEST_WINDOWS_SQL = _SALES_WINDOWS_SQL.format(
    start="DATE '2017-07-09' - 7 * unnest(range(20))::INT"
)

_BASELINE_PREDICTIONS_SQL = """
    SELECT unnest(['last_value', 'same_weekday', 'history_mean', 'smoothed']) AS model, store_nbr, family, pred_start,
           step + 1 AS horizon_day, pred_start + step AS date,
           unnest([days[200], days[194 + step % 7], history_mean, smoothed]) AS prediction, days[201 + step] AS target
    FROM (
        SELECT *, list_avg(days[:200]) AS history_mean,
               list_reduce(days[:200], lambda y, x: 0.75 * y + 0.25 * x) AS smoothed, unnest(range(16))::INT AS step
        FROM ({windows})
    )
"""

BASELINE_FORECASTS_SQL = f"SELECT * EXCLUDE (pred_start) FROM ({_BASELINE_PREDICTIONS_SQL.format(windows=TEST_WINDOWS_SQL)})"

BASELINE_BACKTEST_SQL = f"""
    SELECT model, pred_start, count(*) AS n_cells, sqrt(avg(square)) AS overall_rmsle,
           sqrt(avg(square) FILTER (horizon_day <= 5)) AS public_rmsle,
           sqrt(avg(square) FILTER (horizon_day > 5)) AS private_rmsle
    FROM (
        SELECT *, pow(ln(1 + prediction) - ln(1 + target), 2) AS square
        FROM ({_BASELINE_PREDICTIONS_SQL.format(windows=BACKTEST_WINDOWS_SQL)})
    )
    GROUP BY ALL
"""

RECURSIVE_BASELINE_FORECAST_SQL = f"""
    WITH RECURSIVE paths AS (
        SELECT store_nbr, family, pred_start, days[201:] AS targets, 0 AS horizon_day, days[194:200] AS week
        FROM ({TEST_WINDOWS_SQL})
        UNION ALL
        SELECT store_nbr, family, pred_start, targets, horizon_day + 1, list_append(week[2:], list_avg(week))
        FROM paths WHERE horizon_day < 16
    )
    SELECT store_nbr, family, horizon_day, pred_start + horizon_day - 1 AS date, week[7] AS prediction,
           targets[horizon_day] AS target
    FROM paths WHERE horizon_day > 0
"""
