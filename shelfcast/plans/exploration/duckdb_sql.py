"""What the exploratory queries compute, stated in plain DuckDB SQL. The tests compare the two."""

from shelfcast.plans.features.duckdb_sql import (
    SALES_WITH_HOLIDAY_COPIES,
    FEATURE_ROWS,
    OIL_PRICE_IMPUTATION,
)

MEASURED_VALUES = """
    SELECT 'sales' AS measure, date, sales AS value FROM sales_train
    UNION ALL
    SELECT 'transactions', date, transactions FROM (SELECT DISTINCT * FROM store_transactions)
"""

DAILY_MEANS = f"""
    SELECT measure, date, count(*) AS n_values, avg(value) AS daily_mean
    FROM ({MEASURED_VALUES}) WHERE value IS NOT NULL GROUP BY ALL
"""

DAILY_TRENDS = f"""
    WITH days AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY date) AS i FROM ({DAILY_MEANS}))
    SELECT d.measure, d.date, d.n_values, d.daily_mean,
           sum(e.daily_mean * pow(0.75, d.i - e.i) * CASE WHEN e.i = 1 THEN 1 ELSE 0.25 END) AS smoothed
    FROM days d JOIN days e ON e.measure = d.measure AND e.i <= d.i
    GROUP BY ALL
"""

CALENDAR_PROFILES = f"""
    SELECT measure, grain,
           CASE grain WHEN 'day_of_week' THEN isodow(date) ELSE date_part(grain, date) END::INT AS period,
           count(*) AS n_days, avg(daily_mean) AS mean_value
    FROM (SELECT *, unnest(['day_of_week', 'month', 'quarter', 'year']) AS grain FROM ({DAILY_MEANS}))
    GROUP BY ALL
"""

_PAIRWISE_CORRELATION = """
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
           CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
                 AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
                THEN corr(a.value, b.value) END AS r
    FROM observations a JOIN observations b USING (observation)
    GROUP BY a.feature, b.feature
"""

OIL_SALES_CORRELATION = f"""
    WITH means AS ({DAILY_MEANS}),
    days AS (
        SELECT date, dcoilwtico, s.daily_mean AS sales, t.daily_mean AS transactions
        FROM ({OIL_PRICE_IMPUTATION})
        LEFT JOIN (FROM means WHERE measure = 'sales') s USING (date)
        LEFT JOIN (FROM means WHERE measure = 'transactions') t USING (date)
        UNION ALL SELECT DATE 'infinity', NULL, NULL, NULL
    ),
    observations AS (
        SELECT date AS observation, feature, value
        FROM days UNPIVOT INCLUDE NULLS (value FOR feature IN (dcoilwtico, sales, transactions))
    )
    {_PAIRWISE_CORRELATION}
"""

STORE_DAY_SALES_TRAFFIC = """
    SELECT date, store_nbr, count(*) AS n_rows, coalesce(sum(sales), 0) AS total_sales, transactions
    FROM sales_train LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
    GROUP BY ALL
"""

SALES_TRAFFIC_REGRESSION = f"""
    SELECT count(*) AS n,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r2
    FROM (SELECT transactions AS x, total_sales AS y FROM ({STORE_DAY_SALES_TRAFFIC})) WHERE x IS NOT NULL
"""

HOLIDAY_SALES_IMPACT = """
    SELECT date, type AS holiday_type, locale, locale_name, description, transferred,
           (SELECT avg(sales) FROM sales_train s WHERE s.date = h.date) AS mean_sales
    FROM holidays_events h WHERE date BETWEEN '2013-01-01' AND '2017-08-15' AND type IS NOT NULL
"""

SUMMARY_STATISTICS = f"""
    SELECT measure, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
           stddev_samp(value) AS std, CASE WHEN measure = 'sales' THEN coalesce(sum(value), 0) END AS total
    FROM (VALUES ('sales'), ('transactions'), ('dcoilwtico')) measures(measure)
    LEFT JOIN (
        {MEASURED_VALUES} UNION ALL SELECT 'dcoilwtico', date, dcoilwtico FROM ({OIL_PRICE_IMPUTATION})
    ) USING (measure)
    GROUP BY measure
"""

DATASET_OVERVIEW = """
    SELECT count(*) AS n_train_rows, (SELECT count(*) FROM sales_test) AS n_test_rows,
           (SELECT count(*) FROM stores) AS n_stores, (SELECT count(DISTINCT city) FROM stores) AS n_cities,
           (SELECT count(DISTINCT state) FROM stores) AS n_states,
           array(SELECT DISTINCT type FROM stores WHERE type IS NOT NULL ORDER BY type) AS store_types,
           count(DISTINCT store_nbr) AS n_selling_stores, count(DISTINCT family) AS n_families,
           count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
    FROM sales_train
"""

STORE_TYPE_COUNTS = "SELECT type AS store_type, count(*) AS n_stores FROM stores WHERE type IS NOT NULL GROUP BY type"

TOP_FAMILIES = f"""
    SELECT family, row_number() OVER (ORDER BY round(avg(sales), 9) DESC, family)::INT AS rank,
           count(*) AS n_rows, avg(sales) AS mean_sales
    FROM ({SALES_WITH_HOLIDAY_COPIES}) WHERE sales IS NOT NULL GROUP BY family QUALIFY rank <= 10
"""

TOP_STORES = """
    SELECT store_nbr, row_number() OVER (ORDER BY round(coalesce(sum(sales), 0), 6) DESC, store_nbr)::INT AS rank,
           coalesce(sum(sales), 0) AS total_sales
    FROM sales_train GROUP BY store_nbr QUALIFY rank <= 20
"""

STORE_TYPE_SALES_SHARE = f"""
    SELECT type AS store_type, row_number() OVER (ORDER BY round(avg(sales), 9) DESC, type)::INT AS rank,
           count(DISTINCT store_nbr) AS n_stores, avg(sales) AS mean_sales,
           100 * avg(sales) / nullif(sum(avg(sales)) OVER (), 0) AS share_pct
    FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN stores USING (store_nbr) WHERE sales IS NOT NULL AND type IS NOT NULL GROUP BY type
"""

CLUSTER_SALES_RANKING = f"""
    SELECT cluster, row_number() OVER (ORDER BY round(avg(sales), 9) DESC, cluster)::INT AS rank,
           count(*) AS n_rows, avg(sales) AS mean_sales
    FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN stores USING (store_nbr)
    WHERE sales IS NOT NULL AND cluster IS NOT NULL GROUP BY cluster
"""

GEOGRAPHIC_SALES_RANKING = """
    SELECT level, place, row_number() OVER (PARTITION BY level ORDER BY round(avg(sales), 9) DESC, place)::INT AS rank,
           count(*) AS n_rows, avg(sales) AS mean_sales
    FROM sales_train JOIN (FROM stores UNPIVOT (place FOR level IN (city, state))) USING (store_nbr)
    WHERE sales IS NOT NULL GROUP BY level, place QUALIFY level = 'state' OR rank <= 15
"""

HIGH_PERFORMING_STORES = f"""
    SELECT store_nbr, mean_sales, quantile_cont(mean_sales, 0.75) OVER () AS threshold,
           coalesce(round(mean_sales, 9) >= round(threshold, 9), false)::INT AS high_performance
    FROM (SELECT store_nbr, avg(sales) AS mean_sales FROM ({SALES_WITH_HOLIDAY_COPIES}) GROUP BY store_nbr)
"""

SALES_BY_STATE_AND_PERFORMANCE = f"""
    SELECT coalesce(state, 'missing') AS state, high_performance, sales
    FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN ({HIGH_PERFORMING_STORES}) USING (store_nbr) LEFT JOIN stores USING (store_nbr)
"""

STATE_PERFORMANCE_SUMMARY = f"""
    SELECT state, row_number() OVER (ORDER BY round(avg(sales), 9) DESC NULLS LAST, state)::INT AS rank,
           count(*) AS n_rows, sum(high_performance)::BIGINT AS n_high, avg(high_performance) AS high_share,
           avg(sales) AS mean_sales
    FROM ({SALES_BY_STATE_AND_PERFORMANCE}) GROUP BY state
"""

SALES_QUARTILE_LABELS = f"""
    SELECT id, sales,
           CASE WHEN sales <= q[1] THEN 'Low' WHEN sales <= q[2] THEN 'Medium-Low'
                WHEN sales <= q[3] THEN 'Medium-High' WHEN sales > q[3] THEN 'High' END AS sales_category,
           q[1] AS q1, q[2] AS q2, q[3] AS q3
    FROM (SELECT *, (SELECT quantile_cont(sales, [0.25, 0.5, 0.75]) FROM ({SALES_WITH_HOLIDAY_COPIES})) AS q FROM sales_train)
"""

SALES_BY_PROMOTION_AND_LEVEL = f"""
    SELECT onpromotion, sales_category FROM ({SALES_WITH_HOLIDAY_COPIES}) JOIN ({SALES_QUARTILE_LABELS}) USING (id)
    WHERE onpromotion IS NOT NULL AND sales_category IS NOT NULL
"""

PROMO_QUARTILE_CROSSTAB = f"""
    SELECT onpromotion, count(*) FILTER (sales_category = 'Low') AS q1_low,
           count(*) FILTER (sales_category = 'Medium-Low') AS q2_med_low,
           count(*) FILTER (sales_category = 'Medium-High') AS q3_med_high,
           count(*) FILTER (sales_category = 'High') AS q4_high
    FROM ({SALES_BY_PROMOTION_AND_LEVEL}) GROUP BY onpromotion
"""

SALES_OUTLIER_FILTER = """
    WITH quartiles AS (SELECT store_nbr, family, quantile_cont(sales, [0.25, 0.75]) AS q FROM sales_train GROUP BY ALL)
    SELECT id, date, store_nbr, family, sales,
           q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound
    FROM sales_train JOIN quartiles USING (store_nbr, family)
    WHERE sales BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9
"""

# The training rows' numeric columns in long form. One more row of nulls names every feature even without data.
FEATURE_OBSERVATIONS = f"""
    SELECT observation, id, feature, value
    FROM (
        SELECT row_number() OVER () AS observation, *
        FROM (SELECT * FROM ({FEATURE_ROWS}) WHERE split = 'train' UNION ALL BY NAME SELECT NULL AS id)
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        sales, onpromotion, dcoilwtico, transactions, year, month, day, dayofweek, cluster, promo_roll_sum_7,
        promo_roll_sum_30, is_weekend, is_holiday, promo_weekend_interaction, month_sin, month_cos, dow_sin, dow_cos,
        oil_pct_change, days_since_last_promo, days_to_holiday, days_from_holiday
    ))
"""

FEATURE_CORRELATION_MATRIX = f"WITH observations AS MATERIALIZED ({FEATURE_OBSERVATIONS}) {_PAIRWISE_CORRELATION}"

TOP_SALES_CORRELATIONS = f"""
    SELECT feature_b AS feature, row_number() OVER (ORDER BY round(r, 11) DESC NULLS LAST, feature_b)::INT AS rank, n, r
    FROM ({FEATURE_CORRELATION_MATRIX}) WHERE feature_a = 'sales' AND feature_b <> 'sales' QUALIFY rank <= 15
"""

FEATURE_HISTOGRAMS = f"""
    WITH shown AS (
        SELECT feature, value, CASE WHEN feature LIKE 'promo_roll%' THEN 30 ELSE 50 END AS k
        FROM ({FEATURE_OBSERVATIONS})
        WHERE value IS NOT NULL AND (feature = 'days_since_last_promo' AND value >= 0 OR feature IN (
            'promo_roll_sum_7', 'promo_roll_sum_30', 'days_to_holiday', 'days_from_holiday', 'oil_pct_change'
        ))
    ),
    ranges AS (
        SELECT feature, k, min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
               max(value) + 0.5 * (min(value) = max(value))::INT AS hi
        FROM shown GROUP BY ALL
    ),
    binned AS (
        SELECT feature, least(floor(k * (value - lo) / (hi - lo)), k - 1)::INT AS bin, count(*) AS n
        FROM shown JOIN ranges USING (feature, k) GROUP BY ALL
    )
    SELECT feature, bin, lo, hi, coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
"""

FEATURE_MEANS_BY_SALES_LEVEL = f"""
    WITH observations AS (FROM ({FEATURE_OBSERVATIONS}) WHERE feature <> 'sales'),
    grid AS (
        SELECT unnest(['Low', 'Medium-Low', 'Medium-High', 'High']) AS sales_category, feature
        FROM (SELECT DISTINCT feature FROM observations)
    )
    SELECT sales_category, feature, count(value) AS n, avg(value) AS mean_value
    FROM grid LEFT JOIN (FROM observations JOIN ({SALES_QUARTILE_LABELS}) USING (id)) USING (sales_category, feature)
    GROUP BY ALL
"""
