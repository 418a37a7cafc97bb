"""What the feature queries compute, stated in plain DuckDB SQL. The tests compare the two."""

ALL_SALES = """
    SELECT 'train' AS split, id, date, store_nbr, family, sales, onpromotion FROM sales_train
    UNION ALL
    SELECT 'test', id, date, store_nbr, family, NULL, onpromotion FROM sales_test
"""

MERGED_ROWS = f"""
    SELECT s.*, h.type AS holiday_type, h.locale, h.locale_name,
           row_number() OVER (
               PARTITION BY split, id ORDER BY h.type NULLS LAST, h.locale NULLS LAST, h.locale_name NULLS LAST
           )::INT AS copy_no
    FROM ({ALL_SALES}) s LEFT JOIN holidays_events h USING (date)
"""

SALES_WITH_HOLIDAY_COPIES = (
    "SELECT s.* FROM sales_train s LEFT JOIN holidays_events h USING (date)"
)

OIL_PRICE_IMPUTATION = """
    WITH numbered AS (SELECT *, row_number() OVER (ORDER BY date) AS i FROM oil_prices),
    known AS (SELECT i, dcoilwtico AS price FROM numbered WHERE dcoilwtico IS NOT NULL),
    filled AS (
        SELECT n.date, n.dcoilwtico IS NULL AS was_missing,
               CASE WHEN n.dcoilwtico IS NOT NULL THEN n.dcoilwtico
                    WHEN a.price IS NULL OR b.price IS NULL THEN coalesce(a.price, b.price)
                    ELSE (a.price + (a.price + (b.price - a.price) * ((n.i - a.i) / (b.i - a.i)))) / 2
               END AS dcoilwtico
        FROM numbered n ASOF LEFT JOIN known a ON n.i >= a.i ASOF LEFT JOIN known b ON n.i <= b.i
    )
    SELECT date, dcoilwtico, was_missing,
           coalesce(dcoilwtico / nullif(lag(dcoilwtico) OVER (ORDER BY date), 0) - 1, 0) AS oil_pct_change
    FROM filled
"""

SALES_ENRICHMENT = f"""
    SELECT split, id, copy_no, date, store_nbr, family, sales, onpromotion, dcoilwtico, city, state,
           type AS store_type, cluster, holiday_type, locale, locale_name, coalesce(transactions, 0) AS transactions
    FROM ({MERGED_ROWS})
    LEFT JOIN ({OIL_PRICE_IMPUTATION}) USING (date)
    LEFT JOIN stores USING (store_nbr)
    LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
"""

CALENDAR_FEATURES = f"""
    SELECT split, id, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
           (isodow(date) - 1)::INT AS dayofweek, (isodow(date) >= 6)::INT AS is_weekend,
           round(sin(2 * pi() * month(date) / 12), 14) AS month_sin,
           round(cos(2 * pi() * month(date) / 12), 14) AS month_cos,
           round(sin(2 * pi() * (isodow(date) - 1) / 7), 14) AS dow_sin,
           round(cos(2 * pi() * (isodow(date) - 1) / 7), 14) AS dow_cos
    FROM ({ALL_SALES})
"""

PROMO_ROLLING_SUMS = f"""
    SELECT split, id, copy_no, date, store_nbr, family, onpromotion,
           sum(onpromotion) OVER (series ROWS 6 PRECEDING)::DOUBLE AS promo_roll_sum_7,
           sum(onpromotion) OVER (series ROWS 29 PRECEDING)::DOUBLE AS promo_roll_sum_30
    FROM ({MERGED_ROWS})
    WINDOW series AS (PARTITION BY split, store_nbr, family ORDER BY date, id, copy_no)
"""

INTERACTION_FEATURES = f"""
    SELECT split, id, copy_no, onpromotion * (isodow(date) >= 6)::INT AS promo_weekend_interaction,
           store_nbr || '_' || family AS store_family_interaction,
           onpromotion || '_' || promo_roll_sum_7::BIGINT || '.0' AS onpromo_promo_sum7_interaction,
           onpromotion || '_' || state AS onpromo_state_interaction,
           promo_roll_sum_7::BIGINT || '.0_' || state AS promo_sum7_state_interaction
    FROM ({PROMO_ROLLING_SUMS}) LEFT JOIN stores USING (store_nbr)
"""

DAYS_SINCE_PROMOTION = f"""
    SELECT split, id, date, store_nbr, family,
           coalesce(date - max(date) FILTER (onpromotion = 1) OVER series, -1)::INT AS days_since_last_promo,
           coalesce(date - max(date) FILTER (onpromotion >= 1) OVER series, -1)::INT AS days_since_any_promo
    FROM ({ALL_SALES})
    WINDOW series AS (PARTITION BY split, store_nbr, family ORDER BY date, id)
"""

HOLIDAY_DISTANCE_BY_DATE = f"""
    SELECT d.date, (min(h.date) FILTER (h.date >= d.date) - d.date)::INT AS days_to_holiday,
           (d.date - coalesce(max(h.date) FILTER (h.date < d.date), min(h.date)))::INT AS days_from_holiday
    FROM (SELECT DISTINCT date FROM ({ALL_SALES})) d LEFT JOIN holidays_events h ON h.type = 'Holiday'
    GROUP BY d.date
"""

HOLIDAY_PROXIMITY = f"""
    SELECT split, id, date, days_to_holiday, days_from_holiday
    FROM ({ALL_SALES}) JOIN ({HOLIDAY_DISTANCE_BY_DATE}) USING (date)
"""

FEATURE_ROWS = f"""
    SELECT e.*, year, month, day, dayofweek, promo_roll_sum_7, promo_roll_sum_30, is_weekend,
           coalesce(holiday_type = 'Holiday', false)::INT AS is_holiday,
           i.* EXCLUDE (split, id, copy_no), month_sin, month_cos, dow_sin, dow_cos, oil_pct_change,
           days_since_last_promo, days_to_holiday, days_from_holiday
    FROM ({SALES_ENRICHMENT}) e
    JOIN ({CALENDAR_FEATURES}) USING (split, id)
    JOIN ({PROMO_ROLLING_SUMS}) USING (split, id, copy_no)
    JOIN ({INTERACTION_FEATURES}) i USING (split, id, copy_no)
    JOIN ({DAYS_SINCE_PROMOTION}) USING (split, id)
    JOIN ({HOLIDAY_PROXIMITY}) USING (split, id)
    LEFT JOIN ({OIL_PRICE_IMPUTATION}) o ON o.date = e.date
"""

FEATURE_TABLE = f"""
    SELECT * REPLACE (
        dense_rank() OVER (ORDER BY coalesce(family, 'missing'))::INT - 1 AS family,
        dense_rank() OVER (ORDER BY coalesce(city, 'missing'))::INT - 1 AS city,
        dense_rank() OVER (ORDER BY coalesce(state, 'missing'))::INT - 1 AS state,
        dense_rank() OVER (ORDER BY coalesce(store_type, 'missing'))::INT - 1 AS store_type,
        dense_rank() OVER (ORDER BY coalesce(holiday_type, 'missing'))::INT - 1 AS holiday_type,
        dense_rank() OVER (ORDER BY coalesce(locale_name, 'missing'))::INT - 1 AS locale_name,
        dense_rank() OVER (ORDER BY coalesce(store_family_interaction, 'missing'))::INT - 1
            AS store_family_interaction,
        dense_rank() OVER (ORDER BY coalesce(onpromo_promo_sum7_interaction, 'missing'))::INT - 1
            AS onpromo_promo_sum7_interaction,
        dense_rank() OVER (ORDER BY coalesce(onpromo_state_interaction, 'missing'))::INT - 1
            AS onpromo_state_interaction,
        dense_rank() OVER (ORDER BY coalesce(promo_sum7_state_interaction, 'missing'))::INT - 1
            AS promo_sum7_state_interaction
    )
    FROM ({FEATURE_ROWS})
"""

SINGLE_HOLIDAY_JOIN = f"""
    SELECT split, id, date, h.type AS holiday_type, locale, locale_name,
           count(h.date) OVER (PARTITION BY split, id) AS n_events,
           coalesce(h.type = 'Holiday', false)::INT AS is_holiday
    FROM ({ALL_SALES}) LEFT JOIN holidays_events h USING (date)
    QUALIFY row_number() OVER (
        PARTITION BY split, id ORDER BY is_holiday DESC, h.type NULLS LAST, locale NULLS LAST, locale_name NULLS LAST
    ) = 1
"""

PROMO_CALENDAR_WINDOWS = f"""
    SELECT split, id, date, store_nbr, family,
           coalesce(sum(onpromotion) OVER (series RANGE INTERVAL 6 DAYS PRECEDING), 0)::BIGINT AS promo_sum_7d,
           coalesce(sum(onpromotion) OVER (series RANGE INTERVAL 29 DAYS PRECEDING), 0)::BIGINT AS promo_sum_30d,
           coalesce(date - max(date) FILTER (onpromotion = 1) OVER series, -1)::INT AS days_since_last_promo
    FROM ({ALL_SALES})
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
"""

JOIN_COVERAGE_AUDIT = f"""
    WITH checked AS (
        SELECT s.*,
               greatest(1, (SELECT count(*) FROM holidays_events h WHERE h.date = s.date)) AS copies,
               date NOT IN (SELECT date FROM oil_prices) AS no_oil_row,
               date IN (SELECT date FROM oil_prices WHERE dcoilwtico IS NULL) AS null_oil,
               store_nbr NOT IN (SELECT store_nbr FROM stores) AS unlisted,
               NOT EXISTS (
                   SELECT 1 FROM store_transactions t
                   WHERE t.date = s.date AND t.store_nbr = s.store_nbr AND t.transactions IS NOT NULL
               ) AS no_transactions,
               row_number() OVER (PARTITION BY split, date, store_nbr, family) > 1 AS repeated
        FROM ({ALL_SALES}) s
    )
    SELECT split, count(id) AS n_rows, coalesce(sum(copies), 0)::BIGINT AS n_merged_rows,
           count(id) FILTER (no_oil_row) AS n_no_oil_row, count(id) FILTER (null_oil) AS n_null_oil,
           count(id) FILTER (unlisted) AS n_unlisted_store, count(id) FILTER (no_transactions) AS n_no_transactions,
           count(id) FILTER (onpromotion IS NULL) AS n_null_onpromotion, count(id) FILTER (repeated) AS n_repeated_keys
    FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN checked USING (split)
    GROUP BY split
"""
