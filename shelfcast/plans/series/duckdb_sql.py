"""What the series queries compute, stated in plain DuckDB SQL. The tests compare the two."""

from shelfcast.columns import TEXT_INTERACTIONS
from shelfcast.plans.features.duckdb_sql import ALL_SALES, FEATURE_ROWS
from shelfcast.plans.series.cache import AVERAGED_FEATURES, CACHED_FEATURES
from shelfcast.plans.series.categories import CATEGORICAL_FEATURES
from shelfcast.plans.series.samples import KNOWN_FUTURE_FEATURES

SERIES_DAYS = f"""
    WITH sales AS ({ALL_SALES})
    SELECT store_nbr, family, first_date, first_date + unnest(range(last_date - first_date + 1))::INT AS date
    FROM (SELECT DISTINCT store_nbr, family, min(date) OVER () AS first_date, max(date) OVER () AS last_date FROM sales)
"""

DENSE_DAILY_PANEL = f"""
    SELECT store_nbr, family, date, count(id) AS n_rows,
           coalesce(avg(sales), 0) AS sales, coalesce(avg(onpromotion), 0) AS onpromotion
    FROM ({SERIES_DAYS}) LEFT JOIN ({ALL_SALES}) USING (store_nbr, family, date) GROUP BY ALL
"""

SALES_MATRIX_CELLS = """
    WITH known AS (FROM sales_train WHERE sales IS NOT NULL),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT date) FROM known)) AS date
        FROM (SELECT DISTINCT store_nbr, family FROM known)
    )
    SELECT store_nbr, family, date, coalesce(avg(sales), 0) AS sales
    FROM grid LEFT JOIN known USING (store_nbr, family, date) GROUP BY ALL
"""

ACTIVE_SERIES = """
    SELECT store_nbr, family, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
    FROM sales_train WHERE date BETWEEN '2016-01-01' AND '2017-07-09' GROUP BY ALL
"""

LABEL_DICTIONARY = f"""
    WITH labels AS (
        SELECT {", ".join(f"coalesce({name}::VARCHAR, 'MISSING') AS {name}" for name in CATEGORICAL_FEATURES)}
        FROM ({FEATURE_ROWS})
    )
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value)::INT - 1 AS code,
           count(*) OVER (PARTITION BY feature) AS n_classes
    FROM (SELECT DISTINCT * FROM labels UNPIVOT (value FOR feature IN ({", ".join(CATEGORICAL_FEATURES)})))
"""

VOCABULARY_SIZES = (
    f"SELECT feature, count(*) AS n_classes FROM ({LABEL_DICTIONARY}) GROUP BY feature"
)

SERIES_STATIC_FEATURES = f"""
    SELECT store_nbr, family, city, state, type AS store_type, cluster,
           dense_rank() OVER (ORDER BY coalesce(city, 'MISSING'))::INT - 1 AS city_encoded,
           dense_rank() OVER (ORDER BY coalesce(state, 'MISSING'))::INT - 1 AS state_encoded,
           dense_rank() OVER (ORDER BY coalesce(type, 'MISSING'))::INT - 1 AS store_type_encoded,
           dense_rank() OVER (ORDER BY coalesce(cluster::VARCHAR, 'MISSING'))::INT - 1 AS cluster_encoded,
           dense_rank() OVER (ORDER BY store_nbr::VARCHAR)::INT - 1 AS store_nbr_encoded,
           dense_rank() OVER (ORDER BY family)::INT - 1 AS family_encoded
    FROM (SELECT DISTINCT split, store_nbr, family FROM ({ALL_SALES})) LEFT JOIN stores USING (store_nbr)
    QUALIFY split = 'train'
"""

STATIC_CODE_LISTS = f"""
    SELECT store_nbr, family,
           [city_encoded, state_encoded, store_type_encoded, cluster_encoded, store_nbr_encoded, family_encoded]
               AS static_cat
    FROM ({SERIES_STATIC_FEATURES})
"""

_ENCODED_COLUMNS_SQL = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'MISSING'))::INT - 1 AS {name}_encoded"
    for name in TEXT_INTERACTIONS
)
_DAILY_AGGREGATES_SQL = ", ".join(
    (
        f"coalesce(avg({name}), {-1 if name == 'days_since_last_promo' else 0}) AS {name}"
        if name in AVERAGED_FEATURES
        else f"coalesce(last({name} ORDER BY split DESC, id, copy_no), 0) AS {name}"
    )
    for name in CACHED_FEATURES
)

CACHED_DAYS = f"""
    SELECT store_nbr, family, first_date, date, {_DAILY_AGGREGATES_SQL}
    FROM ({SERIES_DAYS}) LEFT JOIN (SELECT *, {_ENCODED_COLUMNS_SQL} FROM ({FEATURE_ROWS})) USING (store_nbr, family, date)
    GROUP BY ALL
"""

SERIES_CACHE = f"""
    SELECT store_nbr, family, first_date,
           {", ".join(f"list({name} ORDER BY date) AS {name}" for name in CACHED_FEATURES)}
    FROM ({CACHED_DAYS}) GROUP BY ALL
"""

SERIES_CACHE_DESCRIPTION = f"""
    SELECT feature, count(DISTINCT (store_nbr, family)) AS n_series, count(DISTINCT date)::INT AS n_days,
           min(value) AS min_value, max(value) AS max_value, avg(abs(value)) AS mean_abs,
           (SELECT count(DISTINCT store_nbr) FROM sales_train) AS n_stores,
           (SELECT count(DISTINCT family) FROM sales_train) AS n_families,
           (SELECT count(DISTINCT (store_nbr, family)) FROM sales_train) AS n_combinations
    FROM ({CACHED_DAYS}) UNPIVOT (value FOR feature IN ({", ".join(CACHED_FEATURES)}))
    GROUP BY feature
"""

WINDOW_SAMPLES = f"""
    WITH days AS (
        SELECT *, DATE '2017-07-26' AS pred_start, DATE '2017-07-26' + unnest(range(-200, 16))::INT AS date
        FROM ({STATIC_CODE_LISTS})
    )
    SELECT store_nbr, family, pred_start,
           list(coalesce(sales, 0) ORDER BY date) FILTER (date < pred_start) AS sales_hist,
           list(coalesce(sales, 0) ORDER BY date) FILTER (date >= pred_start) AS sales_target,
           {", ".join(f"list(coalesce({name}, 0) ORDER BY date) AS {name}" for name in CACHED_FEATURES[1:])},
           static_cat
    FROM days LEFT JOIN ({CACHED_DAYS}) USING (store_nbr, family, date) GROUP BY ALL
"""

TEMPORAL_STARTS = f"""
    SELECT 'train' AS split, store_nbr, family, DATE '2017-07-09' - 7 * unnest(range(20))::INT AS pred_start
    FROM ({ACTIVE_SERIES})
    UNION SELECT 'val', store_nbr, family, DATE '2017-07-25' FROM sales_train
    UNION SELECT 'test', store_nbr, family, DATE '2017-07-26' FROM sales_train
"""

SUBMISSION_STARTS = """
    SELECT 'train' AS split, store_nbr, family, DATE '2017-07-05' - 7 * unnest(range(16))::INT AS pred_start
    FROM (SELECT DISTINCT store_nbr, family FROM sales_train)
    UNION SELECT 'val', store_nbr, family, DATE '2017-07-26' FROM sales_train
    UNION SELECT 'test', store_nbr, family, DATE '2017-08-16' FROM sales_train
"""

_SAMPLES_TEMPLATE = """
    SELECT split, store_nbr, family, pred_start,
           list(coalesce(sales, 0) ORDER BY date) FILTER (date < pred_start) AS sales_hist,
           list(coalesce(sales, 0) ORDER BY date) FILTER (date >= pred_start) AS sales_target,
           list(coalesce(onpromotion, 0) ORDER BY date) AS onpromotion,
           count(sales) FILTER (date < pred_start) AS seen_history,
           count(sales) FILTER (date >= pred_start) AS seen_target
    FROM (SELECT *, pred_start + unnest(range(-200, 16))::INT AS date FROM ({starts}))
    LEFT JOIN (
        SELECT store_nbr, family, date, avg(sales) AS sales, avg(onpromotion) AS onpromotion FROM ({rows}) GROUP BY ALL
    ) USING (store_nbr, family, date)
    GROUP BY ALL
"""

TEMPORAL_SPLIT_SAMPLES = f"""
    SELECT * EXCLUDE (seen_history, seen_target)
    FROM ({_SAMPLES_TEMPLATE.format(starts=TEMPORAL_STARTS, rows="FROM sales_train")})
"""

SUBMISSION_SPLIT_SAMPLES = f"""
    SELECT * EXCLUDE (seen_history, seen_target)
             REPLACE (CASE WHEN split <> 'test' THEN sales_target END AS sales_target)
    FROM ({_SAMPLES_TEMPLATE.format(starts=SUBMISSION_STARTS, rows=ALL_SALES)})
"""

SAMPLE_VALIDATION = f"""
    SELECT split, count(pred_start) AS n_samples,
           count(DISTINCT (store_nbr, family)) FILTER (pred_start IS NOT NULL) AS n_series,
           coalesce(sum(200 - seen_history), 0)::BIGINT AS n_filled_history,
           coalesce(sum(16 - seen_target), 0)::BIGINT AS n_filled_target,
           count(*) FILTER (seen_history = 0) AS n_no_history,
           count(*) FILTER (list_min(sales_target) < 0) AS n_negative_target
    FROM (VALUES ('train'), ('val'), ('test')) splits(split)
    LEFT JOIN ({_SAMPLES_TEMPLATE.format(starts=TEMPORAL_STARTS, rows="FROM sales_train")}) USING (split)
    GROUP BY split
"""

SPLIT_LEAKAGE = """
    WITH presets(preset, base, offsets, val, test) AS (VALUES
        ('standard', DATE '2017-07-09', 20, DATE '2017-07-25', DATE '2017-07-26'),
        ('submission', DATE '2017-07-05', 16, DATE '2017-07-26', DATE '2017-08-16'),
        ('disjoint', DATE '2017-06-24', 20, DATE '2017-07-10', DATE '2017-07-26')
    ),
    starts AS (
        SELECT preset, 'train' AS split, base - 7 * unnest(range(offsets))::INT AS first_day FROM presets
        UNION ALL SELECT preset, 'val', val FROM presets
        UNION ALL SELECT preset, 'test', test FROM presets
    ),
    days AS (SELECT DISTINCT preset, split, first_day + unnest(range(16))::INT AS date FROM starts),
    shared AS (
        SELECT preset, a.split AS split_a, b.split AS split_b, date FROM days a JOIN days b USING (preset, date)
    ),
    pairs AS (
        SELECT preset, unnest(['train', 'train', 'val']) AS split_a, unnest(['val', 'test', 'test']) AS split_b
        FROM presets
    )
    SELECT preset, split_a, split_b, count(DISTINCT date)::INT AS shared_days, count(date) > 0 AS leaks,
           count(sales) AS shared_rows, count(DISTINCT (store_nbr, family)) FILTER (sales IS NOT NULL) AS shared_series
    FROM pairs LEFT JOIN shared USING (preset, split_a, split_b) LEFT JOIN sales_train USING (date)
    GROUP BY preset, split_a, split_b
"""

HORIZON_TRAINING_ROWS = f"""
    WITH cached AS ({CACHED_DAYS}),
    starts AS (SELECT store_nbr, family, pred_start FROM ({TEMPORAL_STARTS}) WHERE split = 'train'),
    levels AS (
        SELECT store_nbr, family, pred_start,
               {", ".join(f"sum(coalesce(sales, 0)) FILTER (date >= pred_start - {n}) / {n} AS sales_mean_{n}"
                          for n in (1, 2, 4, 8, 16))}
        FROM (SELECT *, pred_start + unnest(range(-16, 0))::INT AS date FROM starts)
        LEFT JOIN cached USING (store_nbr, family, date) GROUP BY ALL
    )
    SELECT store_nbr, family, pred_start, (date - pred_start + 1)::INT AS horizon_day,
           sales_mean_1, sales_mean_2, sales_mean_4, sales_mean_8, sales_mean_16,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in KNOWN_FUTURE_FEATURES)},
           static_cat, coalesce(sales, 0) AS target
    FROM (SELECT *, pred_start + unnest(range(16))::INT AS date FROM levels)
    JOIN ({STATIC_CODE_LISTS}) USING (store_nbr, family)
    LEFT JOIN cached USING (store_nbr, family, date)
"""
