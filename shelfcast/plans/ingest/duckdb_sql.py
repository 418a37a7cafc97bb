"""DuckDB reference SQL for the ingest jobs, used in parity tests."""

from shelfcast.sources.schemas import RAW_SOURCES, TABLE_SCHEMAS

SOURCE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(DISTINCT {column}) AS n_distinct,
           {f"coalesce(sum(length({column})), 0)" if dtype == "string" else "NULL"}::BIGINT AS n_chars,
           {f"min({column})" if dtype == "date" else "NULL"}::DATE AS first_date,
           {f"max({column})" if dtype == "date" else "NULL"}::DATE AS last_date
    FROM {source}
    """
    for source in RAW_SOURCES
    for column, dtype in map(str.split, TABLE_SCHEMAS[source].split(","))
)

LATEST_REVISIONS = """
    SELECT * FROM sales_revisions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
"""

REVISED_SALES = f"""
    SELECT id, date, store_nbr, family, sales, onpromotion, revision_id,
           CASE WHEN id IN (SELECT id FROM sales_train) THEN 'updated' ELSE 'inserted' END AS change
    FROM ({LATEST_REVISIONS})
    UNION ALL
    SELECT id, date, store_nbr, family, sales, onpromotion, NULL, 'kept'
    FROM sales_train WHERE id NOT IN (SELECT id FROM sales_revisions)
"""

REFRESHED_CELLS = f"""
    WITH touched AS (
        SELECT store_nbr, family, date FROM ({LATEST_REVISIONS})
        UNION
        SELECT store_nbr, family, date FROM sales_train WHERE id IN (SELECT id FROM sales_revisions)
    ),
    booked AS (SELECT store_nbr, family, date, avg(sales) AS s, avg(onpromotion) AS p FROM sales_train GROUP BY ALL),
    revised AS (
        SELECT store_nbr, family, date, avg(sales) AS s, avg(onpromotion) AS p FROM ({REVISED_SALES}) GROUP BY ALL
    )
    SELECT store_nbr, family, date, coalesce(booked.s, 0) AS old_sales, coalesce(revised.s, 0) AS new_sales,
           coalesce(booked.p, 0) AS old_onpromotion, coalesce(revised.p, 0) AS new_onpromotion
    FROM touched LEFT JOIN booked USING (store_nbr, family, date) LEFT JOIN revised USING (store_nbr, family, date)
"""
