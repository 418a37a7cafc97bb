"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "sales_train": "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion bigint",
    "sales_test": "id bigint, date date, store_nbr bigint, family string, onpromotion bigint",
    "oil_prices": "date date, dcoilwtico double",
    "holidays_events": (
        "date date, type string, locale string, locale_name string, description string, transferred boolean"
    ),
    "stores": "store_nbr bigint, city string, state string, type string, cluster int",
    "store_transactions": "date date, store_nbr bigint, transactions bigint",
    "sales_csv_lines": "line_id bigint, file_name string, line_text string",
    "sales_revisions": (
        "revision_id bigint, revised_at timestamp, "
        "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion bigint"
    ),
    "model_runs": "run_id bigint, run_name string, saved_at timestamp, config_json string, history_json string",
    "run_forecasts": "run_id bigint, store_nbr bigint, family string, pred_start date, predictions array<double>",
}

# The store dimension as used by jobs, with type renamed to store_type to avoid column name collisions.
STORE_SCHEMA = (
    "store_nbr bigint, city string, state string, store_type string, cluster int"
)

# Maps each of the six raw source tables to the short name commonly used for its CSV file.
RAW_SOURCES = {
    "sales_train": "train",
    "sales_test": "test",
    "oil_prices": "oil",
    "holidays_events": "holidays_events",
    "stores": "stores",
    "store_transactions": "transactions",
}


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, which must not contain nested types."""
    return [field.split()[0] for field in schema.split(",")]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
