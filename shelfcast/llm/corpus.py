"""Helpers for reading corpus tables and joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from shelfcast.sources.location import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet((Location(spark, str(data_dir)) / f"{name}.parquet").path)


def utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return a non-null, two-column join key that identifies documents even if `doc_id` is null or duplicated.

    Rows share a key only if they have the same id and the same text.
    """
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(0)),
        "mark": xxhash64(isnull("doc_id"), utf8_bytes("text")),
    }


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
