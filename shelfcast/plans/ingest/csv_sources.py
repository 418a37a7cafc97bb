"""CSV export, loading and profiling of the six raw sources."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from shelfcast.functions.numbers import zero_if_null
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import RAW_SOURCES, TABLE_SCHEMAS, create_small_df
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables

# When columns of mixed types are unpivoted, each value is stored in the typed column that represents it losslessly.
_PROFILE_TYPES = ["string", "date", "double", "long"]


def export_sources(tables: Tables, folder: Location) -> None:
    """Write each raw source to ``<name>.csv``."""
    run_concurrently(
        folder.spark,
        *[
            partial(write_csv, tables.read(name), folder / f"{name}.csv")
            for name in RAW_SOURCES
        ],
    )


def load_sources(folder: Location) -> dict[str, DataFrame]:
    """Read the exported sources with their declared schemas, preserving every row and value."""
    return {
        name: read_csv(folder / f"{name}.csv", TABLE_SCHEMAS[name])
        for name in RAW_SOURCES
    }


def _get_profile_type(field: StructField) -> str:
    return (
        field.dataType.typeName()
        if field.dataType.typeName() in _PROFILE_TYPES
        else "long"
    )


def _to_profile_struct(number: int, field: StructField) -> Column:
    typed_values = [
        (col(field.name) if dtype == _get_profile_type(field) else lit(None)).cast(
            dtype
        )
        for dtype in _PROFILE_TYPES
    ]
    return struct(
        lit(number).alias("number"),
        *[value.alias(dtype) for dtype, value in zip(_PROFILE_TYPES, typed_values)],
    )


def profile_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per source and column with row, null and distinct counts, total string length and date range.

    All columns are unpivoted, so every metric comes from a single scan of each source and one count per value.
    """
    columns = list(
        enumerate(
            (source, field) for source, df in sources.items() for field in df.schema
        )
    )
    unpivoted_dfs = [
        df.select(
            inline(
                array(
                    *[
                        _to_profile_struct(index, field)
                        for index, (field_source, field) in columns
                        if field_source == source
                    ]
                )
            )
        )
        for source, df in sources.items()
    ]
    count = col("count")
    is_null = least(*map(isnull, _PROFILE_TYPES))
    metrics = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("number", *_PROFILE_TYPES)
        .count()
        .groupBy("number")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_null, count)).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.sum(length("string") * count).alias("n_chars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    column_metadata = [
        (index, source, field.name, _get_profile_type(field))
        for index, (source, field) in columns
    ]
    return (
        create_small_df(
            spark,
            column_metadata,
            "number int, source string, column_name string, slot string",
        )
        .join(metrics, "number", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .withColumn("n_chars", when(col("slot") == "string", zero_if_null("n_chars")))
        .drop("number", "slot")
    )


def csv_sources_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw sources as CSV, load them back and profile each loaded column."""
    folder = resolve_output_location(spark, output_dir)
    export_sources(Tables(spark, data_dir), folder)
    return profile_sources(spark, load_sources(folder))
