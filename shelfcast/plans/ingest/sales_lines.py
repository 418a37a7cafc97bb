"""Parse raw sales CSV lines into typed columns and quarantine malformed lines.

Spark's CSV parser tolerates stray quotes, and its casts accept spaces, signs and exponents. A corrupt line
could therefore pass as a valid record, so the format is validated with regular expressions instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    trim,
    when,
)

from shelfcast.sources.location import Location
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables

_INTEGER_PATTERN = "[0-9]{1,18}"

# Data type and validation regex of each CSV field, in column order.
_FIELD_SPECS = {
    "id": ("bigint", _INTEGER_PATTERN),
    "date": ("date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "store_nbr": ("bigint", _INTEGER_PATTERN),
    "family": ("string", "(?s).+"),
    "sales": ("double", r"(-?[0-9]+(\.[0-9]+)?)?"),
    "onpromotion": ("bigint", f"({_INTEGER_PATTERN})?"),
}
HEADER = ",".join(_FIELD_SPECS)

# A quoted field with inner quotes doubled, or one without quotes or commas. Possessive quantifiers avoid backtracking.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^",]*+)'

_STORED_SCHEMA = f"line_id bigint, file_name string, {TABLE_SCHEMAS['sales_train']}, reason string, line_text string, status string"


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and set its ``status``: 'header', 'ok' with typed values, or 'rejected' with a ``reason``."""
    text = col("line_text")
    # Each match is anchored to the end of the previous one, so matching stops at the first incorrectly quoted field.
    fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G{_CSV_FIELD_PATTERN},"), 1
    )
    tokenized = lines.withColumn("fields", fields).withColumns(
        {
            name: _unquote(get("fields", index))
            for index, name in enumerate(_FIELD_SPECS)
        }
    )

    field_count_error = format_string(
        f"%d fields instead of {len(_FIELD_SPECS)}", size("fields")
    )
    reason = (
        when(text == HEADER, None)
        .when(text.isNull() | (trim(text) == ""), "blank line")
        .when(array_join("fields", ",") != text, "misplaced or unclosed quote")
        .when(size("fields") != len(_FIELD_SPECS), field_count_error)
    )
    typed = {
        name: col(name).try_cast(data_type)
        for name, (data_type, _) in _FIELD_SPECS.items()
    }
    for name, (_, pattern) in _FIELD_SPECS.items():
        is_valid = col(name).rlike(rf"\A{pattern}\z") & (
            (col(name) == "") | typed[name].isNotNull()
        )
        reason = reason.when(~is_valid, f"invalid {name}")
    reason = reason.when(
        F.abs(typed["sales"]) == math.inf, "sales too large for a double"
    )

    status = (
        when(text == HEADER, "header")
        .when(isnull("reason"), "ok")
        .otherwise("rejected")
    )
    values = [
        when(col("status") == "ok", value).alias(name) for name, value in typed.items()
    ]
    validated = tokenized.withColumn("reason", reason).withColumn("status", status)
    return validated.select(
        "line_id", "file_name", "status", *values, "reason", "line_text"
    )


def read_accepted_sales(folder: Location) -> DataFrame:
    """Read the valid, typed sales records ingested into ``folder``."""
    lines = (folder / "lines").read_table(_STORED_SCHEMA)
    return lines.filter(col("status") == "ok").drop("status", "reason", "line_text")


def read_quarantined_lines(folder: Location) -> DataFrame:
    """Read the lines quarantined in ``folder``, with their raw text and rejection reason."""
    lines = (folder / "lines").read_table(_STORED_SCHEMA)
    return lines.filter(col("status") == "rejected").select(
        "line_id", "file_name", "line_text", "reason"
    )


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all raw sales lines and return each with its status and typed values.

    Valid and quarantined lines are written in a single pass, partitioned by status. A rerun overwrites them.
    """
    parsed = parse_sales_lines(Tables(spark, data_dir).read("sales_csv_lines"))
    output = parsed.withColumn(
        "line_text", when(col("status") == "rejected", col("line_text"))
    )
    return (
        (resolve_output_location(spark, output_dir) / "lines")
        .write_table(output, partition_by="status")
        .drop("line_text")
    )
