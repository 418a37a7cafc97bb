"""Test helpers for writing small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def build_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (field, _ARROW_TYPES[dtype])
            for field, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_parquet_file(
    folder: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append ``rows`` to the table ``table_name`` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(folder, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return actual == expected or (
            len(actual) == len(expected) and all(map(_is_close, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows, ignoring float and list values so that rounding errors cannot affect the order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            repr(value) for value in row if not isinstance(value, float | list)
        ],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {str(actual_row)[:600]}\nexpected {str(expected_row)[:600]}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"\n     got {get_schema(actual)}\nexpected {get_schema(expected)}"
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("+- == Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` on the given call, before it runs or, if ``afterwards`` is set, after."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    with mock.patch.object(owner, method, inject_failure):
        yield
