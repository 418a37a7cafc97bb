from datetime import UTC, date, datetime
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.location import Location
from shelfcast.streaming import duckdb_sql, forecast_monitor, revisions, sales
from shelfcast.streaming.sinks import Pace
from tests.odd_chain import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    stopping_at,
    write_tables,
)

QUERIES = {
    sales.stream_daily_sales: duckdb_sql.DAILY_SALES,
    sales.stream_promo_state: duckdb_sql.PROMO_STATE,
    sales.stream_sales_traffic_join: duckdb_sql.SALES_PER_TRANSACTION,
    revisions.stream_revision_upsert: duckdb_sql.REVISED_ROWS,
    forecast_monitor.stream_forecast_monitor: duckdb_sql.FORECAST_SCORES,
}


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


@pytest.mark.parametrize("job", QUERIES)
def test_output_is_correct_after_late_files_failures_and_replays(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    options = Pace(files_per_batch=1)
    streaming_tables = ["sales_train", "store_transactions", "sales_revisions"]
    initial_rows = {name: tables[name][0::4] for name in streaming_tables}
    input_dir = write_tables(
        tmp_path / "in", run_forecasts=tables["run_forecasts"], **initial_rows
    )
    assert_matches_sql(
        job(spark, input_dir, output_dir, options), QUERIES[job], input_dir
    )

    for part in (1, 2, 3):
        for name in streaming_tables:
            add_parquet_file(input_dir, name, tables[name][part::4])
    fail_before_commit = stopping_at(Location, "write_document")
    fail_after_commit = stopping_at(KeyedTable, "upsert", call=2, afterwards=True)
    fail_between_upserts = stopping_at(KeyedTable, "upsert", afterwards=True)
    for injected_failure in (
        fail_before_commit,
        fail_after_commit,
        fail_between_upserts,
    ):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, input_dir, output_dir, options)
    assert_matches_sql(
        job(spark, input_dir, output_dir, options), QUERIES[job], input_dir
    )


@pytest.mark.parametrize(
    "job", [job for job in QUERIES if job is not sales.stream_daily_sales]
)
def test_small_batch_io_is_independent_of_history_size(spark, tmp_path, job):
    day = date(2017, 7, 26)
    revised_at = datetime(2017, 8, 1, tzinfo=UTC)
    original_load = KeyedTable._load

    def measure_batch_io(scale_factor: int) -> tuple[int, int]:
        """Return the number of stored rows read and rows written when processing one new sale and revision."""
        stores = range(0, 256 * scale_factor, 32)
        output_dir = tmp_path / f"out{scale_factor}"
        loaded_files = set()
        rows = [(store, day, store, "A", 2.0, 1) for store in stores]
        input_dir = write_tables(
            tmp_path / f"in{scale_factor}",
            sales_train=rows,
            sales_revisions=[(row[0], revised_at, *row) for row in rows],
            run_forecasts=[(1, store, "A", day, [1.0] * 16) for store in stores],
        )
        job(spark, input_dir, str(output_dir))
        existing_files = set(output_dir.rglob("*.parquet"))
        add_parquet_file(input_dir, "sales_train", [(1, day, 0, "A", 4.0, 1)])
        add_parquet_file(input_dir, "sales_revisions", [(1, revised_at, *rows[0])])

        def load_spy(table, folders, matching):
            loaded_df = original_load(table, folders, matching)
            loaded_files.update(loaded_df.inputFiles() if spark.streams.active else [])
            return loaded_df

        with mock.patch.object(KeyedTable, "_load", load_spy):
            job(spark, input_dir, str(output_dir))
        files_read = [
            path
            for path in existing_files
            if str(path) in {urlparse(file).path for file in loaded_files}
        ]
        files_written = set(output_dir.rglob("*.parquet")) - existing_files
        return tuple(
            sum(pq.read_metadata(path).num_rows for path in paths)
            for paths in (files_read, files_written)
        )

    assert measure_batch_io(10) == measure_batch_io(1)
