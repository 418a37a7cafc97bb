import csv
import math
import re
from datetime import UTC, date, datetime

import pytest

from shelfcast.plans.ingest import csv_sources, duckdb_sql, revisions, sales_lines
from shelfcast.plans.series.panel import aggregate_daily_sales
from shelfcast.session import session_settings
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import RAW_SOURCES
from shelfcast.sources.tables import MULTI_LINE_TABLES_CONF, Tables
from tests.odd_chain import generate_edge_case_tables
from tests.support import (
    Stopped,
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    stopping_at,
    write_tables,
)

QUERIES = {
    csv_sources.csv_sources_load: duckdb_sql.SOURCE_PROFILES,
    revisions.sales_revision_merge: duckdb_sql.REVISED_SALES,
    revisions.panel_incremental_refresh: duckdb_sql.REFRESHED_CELLS,
}

LEAP_DAY = date(2016, 2, 29)
VALID_LINES = {
    "1,2016-02-29,7,BREAD,-1.5,3": (1, LEAP_DAY, 7, "BREAD", -1.5, 3),
    '"001","2016-02-29","7","A,""B""","",""': (1, LEAP_DAY, 7, 'A,"B"', None, None),
    "999999999999999999,2016-02-29,7, ,,": (
        999999999999999999,
        LEAP_DAY,
        7,
        " ",
        None,
        None,
    ),
    '1,2016-02-29,7,"""",0,0': (1, LEAP_DAY, 7, '"', 0.0, 0),
    f"1,2016-02-29,7,A,{10**308},0": (1, LEAP_DAY, 7, "A", 1e308, 0),
    f"1,2016-02-29,7,A,{'0' * 400}1.{'0' * 400}1,0": (1, LEAP_DAY, 7, "A", 1.0, 0),
    '1,2016-02-29,7,"'
    + 'é""' * 20_000
    + '",2,0': (1, LEAP_DAY, 7, 'é"' * 20_000, 2.0, 0),
}
# Synthetic test data, intentionally malformed.
MALFORMED_LINES = [
    *(
        None,
        "",
        " ",
        "1,2016-02-29,7,A,1",
        "1,2016-02-29,7,A,1,0,",
        "id,date,store_nbr,family,sales,onpromotion ",
    ),
    *(
        f"{text},2016-02-29,7,A,1,0"
        for text in ("", " 1", "+1", "-1", "1.0", "١", "1" * 19)
    ),
    *(
        f"1,{text},7,A,1,0"
        for text in (
            "",
            "2017-02-29",
            "2016-2-29",
            "29/02/2016",
            "2016-02-29T",
            "0000-01-01",
        )
    ),
    *(
        f"1,2016-02-29,7,{text},1,0"
        for text in ("", '""', '"A', 'A"', 'A"B', '"A"B"', ' "A"', '"A" ')
    ),
    *(
        f"1,2016-02-29,7,A,{text},0"
        for text in ('"1,5"', "1.", ".5", "1e3", "NaN", "-", "1d", " ")
    ),
    *(f"1,2016-02-29,7,A,{amount},0" for amount in (2 * 10**308, -(10**310))),
    *(f"1,2016-02-29,7,A,1,{text}" for text in ("-1", "yes", "0\n", "0\r")),
]


def parse_line(text: str | None) -> tuple:
    """Parse a sales CSV line into its status and typed fields (pure-Python reference implementation)."""
    if text == sales_lines.HEADER:
        return "header", *[None] * 6
    try:
        assert re.fullmatch(",".join(['("([^"]|"")*"|[^",]*)'] * 6), text or "")
        row_id, date_str, store_nbr, family, sales, onpromotion = next(
            csv.reader([text])
        )
        assert all(
            re.fullmatch("[0-9]{1,18}", digits)
            for digits in (row_id, store_nbr, onpromotion or "0")
        )
        assert (
            family
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", sales or "0")
            and str(date.fromisoformat(date_str)) == date_str
        )
        assert math.isfinite(float(sales or 0))
    except (AssertionError, ValueError):
        return "rejected", *[None] * 6
    measures = float(sales) if sales else None, (
        int(onpromotion) if onpromotion else None
    )
    return (
        "ok",
        int(row_id),
        date.fromisoformat(date_str),
        int(store_nbr),
        family,
        *measures,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), QUERIES[query], data_dir)


def test_sources_round_trip_through_csv(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    location = Location(spark, str(tmp_path))
    csv_sources.export_sources(tables, location)
    for name in RAW_SOURCES:
        with session_settings(spark, {MULTI_LINE_TABLES_CONF: name}):
            table_df = Tables(spark, location.path).read(name)
        for loaded_df in (csv_sources.load_sources(location)[name], table_df):
            assert sorted(map(repr, loaded_df.collect())) == sorted(
                map(repr, tables.read(name).collect())
            )


def test_parsed_lines_match_python_reference_parser(spark, larger_sample_dir):
    lines = Tables(spark, larger_sample_dir).read("sales_csv_lines").collect()
    expected = [
        (line.line_id, line.file_name, *parse_line(line.line_text)) for line in lines
    ]
    assert_same_rows(
        sales_lines.sales_csv_ingest(spark, larger_sample_dir).drop("reason"), expected
    )


def test_edge_case_lines_are_accepted_or_quarantined_exactly_once(spark, tmp_path):
    lines = [sales_lines.HEADER, *VALID_LINES, *MALFORMED_LINES]
    input_dir = write_tables(
        tmp_path / "in",
        sales_csv_lines=[(line_id, "f", text) for line_id, text in enumerate(lines)],
    )
    output = Location(spark, str(tmp_path / "out"))
    sales_lines.sales_csv_ingest(spark, input_dir, output.path)
    result = (
        sales_lines.sales_csv_ingest(spark, input_dir, output.path)
        .orderBy("line_id")
        .collect()
    )

    assert [row.status for row in result] == [
        "header",
        *["ok"] * len(VALID_LINES),
        *["rejected"] * len(MALFORMED_LINES),
    ]
    assert all((row.reason is not None) == (row.status == "rejected") for row in result)
    assert_same_rows(
        sales_lines.read_accepted_sales(output).drop("line_id", "file_name"),
        VALID_LINES.values(),
    )
    assert [
        row.line_text
        for row in sales_lines.read_quarantined_lines(output)
        .orderBy("line_id")
        .collect()
    ] == MALFORMED_LINES


@pytest.mark.parametrize(
    "job", [revisions.sales_revision_merge, revisions.panel_incremental_refresh]
)
def test_revision_jobs_are_incremental_restartable_and_idempotent(spark, tmp_path, job):
    source_data = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(
        tmp_path,
        sales_train=source_data["sales_train"],
        sales_revisions=source_data["sales_revisions"][:90],
    )
    job(spark, input_dir, output_dir)
    add_parquet_file(input_dir, "sales_revisions", source_data["sales_revisions"][90:])
    with stopping_at(Location, "write_document"), pytest.raises(Stopped):
        job(spark, input_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, input_dir, output_dir), QUERIES[job], input_dir)


def test_incremental_refresh_matches_full_rebuild_after_superseded_revision(
    spark, tmp_path
):
    source_data = generate_edge_case_tables()
    output = Location(spark, str(tmp_path / "out"))
    input_dir = write_tables(
        tmp_path,
        sales_train=source_data["sales_train"],
        sales_revisions=source_data["sales_revisions"],
    )
    for i in (1, 2):
        date_revision = (
            1000 + i,
            datetime(2018, 1, i, tzinfo=UTC),
            3,
            date(2010, 1, i),
            1,
            "A",
            5.0,
            0,
        )
        add_parquet_file(input_dir, "sales_revisions", [date_revision])
        revisions.panel_incremental_refresh(spark, input_dir, output.path)
        assert_same_rows(
            revisions.read_daily_sales(output),
            aggregate_daily_sales(revisions.sales_revision_merge(spark, input_dir)),
        )


def test_incremental_refresh_writes_only_affected_month_partitions(spark, tmp_path):
    source_data = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path / "in",
        sales_train=source_data["sales_train"],
        sales_revisions=source_data["sales_revisions"],
    )
    revisions.panel_incremental_refresh(spark, input_dir, str(output_dir))
    mtimes_before = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}

    # With no new revisions, the job does not need to read the sales table.
    add_parquet_file(
        tmp_path / "no_sales", "sales_revisions", source_data["sales_revisions"]
    )
    result_df = revisions.panel_incremental_refresh(
        spark, str(tmp_path / "no_sales"), str(output_dir)
    )
    assert_matches_sql(result_df, duckdb_sql.REFRESHED_CELLS, input_dir)
    assert {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("*")
    } == mtimes_before

    add_parquet_file(
        input_dir,
        "sales_revisions",
        [(999, datetime(2018, 1, 1, tzinfo=UTC), -7, date(2017, 6, 3), 1, "A", 5.0, 0)],
    )
    revisions.panel_incremental_refresh(spark, input_dir, str(output_dir))
    (new_file,) = set((output_dir / "cells").rglob("*.parquet")) - set(mtimes_before)
    assert (
        new_file.parent.name == "part=2017-06"
        and spark.read.parquet(str(new_file)).count() == 1
    )
