"""All URLs, records and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from shelfcast.llm import warc
from shelfcast.llm.queries import archived_pages
from shelfcast.llm.warc_records import CorruptArchiveError, Record, read_archive
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, get_executed_plan

PAGE_SCHEMA = "page_id long, url string, html string, key string"


def record(record_type, record_id, *concurrent_to):
    link_headers = [("warc-concurrent-to", target_id) for target_id in concurrent_to]
    return Record(
        [("WARC-Type", record_type), ("WARC-Record-ID", record_id), *link_headers],
        record_id.encode(),
    ).compressed()


def test_pages_round_trip_exactly_through_small_archives(spark, tmp_path):
    htmls = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "茶\0",
        generate_text(0, 50_000),
    ]
    htmls += [generate_text(seed, 40) for seed in range(1, 30)]
    pages = [
        (page_id, f"http://example.org/é {page_id}\r\nX: y", html, "own")
        for page_id, html in enumerate(htmls)
    ]
    warc.write_archives(
        create_small_df(spark, pages, PAGE_SCHEMA),
        str(tmp_path / "crawl"),
        archive_bytes=2000,
    )
    files = list((tmp_path / "crawl").glob("*.warc.gz"))
    assert len(files) > 8 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    captures_df = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path / "crawl")))
    )
    actual_df = captures_df.select(
        warc.get_metadata_field(captures_df.metadata, "page-id"),
        "request.target_uri",
        "response.payload",
    )
    uri_template = "http://example.org/%C3%A9%20{}%0D%0AX:%20y"
    assert_same_rows(
        actual_df,
        [
            (str(page_id), uri_template.format(page_id), html.encode())
            for page_id, html in enumerate(htmls)
        ],
    )


def test_duplicate_payloads_are_stored_once_under_largest_page_id(spark, tmp_path):
    pages = [(1, "a"), (5, "a"), (5, "a"), (None, "a"), (2, None), (3, ""), (4, "é")]
    create_small_df(
        spark, [(page_id, None, html, "own") for page_id, html in pages], PAGE_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    outcomes = [
        ("revisit", 5),
        ("response", None),
        *[("revisit", 5)] * 2,
        ("revisit", 3),
        *[("response", None)] * 2,
    ]
    expected = []
    for (page_id, html), outcome in zip(pages, outcomes):
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *outcome,
            )
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_small_df(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).isEmpty()


def test_linked_records_are_joined_in_either_direction_and_across_files(
    spark, tmp_path
):
    records_a = [
        record("warcinfo", "info"),
        record("metadata", "m1", "q1"),
        record("response", "r2"),
    ]
    records_a.append(record("request", "q3"))
    records_b = [
        record("request", "q1"),
        record("response", "r1", "q1"),
        record("request", "q2", "gone", "r2"),
    ]
    records_c = [
        record("metadata", record_id, target_id)
        for record_id, target_id in [("m2", "r1"), ("m3", "q3"), ("m4", "gone")]
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records_a * 2))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(records_b)))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(records_c) + record("response", "cut off")[:30]
    )

    records_df = materialize(warc.read_records(spark, str(tmp_path)))
    assert [
        row.archive[-9:] for row in records_df.filter("error IS NOT NULL").collect()
    ] == ["c.warc.gz"]
    actual_df = warc.assemble_captures(records_df).select(
        "response.record_id", "request.record_id", "metadata.record_id"
    )
    assert_same_rows(
        actual_df,
        [
            ("r1", "q1", ["m1", "m2"]),
            ("r2", "q2", []),
            (None, "q3", ["m3"]),
            (None, None, ["m4"]),
        ],
    )


def test_capture_with_many_requests_and_duplicate_records_yields_one_small_row(
    spark, tmp_path
):
    requests = [record("request", f"q{index:04}", "r") for index in range(3000)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*requests, *[record("response", "r")] * 1000])
    )
    for name in ("b", "c"):
        (tmp_path / f"{name}.warc.gz").write_bytes(record("metadata", "m", "r") * 1000)
    captures_df = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    actual_df = captures_df.select(
        "response.payload", "request.record_id", "metadata.record_id"
    )
    assert_same_rows(actual_df, [(b"r", "q0000", ["m"])])
    assert "collect_list" not in get_executed_plan(actual_df)


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.0\r\n\r\n", b"WARC/1.0\r\nContent-Length: 99999999\r\n\r\nx"],
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises(CorruptArchiveError):
        list(read_archive(content))
