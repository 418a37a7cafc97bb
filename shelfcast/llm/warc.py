"""Write web pages to WARC archives, and read archives back as one nested row per capture.

A crawler stores one fetch as several records: the request, the response (or a revisit, if the payload is already
stored) and metadata. They reference each other through WARC-Concurrent-To and may appear in any order and in different
files, so captures are assembled by joining on record ids.
"""

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.corpus import utf8_bytes
from shelfcast.llm.warc_records import (
    CorruptArchiveError,
    Record,
    format_fields,
    parse_fields,
    payload_digest,
    read_archive,
    split_http_message,
)
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import Workspace

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_line": pa.string(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "declared_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Record types that contain or reference the fetched content.
_RESPONSE_TYPES = ["response", "revisit", "resource"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_BATCH = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 8 << 20,
) -> None:
    """Write each row of ``pages`` (`page_id`, `url`, `html`) as a request, a response and a metadata record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the largest `page_id` is stored and the
    others become revisits of it. Exactly one is stored even with null ids or duplicate rows. A null `html` is written
    as empty and a null `url` as about:blank. The id goes in the metadata field page-id. Other columns are ignored.

    ``folder`` must not exist yet. Files of about ``archive_bytes`` are written through Spark's commit protocol, so
    task retries leave no duplicates. An empty input produces no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"), utf8_bytes("html").alias("payload")
    ).withColumn("key", sha2("payload", 256))

    with Workspace(spark) as workspace:
        groups = payloads.where(length("payload") >= min_revisit_bytes).groupBy("key")
        key_counts = groups.agg(
            F.max("page").alias("original"), count("*").alias("copies")
        )
        duplicate_keys = workspace.save(
            key_counts.where(col("copies") > 1).drop("copies")
        )

        copy_index = (
            row_number().over(Window.partitionBy("key", "page").orderBy("key")) - 1
        )
        duplicates = skew_aware_join(payloads, duplicate_keys, ["key"]).withColumn(
            "copy", copy_index
        )
        non_duplicates = skew_aware_join(payloads, duplicate_keys, ["key"], "left_anti")
        captures = non_duplicates.withColumns(
            {"original": col("page"), "copy": lit(0)}
        ).unionByName(duplicates)
        archives = captures.mapInArrow(
            partial(_build_archives, date=date, limit=archive_bytes), "content binary"
        )

        # Only the text sink writes raw bytes. Strip each archive's trailing zero byte; the line separator restores it.
        content = expr("substring(content, 1, length(content) - 1)").cast("string")
        archives.select(content).write.options(
            maxRecordsPerFile=1, compression="none"
        ).text(folder, lineSep="\0")

    for file in Location(spark, folder).children():
        if file.name.endswith(".txt"):
            file.rename(f"{file.name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all *.warc and *.warc.gz files under ``folder`` into one row per record, with schema ``RECORDS_SCHEMA``.

    `headers` holds the HTTP headers, or the fields of a metadata record. `payload_digest` and `payload_bytes` are
    computed from the stored payload, even when ``payloads`` is false and `payload` is left null. A corrupt file yields
    its records up to the corruption, then one row with `error` set. Each task holds one compressed file at a time.
    """
    files = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    ).load(folder, "binaryFile")
    return files.select("path", "content").mapInArrow(
        partial(_parse_archives, payloads=payloads), from_arrow_schema(RECORDS_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: `capture_id`, `response`, `request` and a list of `metadata`.

    A request or metadata record is assigned to the response it references or is referenced by, falling back to the
    capture of a record it references. A request without a response forms its own capture with a null `response`, as
    does orphaned metadata. If there are several requests, the one with the smallest id is kept. Other record types are
    dropped, and records are deduplicated by id. ``records`` is scanned several times, so materialize it first.
    """
    records = records.where(col("record_id").isNotNull())
    record = struct(
        "record_id",
        *[
            name
            for name in records.columns
            if name not in ("record_id", "concurrent_to")
        ],
    )
    responses = records.where(col("record_type").isin(_RESPONSE_TYPES))
    auxiliary_records = records.where(col("record_type").isin("request", "metadata"))

    assigned = auxiliary_records.join(
        _resolve_capture_ids(responses, auxiliary_records), "record_id", "left"
    )
    capture_records = assigned.select(
        coalesce("capture_id", "record_id").alias("capture_id"), record.alias("record")
    )
    capture_records = capture_records.unionByName(
        responses.select(col("record_id").alias("capture_id"), record.alias("record"))
    )

    def record_if_type(*types: str) -> Column:
        return when(col("record.record_type").isin(*types), col("record"))

    def is_first_occurrence(element: Column, index: Column) -> Column:
        return ~element["record_id"].eqNullSafe(get("metadata", index - 1)["record_id"])

    # Partial aggregation drops duplicates and extra requests before the shuffle, bounding a capture by its row size.
    captures = capture_records.groupBy("capture_id").agg(
        F.min(record_if_type(*_RESPONSE_TYPES)).alias("response"),
        F.min(record_if_type("request")).alias("request"),
        sort_array(collect_set(record_if_type("metadata"))).alias("metadata"),
    )
    return captures.withColumn("metadata", F.filter("metadata", is_first_occurrence))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the full capture that each revisit refers to.

    It is null for non-revisits and when the referenced capture is missing. ``captures`` is scanned three times.
    """
    refers_to = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    captures = captures.select("capture_id", "response", "request", "metadata")
    non_revisits = captures.where(refers_to.isNull())
    originals = non_revisits.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    )
    revisits = captures.withColumn("refers_to", refers_to).where(refers_to.isNotNull())
    resolved = skew_aware_join(revisits, originals, ["refers_to"], "left").drop(
        "refers_to"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata records, or null if absent."""
    return get(
        F.filter(flatten(metadata["headers"]), lambda field: field["name"] == name), 0
    )["value"]


def _resolve_capture_ids(
    responses: DataFrame, auxiliary_records: DataFrame
) -> DataFrame:
    """Return the `capture_id` of each request and metadata record that is linked to another record."""
    referenced_id = explode("concurrent_to")
    response_links = responses.select(
        referenced_id.alias("record_id"), col("record_id").alias("capture_id")
    )
    auxiliary_links = auxiliary_records.select(
        "record_id", referenced_id.alias("target")
    )

    def follow_links(targets: DataFrame) -> DataFrame:
        targets = targets.withColumnRenamed("record_id", "target")
        return skew_aware_join(auxiliary_links, targets, ["target"]).select(
            "record_id", "capture_id", "steps"
        )

    def as_capture_roots(records: DataFrame, steps: int) -> DataFrame:
        return records.select(
            "record_id", col("record_id").alias("capture_id"), lit(steps).alias("steps")
        )

    direct = response_links.withColumn("steps", lit(1)).unionByName(
        follow_links(as_capture_roots(responses, 1))
    )
    request_roots = as_capture_roots(
        auxiliary_records.where(col("record_type") == "request"), 3
    )
    indirect = follow_links(
        direct.withColumn("steps", lit(2)).unionByName(request_roots)
    )
    nearest_capture_id = F.min(struct("steps", "capture_id"))["capture_id"]
    return (
        direct.unionByName(indirect)
        .groupBy("record_id")
        .agg(nearest_capture_id.alias("capture_id"))
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield complete archives. Each ends with a short metadata record, so the last byte of its gzip trailer is zero."""
    content = bytearray()
    for batch in batches:
        for start in range(0, len(batch), 256):
            for capture in batch.slice(start, 256).to_pylist():
                content += b"".join(
                    record.compressed()
                    for record in _build_capture_records(date, **capture)
                )
                if len(content) >= limit:
                    yield pa.record_batch({"content": [bytes(content)]})
                    content.clear()
    if content:
        yield pa.record_batch({"content": [bytes(content)]})


def _build_capture_records(
    date: str, page: dict, payload: bytes, key: str, original: dict, copy: int
) -> list[Record]:
    def make_record_id(
        role: str, source_page: dict = page, copy_index: int = copy
    ) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([role, source_page, key, copy_index])).urn}>"

    def make_record(
        record_type: str, record_id: str, content_type: str, fields: list, block: bytes
    ) -> Record:
        common_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
        ]
        return Record([*common_fields, *fields, ("Content-Type", content_type)], block)

    uri = quote(page["url"] or "about:blank", _URI_PUNCTUATION)
    response_id = make_record_id("response")
    response_fields = [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    link_fields = [("WARC-Concurrent-To", response_id)]
    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", str(len(payload))),
    ]
    response_type = "response" if (page, copy) == (original, 0) else "revisit"
    if response_type == "revisit":
        response_fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", make_record_id("response", original, 0)),
        ]
        payload = b""

    request_block = f"GET {uri.partition('#')[0]} HTTP/1.1\r\n\r\n".encode()
    response_block = b"HTTP/1.1 200 OK\r\n" + format_fields(headers) + b"\r\n" + payload
    metadata_block = format_fields([("page-id", json.dumps(page["page_id"]))])
    return [
        make_record(
            "request",
            make_record_id("request"),
            "application/http; msgtype=request",
            link_fields,
            request_block,
        ),
        make_record(
            response_type,
            response_id,
            "application/http; msgtype=response",
            response_fields,
            response_block,
        ),
        make_record(
            "metadata",
            make_record_id("metadata"),
            "application/warc-fields",
            link_fields,
            metadata_block,
        ),
    ]


def _parse_archives(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            try:
                for record in read_archive(content.as_py()):
                    rows.append({"archive": path, **_record_to_row(record, payloads)})
                    buffered_bytes += len(record.block) + 1024
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
            except CorruptArchiveError as error:
                rows.append({"archive": path, "error": str(error)})
            yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(record: Record, payloads: bool) -> dict:
    fields = {name.lower(): value for name, value in reversed(record.fields)}
    content_type = fields.get("content-type", "").lower()
    http_line = None
    headers = []
    payload = record.block
    if content_type.startswith("application/http"):
        http_line, headers, payload = split_http_message(record.block)
    elif content_type.startswith("application/warc-fields"):
        headers, payload = parse_fields(record.block), b""
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "concurrent_to": record.values("WARC-Concurrent-To"),
        "refers_to": fields.get("warc-refers-to"),
        "http_line": http_line,
        "headers": headers,
        "declared_digest": fields.get("warc-payload-digest"),
        "payload_digest": payload_digest(payload),
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }
