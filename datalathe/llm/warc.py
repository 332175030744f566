"""Write pages to WARC archives and read them back, reassembling segmented records.

A record's segments may be spread across archives in any order. They are grouped by origin record id, sorted by
segment number and validated against the declared total length before the HTTP framing is decoded. Only segments
are shuffled; unsegmented records are decoded in the task that reads them.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.functions.columns import as_column
from datalathe.llm.warc_format import (
    HEADER_END,
    CorruptRecordError,
    Record,
    encode_chunks,
    format_header,
    format_record,
    extract_http_payload,
    parse_int_field,
    parse_records,
)
from datalathe.operators.batches import split_batches
from datalathe.operators.joins import join_lookup
from datalathe.runtime import checkpoint
from datalathe.sources.commits import commit

CAPTURE_SCHEMA = "record_id string, record_type string, page_id string, url string, refers_to string, payload binary, problem string"

_SEGMENT_SCHEMA = (
    "origin string, number long, fields array<array<string>>, block binary"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_ROWS = 128
_BATCH_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_FIELD_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")


@dataclass(frozen=True)
class WarcLayout:
    """Sizes in bytes: segment size, HTTP chunk size, minimum payload size for a revisit and maximum archive size."""

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    revisit_bytes: int = 1000
    archive_bytes: int = 2**28


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str, binary_column: str
) -> DataFrame:
    """Map each row to zero or more rows of ``schema``, limiting output batches by the size of ``binary_column``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    binary_index = arrow_schema.get_field_index(binary_column)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        input_rows = (
            row
            for batch in split_batches(batches, _BATCH_ROWS)
            for row in batch.to_pylist()
        )
        for output_row in (
            output_row for row in input_rows for output_row in func(**row)
        ):
            buffer.append(output_row)
            buffered_bytes += len(output_row[binary_index] or b"") + 256
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=arrow_schema
                )
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_field_value(value: str | None) -> str | None:
    return value and _UNSAFE_FIELD_PATTERN.sub(lambda match: quote(match[0]), value)


def _build_page_records(
    layout: WarcLayout, date: str, page: dict, payload: bytes, original: dict | None
) -> Iterator[tuple]:
    """Yield a revisit record if ``original`` is a different page, otherwise a response and its continuations."""
    digest = _payload_digest(payload)
    http_headers = {"Content-Type": "text/html; charset=utf-8"}
    record_key = f"{page} {digest}"
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _escape_field_value(page["url"]) or "about:blank",
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": (origin_id := _record_id(record_key)),
        **common_fields,
        "WARC-Page-ID": (
            None if page["id"] is None else _escape_field_value(str(page["id"]))
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original not in (None, page):
        response_id = _record_id(f"{original} {digest}")
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
        }
        yield (format_record(fields, format_header("HTTP/1.1 200 OK", http_headers)),)
        return

    header = format_header(
        "HTTP/1.1 200 OK", http_headers | {"Transfer-Encoding": "chunked"}
    )
    block = header + encode_chunks(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(f"{record_key} {segment_number}"),
                **common_fields,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        segment_fields = fields | {
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None
        }
        yield (
            format_record(
                segment_fields, block[offset : offset + layout.segment_bytes]
            ),
        )


def write_warc(
    pages_df: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload: str = "html",
    layout: WarcLayout = WarcLayout(),
    fetched_at: dt.datetime | None = None,
) -> str:
    """Write one capture per row to gzipped archives in a new directory under ``path``, and return that directory.

    Payloads are never truncated; text is written as UTF-8 and null as empty. Identical payloads of at least
    ``revisit_bytes`` are deduplicated: the page with the largest id (then URL; nulls rank lowest) becomes the
    response, and the others become revisit records. Duplicate rows are each written. The id is stored in the
    ``WARC-Page-ID`` field. Whitespace in ids and URLs is percent-encoded, and a null or empty URL becomes
    ``about:blank``. Other columns are ignored. Empty input produces a directory without records.

    Files are written and named by Spark's text sink, whose commit protocol tolerates executor loss.
    """
    page = struct(
        as_column(id_column).alias("id"), as_column(url_column).alias("url")
    ).alias("page")
    payloads_df = pages_df.select(
        page, coalesce(as_column(payload).cast("binary"), lit(b"")).alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    dedup_candidates_df = payloads_df.where(length("payload") >= layout.revisit_bytes)
    groups_df = dedup_candidates_df.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    joined_df = join_lookup(
        payloads_df,
        groups_df.where(col("copies") > 1).drop("copies"),
        ["content"],
        rescan=True,
    ).drop("content")

    date = (
        (fetched_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = _flat_map_rows(
        joined_df, partial(_build_page_records, layout, date), "record binary", "record"
    )
    writer = records_df.select(col("record").cast("string")).write.options(
        compression="gzip",
        lineSep=HEADER_END.decode(),
        maxRecordsPerFile=max(1, layout.archive_bytes // layout.segment_bytes),
    )
    return commit(pages_df.sparkSession, path, writer.text)


def _read_records(content: bytes) -> Iterator[Record]:
    stream = io.BytesIO(content)
    return parse_records(
        io.BufferedReader(gzip.open(stream), 2**16)
        if content.startswith(_GZIP_MAGIC)
        else stream
    )


def _build_capture_row(
    fields: dict[str, str], payload: bytes | None, error_code: str | None = None
) -> tuple:
    field_names = (
        "warc-record-id",
        "warc-type",
        "warc-page-id",
        "warc-target-uri",
        "warc-refers-to",
    )
    return *map(fields.get, field_names), payload, error_code


def _decode_record(record: Record) -> tuple:
    """Decode an unsegmented or reassembled record into a capture row."""
    fields, block = record
    if fields.get("warc-type") == "revisit":
        return _build_capture_row(fields, None)
    try:
        payload = (
            extract_http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
    except CorruptRecordError as error:
        return _build_capture_row(fields, None, str(error))
    declared_digest = fields.get("warc-payload-digest", "")
    actual_digest = _payload_digest(payload)
    is_comparable = declared_digest.startswith("sha1:") and len(declared_digest) == len(
        actual_digest
    )
    return _build_capture_row(
        fields,
        payload,
        (
            "digest_mismatch"
            if is_comparable and declared_digest != actual_digest
            else None
        ),
    )


def _segment_number(record: Record) -> int | None:
    """Return the segment number: None for an unsegmented record, or 0 (never valid) if it cannot be parsed."""
    if "warc-segment-number" not in record.fields:
        return None
    return parse_int_field(record.fields, "warc-segment-number") or 0


def _read_unsegmented_captures(path: str, content: bytes) -> Iterator[tuple]:
    try:
        yield from (
            _decode_record(record)
            for record in _read_records(content)
            if _segment_number(record) is None
        )
    except CorruptRecordError as error:
        yield _build_capture_row({"warc-target-uri": path}, None, str(error))


def _read_segments(content: bytes) -> Iterator[tuple]:
    try:
        for record in _read_records(content):
            if (segment_number := _segment_number(record)) is not None:
                origin_id = record.fields.get(
                    "warc-segment-origin-id", record.fields.get("warc-record-id")
                )
                yield origin_id, segment_number, list(
                    record.fields.items()
                ), record.block
    except CorruptRecordError:
        return  # _read_unsegmented_captures already reports the corrupt archive.


def _reassemble_segments(origin: str, segments: list[dict], copies: int) -> list[tuple]:
    records_by_number = {
        segment["number"]: Record(dict(segment["fields"]), segment["block"])
        for segment in segments
    }
    records = [records_by_number[number] for number in sorted(records_by_number)]
    fields = records[0].fields | {"warc-record-id": origin}
    block = b"".join(record.block for record in records)
    total_length = parse_int_field(records[-1].fields, "warc-segment-total-length")
    if any(
        segment["block"] != records_by_number[segment["number"]].block
        for segment in segments
    ):
        return [_build_capture_row(fields, None, "conflicting_segments")]
    if total_length is None or sorted(records_by_number) != list(
        range(1, len(records) + 1)
    ):
        return [_build_capture_row(fields, None, "missing_segment")]
    if total_length != len(block):
        return [_build_capture_row(fields, None, "length_mismatch")]
    return [_decode_record(Record(fields, block))] * copies


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one ``CAPTURE_SCHEMA`` row per logical record.

    Revisit records have no payload; see ``resolve_revisits``. Corrupt records do not fail the job but are flagged
    in ``problem``: ``missing_segment``, ``conflicting_segments`` (same number, different bytes),
    ``length_mismatch``, ``bad_chunking`` or ``digest_mismatch``. A partially readable archive yields its readable
    records plus a row with its path as ``url`` and ``truncated_archive`` or ``malformed_archive``. Duplicate
    records are preserved, and empty archives yield no rows. Each task holds one compressed archive in memory at a
    time, which Spark limits to 2 GB.
    """
    files_df = spark.read.format("binaryFile").load(path)
    unsegmented_df = _flat_map_rows(
        files_df.select("path", "content"),
        _read_unsegmented_captures,
        CAPTURE_SCHEMA,
        "payload",
    )
    segments_df = _flat_map_rows(
        files_df.select("content"), _read_segments, _SEGMENT_SCHEMA, "block"
    )
    # collect_set deduplicates segments before the shuffle, so a group is no larger than its record.
    grouped_df = segments_df.groupBy("origin").agg(
        collect_set(struct("number", "fields", "block")).alias("segments"),
        count_if(col("number") == 1).alias("copies"),
    )
    return unsegmented_df.union(
        _flat_map_rows(grouped_df, _reassemble_segments, CAPTURE_SCHEMA, "payload")
    )


def resolve_revisits(
    captures_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add or replace ``original``: a struct of ``columns`` from the record a revisit refers to, otherwise null."""
    captures_df = checkpoint(captures_df.drop("original"))
    revisits_df = captures_df.where("refers_to is not null")
    non_revisits_df = captures_df.where("refers_to is null")
    referenced_ids_df = revisits_df.select(
        col("refers_to").alias("record_id")
    ).distinct()
    originals_df = join_lookup(
        non_revisits_df, referenced_ids_df, ["record_id"], "left_semi", rescan=True
    ).dropDuplicates(["record_id"])
    originals_df = originals_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return non_revisits_df.unionByName(
        join_lookup(revisits_df, originals_df, ["refers_to"], rescan=True),
        allowMissingColumns=True,
    )
