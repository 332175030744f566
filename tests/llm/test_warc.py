import gzip
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col

from datalathe.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from datalathe.llm.warc_format import CorruptRecordError, decode_chunks, encode_chunks
from tests.helpers import rows
from tests.llm.corpus import LONG_TEXT

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n5;note=1\r\nhello\r\n1\r\n!\r\n0\r\nTrailer: x\r\n\r\n"


def make_warc_record(block: bytes, **fields) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    content_type = "Content-Type: application/http\r\n"
    return (
        f"WARC/1.0\r\n{headers}{content_type}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        make_warc_record(
            CHUNKED_RESPONSE[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        make_warc_record(
            CHUNKED_RESPONSE[20:60], **continuation_fields, Segment_Number=2
        ),
        make_warc_record(
            CHUNKED_RESPONSE[60:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@given(st.binary(max_size=80), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    body = encode_chunks(payload, chunk_bytes)
    assert decode_chunks(body) == payload
    with pytest.raises(CorruptRecordError):
        decode_chunks(body[:-4])


def test_segmented_binary_payloads_round_trip_across_archives(spark, frame, tmp_path):
    payloads = [random.Random(n).randbytes(n * 97) for n in range(12)] + [
        make_warc_record(b"inner") + b"0\r\n\r\n"
    ]
    pages = [(n, f"http://a.test/{n}", payload) for n, payload in enumerate(payloads)]
    layout = WarcLayout(segment_bytes=100, chunk_bytes=33, archive_bytes=700)
    output_dir = write_warc(
        frame("page_id long, url string, html binary", pages),
        str(tmp_path),
        layout=layout,
    )
    archives = [
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).glob("*.gz")
    ]
    assert all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    assert any(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: continuation")
        for archive in archives
    )
    captures = read_warc(spark, output_dir).filter(
        "problem is null and record_type = 'response'"
    )
    assert rows(captures.select(col("page_id").cast("long"), "url", "payload")) == pages


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    # Synthetic archives, intentionally corrupted.
    complete, missing_middle, missing_first, missing_last = map(
        segments, ("good", "gap", "headless", "endless")
    )
    bad_chunking = make_warc_record(
        CHUNKED_RESPONSE.replace(b"5;", b"6;"), Record_ID="unframed"
    )
    bad_digest = make_warc_record(
        CHUNKED_RESPONSE, Record_ID="altered", Payload_Digest="sha1:" + "A" * 32
    )
    records = [
        complete[2],
        complete[1],
        missing_middle[0],
        missing_middle[2],
        *missing_first[1:],
        *missing_last[:2],
        *segments("short", 7),
        bad_chunking,
        bad_digest,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [complete[1], complete[0]]))
    )
    plain_record = make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nplain", Record_ID="plain")
    (tmp_path / "c.warc").write_bytes(
        plain_record + make_warc_record(CHUNKED_RESPONSE)[:-30]
    )
    (tmp_path / "d.warc").write_bytes(b"not an archive")
    assert rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem")
    ) == [
        (None, None, "malformed_archive"),
        (None, None, "truncated_archive"),
        ("altered", b"hello!", "digest_mismatch"),
        ("endless", None, "missing_segment"),
        ("gap", None, "missing_segment"),
        ("good", b"hello!", None),
        ("headless", None, "missing_segment"),
        ("plain", b"plain", None),
        ("short", None, "length_mismatch"),
        ("unframed", None, "bad_chunking"),
    ]


def test_reports_oversized_header_values_and_conflicting_segments(spark, tmp_path):
    # Synthetic archives, intentionally corrupted.
    for n_digits in (15, 25, 5000):
        bad_length_record = (
            b"WARC/1.1\r\nContent-Length: " + b"9" * n_digits + b"\r\n\r\nshort"
        )
        (tmp_path / f"{n_digits}.warc.gz").write_bytes(gzip.compress(bad_length_record))
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": "rivals"}
    conflicting_segment = make_warc_record(
        CHUNKED_RESPONSE[20:60].replace(b"note", b"mote"),
        **continuation_fields,
        Segment_Number=2,
    )
    out_of_range_segment = make_warc_record(
        b"x",
        Type="continuation",
        Record_ID="far",
        Segment_Origin_ID="gone",
        Segment_Number="9" * 25,
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join([*segments("rivals"), conflicting_segment, out_of_range_segment])
    )
    assert rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem")
    ) == [
        *[(None, None, "malformed_archive")] * 2,
        (None, None, "truncated_archive"),
        ("gone", None, "missing_segment"),
        ("rivals", None, "conflicting_segments"),
    ]


def test_handles_revisits_edge_case_rows_and_column_collisions(
    spark, cluttered, tmp_path, any_size
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    texts = [
        (None, LONG_TEXT),
        (1, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (4, below_threshold),
        (5, None),
        (6, ""),
    ]
    pages = [(n, "http://a.test/\r\nb c", text) for n, text in texts] + [
        (10, None, LONG_TEXT)
    ] * 2
    output_dir = write_warc(cluttered(PAGES_SCHEMA, pages), str(tmp_path))
    captures = resolve_revisits(read_warc(spark, output_dir), ["page_id", "payload"])
    html = coalesce("payload", "original.payload").cast("string")
    result = rows(
        captures.select(
            col("page_id").cast("long"),
            html,
            "record_type",
            "original.page_id",
            "problem",
        )
    )
    original_ids = {None: "10", 1: "2"}
    record_types = {
        n: "revisit" if n in original_ids else "response" for n, _, _ in pages
    }
    assert result == [
        (n, text or "", record_types[n], original_ids.get(n), None)
        for n, _, text in pages
    ]
    assert rows(captures.select("url").distinct()) == [
        ("about:blank",),
        ("http://a.test/%0D%0Ab%20c",),
    ]


def test_handles_empty_input(spark, frame, tmp_path):
    assert (
        rows(
            resolve_revisits(
                read_warc(spark, write_warc(frame(PAGES_SCHEMA, []), str(tmp_path)))
            )
        )
        == []
    )


def test_resolve_revisits_overwrites_existing_original_column(frame):
    schema = "record_id string, refers_to string, size int, original int"
    captures = frame(schema, [("a", None, 5, 0), ("b", "a", 0, 0)])
    assert rows(
        resolve_revisits(captures, ["size"]).select("record_id", "original.size")
    ) == [("a", None), ("b", 5)]
