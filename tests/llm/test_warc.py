"""Tests for WARC write/read round trips and the reporting of corrupt files and records."""

import gzip
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from quotemill.llm import queries, warc_reader
from quotemill.llm.warc_reader import header_field, read_archives, resolve_revisits
from quotemill.llm.warc_writer import PAGE_ID_FIELD, ArchiveLayout, write_archives
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    generate_text,
    run_reference_sql,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_tables_equal

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def round_trip(pages_df, output_dir, layout=ArchiveLayout()):
    write_archives(pages_df, f"{output_dir}/warc", layout)
    records_df = read_archives(pages_df.sparkSession, f"{output_dir}/warc")
    records_df = records_df.withColumn(
        "page_id", header_field(PAGE_ID_FIELD).cast("long")
    )
    return resolve_revisits(records_df, ["page_id", "payload"])


def record(block, **fields):
    """Build a synthetic WARC record. Underscores in field names are converted to hyphens."""
    lines = [
        f"warc-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    lines = [
        "WARC/1.0",
        *lines,
        "Content-Type: application/http",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segment_records(record_id, block, total=None):
    segments = [block[i : i + 6] for i in range(0, len(block), 6)]
    continuation_fields = [
        {"segment_origin_id": record_id, "segment_number": n}
        for n in range(2, len(segments) + 1)
    ]
    continuation_fields[-1]["segment_total_length"] = total or len(block)
    segment_fields = [
        {"record_id": record_id, "segment_number": 1},
        *continuation_fields,
    ]
    return [
        record(segment, **fields)
        for segment, fields in zip(segments, segment_fields, strict=True)
    ]


def test_reassembles_small_segments_across_files(spark, tmp_path, like_a_cluster):
    # Synthetic pages whose content mimics WARC and HTTP chunk framing.
    texts = [
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "é😀\0" * 90,
        generate_text(1),
        "x" * 7,
        "x",
    ]
    rows = [
        (n, f"http://example.com/a b\r\nWARC-Type: {n}", text)
        for n, text in enumerate(texts)
    ]
    layout = ArchiveLayout(chunk_bytes=7, segment_bytes=50, file_records=9)
    result = round_trip(pages(spark, [*rows, (9, None, "x")]), tmp_path, layout)
    assert to_row_multiset(
        result, "page_id", "record_type", "original.*", "fault"
    ) == Counter(
        [(n, "response", n, text.encode(), None) for n, text in enumerate(texts)]
        + [(9, "revisit", 4, b"x", None)]
    )
    files = list(tmp_path.glob("warc/*.warc.gz"))
    assert len(files) > 5
    for data in (file.read_bytes() for file in files):
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
            assert header.count(b"\nWARC-Type") == 1 and header.endswith(
                b" %d" % (len(body) - 4)
            )
            data = decompressor.unused_data


@pytest.mark.parametrize("streamed", [True, False])
def test_segments_are_ordered_and_verified(spark, tmp_path, streamed):
    body = (
        HTTP_HEADERS
        + b"4;note=1\r\nWiki\r\nA \r\npedia in\r\n\r\n0\r\nExpires: never\r\n\r\n"
    )
    gap_segments = make_segment_records("<gap>", body)
    records = [
        *make_segment_records("<sound>", body) * 2,
        *gap_segments[:3] + gap_segments[4:],
        *make_segment_records("<unfinished>", body)[:-1],
        *make_segment_records("<miscounted>", body, total=5),
        *make_segment_records("<forked>", body)
        + make_segment_records("<forked>", body.replace(b"W", b"V")),
        record(HTTP_HEADERS + b"5\r\nabc", record_id="<cut>"),
        record(HTTP_HEADERS + b"1\r\nabc\r\n0\r\n\r\n", record_id="<overlong>"),
        record(b"HTTP/1.1 200 OK\r\n\r\n1\r\nplain", record_id="<plain>"),
        record(body, record_id="<altered>", payload_digest="sha1:" + "A" * 32),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a é+100%.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    actual = to_row_multiset(
        read_archives(spark, str(tmp_path), streamed), "record_id", "payload", "fault"
    )
    assert sorted(actual.elements()) == [
        ("<altered>", None, "wrong digest"),
        ("<cut>", None, "broken chunks"),
        ("<forked>", None, "conflicting segments"),
        ("<gap>", None, "missing segment"),
        ("<miscounted>", None, "wrong total length"),
        ("<overlong>", None, "broken chunks"),
        ("<plain>", b"1\r\nplain", None),
        ("<sound>", b"Wikipedia in\r\n", None),
        ("<unfinished>", None, "missing segment"),
    ]


def test_corrupt_file_returns_valid_records_and_reports_fault(spark, tmp_path):
    valid_record = record(b"HTTP/1.1 200 OK\r\n\r\nfine", record_id="<sound>")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "other.txt").write_bytes(b"no archive at all\n\n")
    actual = to_row_multiset(read_archives(spark, str(tmp_path)), "payload", "fault")
    assert actual == {(b"fine", None): 2, (None, "damaged file"): 3}


def test_truncated_segment_reports_file_and_record_faults(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"".join(make_segment_records("<long>", HTTP_HEADERS)[:3])[:-7]
    )
    actual = to_row_multiset(read_archives(spark, str(tmp_path)), "record_id", "fault")
    assert actual == {("<long>", "missing segment"): 1, (None, "damaged file"): 1}


def test_reader_does_not_load_entire_file_into_memory(tmp_path):
    (file := tmp_path / "large.warc").write_bytes(record(bytes(100_000)) * 500)
    tracemalloc.start()
    try:
        sizes = Counter(
            len(block) for _, block, _ in warc_reader._read_file_records(file.as_uri())
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == {100_000: 500} and peak < file.stat().st_size / 10


def test_edge_case_rows(spark, tmp_path):
    pages_df = add_conflicting_columns(
        pages(spark, [(n, None, text) for n, text in EDGE_CASE_ROWS])
    )
    original_ids = {None: 2, "": 2, generate_text(1): -(2**63)}
    assert to_row_multiset(
        round_trip(pages_df, tmp_path), "page_id", "original.*", "target_uri"
    ) == Counter(
        {
            (n, original_ids.get(text, n), (text or "").encode(), "about:blank")
            for n, text in EDGE_CASE_ROWS
        }
    )


def test_empty_input(spark, tmp_path):
    assert round_trip(pages(spark, []), tmp_path).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        generate_text(1, 9000),
        None,
        "a",
        "",
        generate_text(1, 9000),
        "a",
        "b",
        "a",
    ]
    pages_df = pages(
        spark, [(9 - n, "http://example.com/", text) for n, text in enumerate(texts)]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_tables_equal(
            queries.archived_pages(spark, data_dir),
            run_reference_sql("archived_pages", data_dir),
        )
