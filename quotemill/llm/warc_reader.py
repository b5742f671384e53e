"""Read WARC archives: parse records, reassemble segments and decode HTTP transfer encoding.

Corrupt data never fails the job and is never silently dropped. The affected record is returned with
a `fault` and a null payload.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.columns import concat_bytes, let
from quotemill.llm.frames import resolve_hadoop_path, stored
from quotemill.llm.warc_writer import payload_digest
from quotemill.operators.skew import skew_join_aggregate
from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_Record = tuple[bytes, bytes | None, str | None]

_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_SEGMENT_NUMBER = re.compile(rb"\nwarc-segment-number:[ \t]*\S", re.IGNORECASE)
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_archives(
    spark: SparkSession, path: str, stream_files: bool | None = None
) -> DataFrame:
    """Read the plain or gzipped archives at `path`, reassembling segmented records.

    Columns: `record_id`, `record_type`, `target_uri`, `refers_to`, the full `header`, `payload`,
    `payload_digest` and `fault`. The payload of an HTTP message is its de-chunked body, which is
    validated against the header's SHA-1 digest. Revisit records have no payload.

    With `stream_files`, tasks read files of any size record by record through PyArrow. This is the
    default for locally mounted paths; enable it for any other store that PyArrow is configured to
    open. Otherwise Spark loads each file into memory, so files must be under 2 GB.
    """
    if stream_files is None:
        stream_files = (
            resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"
        )
    source = F.col("_metadata.file_path" if stream_files else "content").alias("source")
    files = spark.read.format("binaryFile").load(path).select(source)
    # Reading twice is cheaper than shuffling or persisting the records that need no reassembly.
    schema = "header string, block binary, fault string"
    unsegmented = files.mapInArrow(partial(_parse_files, segments=False), schema)
    segments = files.mapInArrow(partial(_parse_files, segments=True), schema)
    records = unsegmented.union(reassemble_segments(segments))

    is_http = header_field("Content-Type").ilike("application/http%")
    block = F.when(header_field("WARC-Type").eqNullSafe("revisit"), None).otherwise(
        F.col("block")
    )
    decoded = records.select(
        "header", "fault", _decode_payload(block, is_http).alias("body")
    )
    decoded = decoded.withColumn("digest", payload_digest(F.col("body.payload")))
    expected_digest = F.upper(
        F.regexp_extract(header_field("WARC-Payload-Digest"), r"^sha1:(\w{32})$", 1)
    )
    digest_fault = F.when(
        (expected_digest != "") & (expected_digest != F.col("digest")), "wrong digest"
    )
    validated = decoded.withColumn(
        "fault", F.coalesce("fault", "body.fault", digest_fault)
    )
    is_valid = F.col("fault").isNull()
    return validated.select(
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("target_uri"),
        header_field("WARC-Refers-To").alias("refers_to"),
        "header",
        F.when(is_valid, F.col("body.payload")).alias("payload"),
        F.when(is_valid, F.col("digest")).alias("payload_digest"),
        "fault",
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble records from segments with `header` and `block`, across files and in any order.

    Returns one row per origin id, with the first segment's `header` and the concatenated `block`.
    Sets `fault` if the segment numbers aren't consecutive from 1 to a final segment, or if the
    length differs from the declared total. Identical segments are deduplicated.
    """
    origin_id = F.coalesce(
        header_field("WARC-Segment-Origin-ID"), header_field("WARC-Record-ID")
    )
    segment_number = header_field("WARC-Segment-Number").try_cast("int").alias("number")
    expected_length = header_field("WARC-Segment-Total-Length").try_cast("long")
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        F.sort_array(F.collect_set(F.struct(segment_number, "header", "block"))).alias(
            "parts"
        ),
        F.max(expected_length).alias("total"),
    )
    segment_numbers = F.col("parts.number")
    grouped = grouped.withColumn("block", concat_bytes(F.col("parts.block")))
    is_incomplete = F.col("total").isNull() | (
        segment_numbers != F.sequence(F.lit(1), F.size(segment_numbers))
    )
    fault = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting segments",
        )
        .when(is_incomplete, "missing segment")
        .when(F.length("block") != F.col("total"), "wrong total length")
    )
    return grouped.select(
        F.expr("parts[0].header AS header"), "block", fault.alias("fault")
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from a revisit's target, or else from the record itself.

    Records archived more than once are deduplicated. `original` is null for a revisit whose
    response is missing from the archives.
    """
    records = stored(records.distinct())
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).groupBy(F.col("record_id").alias("id"))
    originals = originals.agg(F.min(F.struct(*columns)).alias("original"))
    join_key = F.when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    return skew_join_aggregate(
        records.withColumn("id", join_key), originals, ["id"], "left"
    ).drop("id")


def header_field(name: str) -> Column:
    """Extract a field from `header` by case-insensitive name, returning null if it is absent."""
    value = F.regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return let(F.rtrim(value), lambda value: F.when(value != "", value))


def _parse_files(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the files' valid segments if `segments` is true, and all their other records if not."""
    schema = pa.schema(
        {"header": pa.string(), "block": pa.binary(), "fault": pa.string()}
    )
    rows, buffered_bytes = [], 0
    for source in (source for batch in batches for source in batch["source"]):
        for header, block, fault in _read_file_records(source.as_py()):
            if segments != bool(not fault and _SEGMENT_NUMBER.search(header)):
                continue
            rows.append(
                {
                    "header": header.decode(errors="replace"),
                    "block": block,
                    "fault": fault,
                }
            )
            buffered_bytes += len(header) + len(block or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file_records(source: str | bytes) -> Iterator[_Record]:
    """Yield the records of a plain or gzipped file, given its URI or its content."""
    if isinstance(source, bytes):
        raw = io.BytesIO(source)
    else:
        file_system, file_path = FileSystem.from_uri(quote(source, safe=":/@%"))
        raw = file_system.open_input_stream(file_path, compression=None)
    with io.BufferedReader(raw, 1 << 20) as file:
        is_gzipped = file.peek(2).startswith(b"\x1f\x8b")
        yield from _parse_records(gzip.GzipFile(fileobj=file) if is_gzipped else file)


def _parse_records(stream: io.BufferedIOBase) -> Iterator[_Record]:
    """Yield `(header, block, fault)` per record. On corrupt framing, yield one fault and stop."""
    header = b""
    try:
        for line in stream:
            if not line.isspace():
                header += line
                if not header.startswith(b"WARC/"):
                    break
            elif header:
                length_match = _CONTENT_LENGTH.search(header)
                if not length_match or len(
                    block := stream.read(int(length_match[1]))
                ) < int(length_match[1]):
                    break
                yield header, block, None
                header = b""
        if not header:
            return
    except (EOFError, gzip.BadGzipFile, zlib.error):
        pass
    yield header, None, "damaged file"


def _decode_payload(block: Column, is_http: Column) -> Column:
    @F.arrow_udf("struct<payload binary, fault string>")
    def decode(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), http_flags.to_pylist(), strict=True)
        bodies = [
            _parse_http_body(block) if block and http else (block, None)
            for block, http in pairs
        ]
        return pa.array(
            bodies, pa.struct({"payload": pa.binary(), "fault": pa.string()})
        )

    return decode(block, is_http)


def _parse_http_body(message: bytes) -> tuple[bytes | None, str | None]:
    """Parse an HTTP message into `(body, fault)`, ignoring chunk extensions and trailers."""
    if not (header_end := _HEADER_END.search(message)):
        return None, "no HTTP head"
    offset, chunks = header_end.end(), []
    if not _CHUNKED.search(message, 0, offset):
        return message[offset:], None
    while size_match := _CHUNK_SIZE.match(message, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks), None
        if chunk_end > len(message) or not (
            line_end := _LINE_END.match(message, chunk_end)
        ):
            break
        chunks.append(message[size_match.end() : chunk_end])
        offset = line_end.end()
    return None, "broken chunks"
