"""Write pages as WARC 1.1, deduplicating payloads with revisit records and segmenting long ones."""

import gzip
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import concat_bytes, let, steps, utf8_bytes
from quotemill.llm.frames import (
    broadcast_if_small,
    resolve_hadoop_path,
    releasing_shuffles,
    stored,
)
from quotemill.session import register_pickle_by_value
from quotemill.storage.location import Location

register_pickle_by_value(__name__)

CRLF = "\r\n"
PAGE_ID_FIELD = "X-Page-ID"
# Standard WARC profile for a record whose payload has already been archived.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    f"HTTP/1.1 200 OK{CRLF}"
    f"Content-Type: text/html; charset=utf-8{CRLF}"
    f"Transfer-Encoding: chunked{CRLF}{CRLF}"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits: bytes per HTTP chunk, bytes per record block and records per file."""

    chunk_bytes: int = 8192
    segment_bytes: int = 32_768
    file_records: int = 8192

    def __post_init__(self):
        if (
            min(self.chunk_bytes, self.file_records) < 1
            or not 0 < self.segment_bytes <= 1 << 23
        ):
            raise ValueError("Sizes must be positive, and a segment at most 8 MiB.")


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write rows of `page_id`, `url` and `html` to a new directory of `.warc.gz` files.

    Among pages with identical payloads (including empty ones), the smallest id gets a response
    record and the rest get revisit records. A null `html` becomes an empty payload and a null `url`
    becomes `about:blank`. Null ids sort last and are omitted from the header. Duplicate rows are
    all written, with the same record id. Long pages are split into as many segments as needed.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _split_into_segments(
        _with_blocks(_build_captures(pages), layout), layout
    ).select(_serialize_record(date))
    # Spark's text writer commits files safely but appends a line separator to each row. The gzip
    # member of a record under 16 MiB ends in a zero byte, so strip it and use it as the separator.
    gzip_members = records.select(
        _gzip_without_last_byte(F.col("record")).cast("string")
    )
    with releasing_shuffles(pages.sparkSession):
        writer = gzip_members.write.option("maxRecordsPerFile", layout.file_records)
        writer.text(path, compression="none", lineSep="\0")
    _rename_to_warc_gz(Location(pages.sparkSession, path))


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of the payload, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    alphabets = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.translate(let(F.sha1(payload), hex_to_base32), *alphabets)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Assign each page a `record_id` and, for revisits, the original record's id in `refers_to`.

    Payloads are deduplicated by SHA-256 because SHA-1 collisions can be crafted.
    """
    uri = F.regexp_replace(F.replace("url", F.lit(" "), F.lit("%20")), r"\p{Cntrl}", "")
    captures = pages.select(
        "page_id",
        F.coalesce(F.nullif(uri, F.lit("")), F.lit("about:blank")).alias("uri"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    uuid_name = F.concat_ws(" ", "page_id", "uri", F.hex("content"))
    captures = captures.withColumn("record_id", _record_id(uuid_name))
    first_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    duplicates = captures.groupBy("content").agg(
        first_id.alias("first"), F.count("*").alias("copies")
    )
    duplicates = stored(duplicates.filter("copies > 1").drop("copies"))
    captures = captures.join(broadcast_if_small(duplicates), "content", "left")
    return captures.withColumn("refers_to", F.nullif("first", "record_id"))


def _with_blocks(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Replace the payload with its `digest` and HTTP response `block`. Revisits have no body."""

    def encode_chunk(chunk: Column) -> Column:
        return F.concat(
            F.hex(F.length(chunk)), F.lit(CRLF), chunk.cast("string"), F.lit(CRLF)
        )

    chunks = F.transform(_split_bytes("payload", layout.chunk_bytes), encode_chunk)
    body = F.when(F.col("refers_to").isNull(), F.array_append(chunks, f"0{CRLF}{CRLF}"))
    block = concat_bytes(
        F.array_prepend(body.otherwise(F.array()), _HTTP_HEADER)
    ).alias("block")
    digest = payload_digest(F.col("payload")).alias("digest")
    return captures.select("page_id", "uri", "record_id", "refers_to", digest, block)


def _split_into_segments(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Explode blocks into one row per `segment`, with `index`, `n_segments` and `total` bytes."""
    sized = captures.withColumn("total", F.length("block"))
    sized = sized.withColumn(
        "n_segments", F.ceil(F.col("total") / layout.segment_bytes)
    )
    segment = F.posexplode(_split_bytes("block", layout.segment_bytes)).alias(
        "index", "segment"
    )
    return sized.select("*", segment).drop("block")


def _serialize_record(date: str) -> Column:
    segment_no = F.col("index") + 1
    is_first = segment_no == 1
    is_last = segment_no == F.col("n_segments")
    is_revisit = F.col("refers_to").isNotNull()
    warc_type = (
        F.when(~is_first, "continuation")
        .when(is_revisit, "revisit")
        .otherwise("response")
    )
    continuation_id = _record_id(F.concat_ws(" ", "record_id", segment_no))
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": F.when(is_first, F.col("record_id")).otherwise(
            continuation_id
        ),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.when(is_first, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Profile": F.when(is_first & is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_first, F.col("refers_to")),
        "WARC-Segment-Origin-ID": F.when(~is_first, F.col("record_id")),
        "WARC-Segment-Number": F.when(F.col("n_segments") > 1, segment_no),
        "WARC-Segment-Total-Length": F.when(~is_first & is_last, F.col("total")),
        PAGE_ID_FIELD: F.when(is_first, F.col("page_id")),
        "Content-Type": F.when(is_first, "application/http; msgtype=response"),
        "Content-Length": F.length("segment"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines)
    separator = F.lit((2 * CRLF).encode())
    return F.concat(
        header.cast("binary"), separator, F.col("segment"), separator
    ).alias("record")


def _split_bytes(column: str, size: int) -> Column:
    def split(data: Column) -> Column:
        return F.transform(
            steps(F.length(data), size), lambda i: F.substring(data, i + 1, size)
        )

    return let(F.col(column), split)


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID so that task retries write identical records."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_without_last_byte(record: Column) -> Column:
    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        members = [
            gzip.compress(record.as_py(), compresslevel=1, mtime=0)
            for record in records
        ]
        if any(member[-1] for member in members):
            raise ValueError("A record's header is longer than 8 MiB.")
        return pa.array([member[:-1] for member in members], pa.binary())

    return compress(record)


def _rename_to_warc_gz(directory: Location) -> None:
    for name in directory.names():
        file_system, source = resolve_hadoop_path(
            directory.spark, (directory / name).path
        )
        archive = directory / f"{name.removesuffix('.txt')}.warc.gz"
        if not file_system.rename(
            source, resolve_hadoop_path(directory.spark, archive.path)[1]
        ):
            raise OSError(f"Could not create {archive.path}.")
