"""Exact substring deduplication for a corpus, using a blockwise suffix array.

1. Bucket suffixes by the anchor of their first `length` bytes, grouping consecutive ones into runs.
2. Skip suffixes with a unique anchor, which cannot be duplicates. Extract the other runs as pieces.
3. Deduplicate identical pieces and keep a count, so that exact copies don't skew a bucket.
4. Hash-partition buckets into blocks of about `BLOCK_BYTES`. Sort each block's suffixes with a
   difference cover; adjacent suffixes that share their first `length` bytes are duplicates.
5. Split any bucket too large for a block into parts and sort each separately. Each part emits its
   distinct substrings, and only these are searched again, with the full substring as the anchor.
6. Join the duplicate ranges back to their documents and merge them into spans.

Hashes only determine how suffixes are partitioned. Equality is checked on the bytes themselves.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.anchors import find_anchor_runs
from quotemill.llm.columns import concat_bytes, let, utf8_bytes
from quotemill.llm.frames import (
    broadcast_if_small,
    hint_shuffle_join,
    document_key,
    pack_with_key,
    stored,
)
from quotemill.llm.suffix_array import (
    BUCKET_SUFFIXES,
    get_prefix_view,
    iter_sorted_buckets,
)
from quotemill.operators.skew import skew_join_aggregate
from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 19
# Anchor length as a fraction of the substring length. Shorter anchors match by chance more often,
# and longer ones produce more runs.
ANCHOR_LENGTH_RATIO = 0.32


class _RankedSubstrings(NamedTuple):
    """A block's ranked substrings, ordered by piece row and then by start offset in the piece."""

    row: np.ndarray
    start: np.ndarray
    rank: np.ndarray
    is_repeat: np.ndarray


def remove_duplicate_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    For each row, returns `doc_id`, `n_bytes`, the removed `spans` (maximal, with `end` exclusive)
    and the remaining bytes as `kept`, which may be cut mid-character. Substrings are matched
    against the original input and never cross documents. All occurrences are removed, including
    overlapping ones within a document. Nothing is removed from texts that are null, empty or
    shorter than `length`. Duplicate rows count as copies of each other, and null ids get no
    special treatment. Texts are searched in full, regardless of length.
    """
    stripped = _strip_duplicate_bytes(docs.select("doc_id", "text"), length)
    return stripped.selectExpr(
        "row.doc_id", "bigint(length(bytes)) AS n_bytes", "spans", "kept"
    )


def deduplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Replace `text` with the bytes that `remove_duplicate_spans` keeps, preserving other columns.

    A partial character left at a span boundary becomes U+FFFD. A null text stays null.
    """
    text = F.when(
        F.col("row.text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string"))
    )
    return _strip_duplicate_bytes(docs, length).select(
        F.inline(F.array(F.col("row").withField("text", text)))
    )


def _strip_duplicate_bytes(docs: DataFrame, length: int) -> DataFrame:
    """Return each `row` with its text as `bytes`, the removed `spans` and the `kept` bytes."""
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = docs.select(
        document_key(), utf8_bytes("text").alias("bytes"), F.lit(1).alias("copies")
    )
    spans = _find_duplicate_spans(
        texts, length, anchor_length=math.ceil(length * ANCHOR_LENGTH_RATIO)
    )
    joined = pack_with_key(docs).join(hint_shuffle_join(spans), "key", "left")
    joined = joined.withColumns(
        {"bytes": utf8_bytes("row.text"), "spans": F.coalesce("spans", F.array())}
    )
    return joined.withColumn(
        "kept",
        let(F.col("bytes"), lambda data: _bytes_outside_spans(data, F.col("spans"))),
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the `spans` of each key with duplicates. `texts` needs `key`, `bytes` and `copies`."""
    pieces = stored(_shared_pieces(texts, length, anchor_length))
    distinct_pieces = pieces.groupBy("anchor", "piece", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    distinct_pieces = stored(distinct_pieces.withColumn("size", F.length("bytes")))
    part_counts = distinct_pieces.groupBy("anchor").agg(
        F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts")
    )
    skewed_anchors = stored(part_counts.filter("parts > 1"))
    if anchor_length == length or skewed_anchors.isEmpty():
        duplicates = _find_duplicates_by_block(distinct_pieces, length)
    else:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        duplicates = _find_duplicates_by_block(
            distinct_pieces.join(skewed_anchors, "anchor", "left_anti"), length
        )
        duplicates = duplicates.union(
            _find_duplicates_in_skewed_buckets(
                distinct_pieces.join(skewed_anchors, "anchor"), length
            )
        )
    ranges = pieces.selectExpr("piece", "key", "start AS offset").join(
        stored(duplicates), "piece"
    )
    return stored(_merge_spans_by_key(ranges, "key"))


def _merge_spans_by_key(ranges: DataFrame, key: str) -> DataFrame:
    """Merge ranges into `spans` per key. Each range's `start` and `end` are relative to `offset`."""
    span = F.expr("struct(offset + start AS start, offset + end AS end)")
    spans = ranges.groupBy(key).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    return spans.select(key, _merge_spans(F.col("spans")).alias("spans"))


def _shared_pieces(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Extract the `bytes` of each run with a non-unique `anchor`, with their digest as `piece`."""
    runs = find_anchor_runs(F.col("bytes"), length, anchor_length).alias("runs")
    runs = stored(texts.select("key", "copies", runs)).select(
        "key", "copies", F.inline("runs")
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.expr("sum(copies * occurrences) AS total")
    )
    shared_anchors = anchor_counts.filter("total > 1").select("anchor")
    candidate_runs = skew_join_aggregate(
        hint_shuffle_join(runs), shared_anchors, ["anchor"], "left_semi"
    )
    runs_by_key = F.collect_set(F.struct("anchor", "start", "n_starts")).alias("runs")
    runs_by_key = stored(candidate_runs.groupBy("key").agg(runs_by_key))

    def extract_pieces(data: Column) -> Column:
        def build_piece(run: Column) -> Column:
            run_bytes = F.substring(
                data, run["start"] + 1, run["n_starts"] + (length - 1)
            )
            return run.dropFields("n_starts").withField("bytes", run_bytes)

        return F.transform("runs", build_piece)

    pieces = texts.join(hint_shuffle_join(runs_by_key), "key")
    pieces = pieces.select(
        "key", "copies", F.inline(let(F.col("bytes"), extract_pieces))
    )
    return pieces.withColumn("piece", F.unhex(F.substring(F.sha2("bytes", 256), 1, 32)))


def _find_duplicates_by_block(pieces: DataFrame, length: int) -> DataFrame:
    total_bytes = pieces.agg(F.sum("size")).first()[0] or 0
    block_id = F.pmod(
        F.xxhash64("anchor"), F.lit(total_bytes // BLOCK_BYTES + 1)
    ).alias("block")
    blocks = pieces.select(block_id, "piece", "bytes", "copies").groupBy("block")
    return blocks.applyInArrow(
        lambda block: _find_duplicate_ranges(block, length),
        "piece binary, start long, end long",
    )


def _find_duplicates_in_skewed_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Find duplicates in buckets that need several `parts`, due to near-duplicates or hot phrases.

    Substrings shared by many pieces are resolved within each part. One occurrence still goes to
    the second pass, because it may match a substring that occurs only once in another part.
    """
    part_id = F.pmod(F.xxhash64("piece"), F.col("parts")).alias("part")
    parts = pieces.select("anchor", part_id, "piece", "bytes", "copies").groupBy(
        "anchor", "part"
    )
    schema = "piece binary, offset long, size long, copies long, bytes binary"
    ranges = stored(
        parts.applyInArrow(lambda block: _split_ranges_by_count(block, length), schema)
    )
    key = F.struct("piece", "offset", "copies").alias("key")
    first_occurrences = ranges.filter("bytes IS NOT NULL").select(
        key, "bytes", "copies"
    )
    across_parts = _find_duplicate_spans(first_occurrences, length, length).filter(
        "key.copies = 1"
    )
    across_parts = across_parts.select("key.piece", "key.offset", F.inline("spans"))
    within_parts = ranges.filter("copies > 1").selectExpr(
        "piece", "offset", "0L AS start", "size AS end"
    )
    return _merge_spans_by_key(within_parts.union(across_parts), "piece").select(
        "piece", F.inline("spans")
    )


def _find_duplicate_ranges(block: pa.Table, length: int) -> pa.Table:
    """Return the maximal ranges of each piece that are covered by duplicate substrings."""
    substrings = _rank_substrings(block, length)
    rows = substrings.row[substrings.is_repeat]
    starts = substrings.start[substrings.is_repeat]
    is_range_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > length
    )
    return pa.table(
        {
            "piece": block["piece"].take(rows[is_range_start]),
            "start": starts[is_range_start],
            "end": starts[np.roll(is_range_start, -1)] + length,
        }
    )


def _split_ranges_by_count(block: pa.Table, length: int) -> pa.Table:
    """Split pieces into ranges of substrings that are unique or duplicated within the block.

    `copies` is capped at 2. `bytes` is null except for ranges of first occurrences.
    """
    substrings = _rank_substrings(block, length)
    is_first = np.zeros(len(substrings.rank), bool)
    is_first[np.unique(substrings.rank, return_index=True)[1]] = True
    is_range_start = np.diff(
        [substrings.row, substrings.is_repeat, is_first], prepend=-1
    ).any(axis=0)
    rows = substrings.row[is_range_start]
    starts = substrings.start[is_range_start]
    ends = substrings.start[np.roll(is_range_start, -1)] + length
    texts = block["bytes"].to_pylist()
    ranges = zip(rows, starts, ends, is_first[is_range_start], strict=True)
    range_bytes = [
        texts[row][start:end] if emit_bytes else None
        for row, start, end, emit_bytes in ranges
    ]
    return pa.table(
        {
            "piece": block["piece"].take(rows),
            "offset": starts,
            "size": ends - starts,
            "copies": 1 + substrings.is_repeat[is_range_start].astype(np.int64),
            "bytes": pa.array(range_bytes, pa.binary()),
        }
    )


def _rank_substrings(block: pa.Table, length: int) -> _RankedSubstrings:
    """Sort a block's suffixes and dense-rank them by their first `length` bytes."""
    text = b"".join(block["bytes"].to_pylist())
    sizes = pc.binary_length(block["bytes"]).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.arange(len(text)) + length <= np.repeat(ends, sizes))
    substrings = get_prefix_view(text, length)
    ranks = np.zeros(len(text), np.int64)
    for suffixes in _iter_overlapping_chunks(iter_sorted_buckets(text, starts)):
        prefixes = substrings[suffixes]
        ranks[suffixes[1:]] = ranks[suffixes[0]] + np.cumsum(
            prefixes[1:] != prefixes[:-1]
        )
    rows = np.searchsorted(ends, starts, side="right")
    ranks = ranks[starts]
    counts = np.bincount(ranks, block["copies"].to_numpy()[rows])
    return _RankedSubstrings(
        rows, starts - (ends - sizes)[rows], ranks, counts[ranks] > 1
    )


def _iter_overlapping_chunks(buckets: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield sorted suffixes in chunks that overlap by one, keeping only one bucket in memory."""
    chunk = np.empty(0, np.int64)
    for bucket in buckets:
        for offset in range(0, len(bucket), BUCKET_SUFFIXES):
            chunk = np.concatenate(
                [chunk[-1:], bucket[offset : offset + BUCKET_SUFFIXES]]
            )
            yield chunk


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(
            F.get(spans, i)["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, i: has_gap_after(i - 1))
    last_spans = F.filter(spans, lambda _, i: has_gap_after(i))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    return concat_bytes(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
    )
