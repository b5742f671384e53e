"""Near-duplicate clustering with SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a small Hamming distance have an even smaller distance in at least one segment.
Each segment is therefore indexed separately and probed with the small Hamming ball around a
fingerprint's segment, and candidates are verified on all 64 bits. There are no false negatives.
"""

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import nested_literal, utf8_bytes
from quotemill.llm.frames import hint_shuffle_join, document_key, pack_with_key, stored
from quotemill.operators.components import find_connected_components
from quotemill.operators.skew import skew_join_aggregate
from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42
NUM_SEGMENTS = 2
_SHINGLE_BATCH_SIZE = 65_535


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and
    empty texts have fingerprint zero and are clustered normally. Duplicate rows are preserved. Null
    ids are clustered too, but `component_id` is null only if every id in the cluster is null.
    Fingerprints are deduplicated before the search, so exact duplicates add no candidate pairs.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labeled = skew_join_aggregate(clusters, component_ids, ["root"])
    return labeled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id from each near-duplicate cluster, unchanged.

    Null ids sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    canonical_keys = stored(
        clusters.groupBy("root").agg(F.min(sort_key)["key"].alias("key"))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    canonical_docs = (
        pack_with_key(docs)
        .join(hint_shuffle_join(canonical_keys), "key", "left_semi")
        .withColumn("copy", row_number)
    )
    return canonical_docs.filter("copy = 1").select("row.*")


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Compute a text column's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle in the full text is
    counted, including duplicates. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8_bytes(text_col))


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (`fingerprint`, `other`) pairs with a Hamming distance from 1 to `max_distance`.

    A pair may appear more than once and in either order.
    """
    masks, probes = _build_probe_plan(max_distance)
    masks = nested_literal(masks, "array<long>")
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    )
    entries = entries.selectExpr(
        "table", "fingerprint & mask AS bucket", "fingerprint AS other"
    )
    probes = nested_literal(
        probes, "array<struct<table int, mask long, flips long, first_flip long>>"
    )
    lookups = (
        fingerprints.select("fingerprint", F.inline(probes))
        # Matching is symmetric, so only probe from the side that has the first flipped bit set.
        .filter("fingerprint & first_flip = first_flip").selectExpr(
            "table", "(fingerprint ^ flips) & mask AS bucket", "fingerprint"
        )
    )
    candidates = hint_shuffle_join(lookups).join(entries, ["table", "bucket"])
    distance = F.expr("bit_count(fingerprint ^ other)")
    return candidates.filter(distance.between(1, max_distance)).select(
        "fingerprint", "other"
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root` (its cluster's smallest fingerprint)."""
    fingerprints = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = stored(docs.select(document_key(), fingerprints))
    edges = stored(
        find_near_duplicate_pairs(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    components = find_connected_components(edges).toDF("fingerprint", "root")
    clusters = fingerprints.join(components, "fingerprint", "left")
    return clusters.withColumn("root", F.coalesce("root", "fingerprint"))


def _build_probe_plan(max_distance: int) -> tuple[list[int], list[dict[str, int]]]:
    """Return the key mask of each hash table and the bit flips used to probe it.

    By the pigeonhole principle, a matching pair has at least one segment within its search radius.
    Many near-duplicates can share an entire segment, so each key also includes one of
    `max_distance + 1` parts of the remaining bits. After the flips, too few differing bits remain
    to affect every probed part, so at least one key matches.
    """
    masks, probes = [], []
    for segment in range(NUM_SEGMENTS):
        segment_bits = [bit for bit in range(64) if bit * NUM_SEGMENTS // 64 == segment]
        remaining_bits = [bit for bit in range(64) if bit not in segment_bits]
        radius = (max_distance - segment) // NUM_SEGMENTS
        hamming_ball = [
            flips
            for size in range(radius + 1)
            for flips in combinations(segment_bits, size)
        ]
        for part in range(max_distance + 1):
            mask = _bits_to_long(
                [*segment_bits, *remaining_bits[part :: max_distance + 1]]
            )
            probes += [
                {
                    "table": len(masks),
                    "mask": mask,
                    "flips": _bits_to_long(flips),
                    "first_flip": _bits_to_long(flips[:1]),
                }
                for flips in hamming_ball
                if part <= max_distance - len(flips)
            ]
            masks.append(mask)
    return masks, probes


def _bits_to_long(bits) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(width)), strict=False)
    )
    hashes = (xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles)
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
