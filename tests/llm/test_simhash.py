"""Tests for SimHash fingerprints, pairs and clusters against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from quotemill.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    table,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)]
        for column in zip(*hash_bits, strict=True)
    )
    return int("0" + "".join(majority_bits), 2)


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = {value: {value} for _, value in fingerprints}
    for a, b in combinations(list(clusters), 2):
        if (a ^ b).bit_count() <= 2:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))

    def get_cluster_id(cluster):
        return min(
            (n for n, value in fingerprints if value in cluster and n is not None),
            default=None,
        )

    return Counter(
        (doc_id, value, get_cluster_id(clusters[value]))
        for doc_id, value in fingerprints
    )


def collect_clusters(docs):
    rows = to_row_multiset(simhash.cluster_near_duplicates(docs)).elements()
    return Counter(
        (doc_id, value & UINT64_MASK, cluster_id) for doc_id, value, cluster_id in rows
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for centre in (0, UINT64_MASK, rng.getrandbits(64))
        for bits in (range(64), range(32), range(32, 64), [0, 1, 2, 31, 32, 33, 62, 63])
        for _ in range(40)
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    pairs = to_row_multiset(
        simhash.find_near_duplicate_pairs(
            table(spark, signed_rows, fingerprint=pa.int64()), distance
        )
    )
    assert {frozenset(value & UINT64_MASK for value in pair) for pair in pairs} == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


def test_clusters_transitively_and_keeps_one_document_per_cluster(
    spark, like_a_cluster
):
    words, texts = generate_text(0, 1500).split(), []
    for edit in range(60):
        words[edit * 20] = f"edit{edit}"
        texts.append(" ".join(words))
    rows = list(
        enumerate(
            [
                *texts,
                *[generate_text(1)] * 30,
                generate_text(1).upper(),
                "one two",
                "One\ttwo",
            ]
        )
    )
    expected = reference_clusters(rows)
    fingerprints = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        (value ^ fingerprints[cluster_id]).bit_count() > 2
        for _, value, cluster_id in expected
    )
    assert collect_clusters(documents(spark, rows)) == expected
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert to_row_multiset(deduplicated_df) == Counter(
        {rows[cluster_id] for _, _, cluster_id in expected}
    )


def test_edge_case_rows(odd_docs):
    assert collect_clusters(odd_docs) == reference_clusters(EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    dropped_rows = {
        row for row in EDGE_CASE_ROWS if row[0] in (1, 3, 4) or row == (None, None)
    }
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input(no_docs):
    assert not collect_clusters(no_docs)
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = to_row_multiset(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = Counter(
        (n, f"{value:016x}", cluster_id)
        for n, value, cluster_id in reference_clusters(rows)
    )
    assert to_row_multiset(queries.simhash_classes(spark, sample_dir)) == expected
