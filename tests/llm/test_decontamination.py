"""Tests that the containment search matches a brute-force comparison of items and documents."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from quotemill.llm import decontamination, frames, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def items(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(doc_rows, benchmark_rows, percent=80):
    benchmark_shingles = [
        (item_id, shingles(text)) for item_id, text in set(benchmark_rows)
    ]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in [
            (doc_id, shingles(text)) for doc_id, text in set(doc_rows)
        ]
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    )


@pytest.mark.parametrize(
    ("percent", "broadcast_rows"), [(80, frames.BROADCAST_ROWS), (50, 0)]
)
def test_matches_brute_force_on_perturbed_items(
    spark, monkeypatch, like_a_cluster, percent, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng, doc_rows = random.Random(percent), []
    sizes = [5, 6, 9, 14, 20, 21, 36, 37, 70, 300]
    benchmark_rows = [
        (n, generate_text(99, 8) * (n % 2) + generate_text(n, size))
        for n, size in enumerate(sizes)
    ]
    for doc_id in range(300):
        words = rng.choice(benchmark_rows)[1].split()
        for _ in range(rng.randrange(2 + len(words) // 12)):
            words[rng.randrange(len(words))] = "changed"
        doc_rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, 400)} {' '.join(words)} {generate_text(-doc_id - 1)}",
            )
        )
    expected = brute_force_overlaps(doc_rows, benchmark_rows, percent)
    assert 50 < len(expected) < 290
    input_dfs = documents(spark, doc_rows), items(spark, benchmark_rows)
    assert (
        to_row_multiset(
            decontamination.find_contamination(*input_dfs, threshold=percent / 100)
        )
        == expected
    )


def test_threshold_is_inclusive_and_matching_ignores_case_and_gaps(spark):
    words = generate_text(1, 24).split()
    texts = [" ".join(words[:20]), " ".join(words[:19]), ",\n".join(words).upper()]
    texts.append(" ".join([*words[:12], generate_text(2, 5000), *words[12:]]))
    benchmark_df = items(spark, [(7, " ".join(words))])
    matches_df = decontamination.find_contamination(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert sorted(to_row_multiset(matches_df)) == [
        (0, 7, 0.8),
        (2, 7, 1.0),
        (3, 7, 0.8),
    ]


def test_non_broadcast_benchmark_does_not_shuffle_clean_documents(
    spark, monkeypatch, like_a_cluster
):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = [generate_text(doc_id, 2000) for doc_id in range(200)]
    docs_df = documents(spark, enumerate(texts))
    bytes_before = get_shuffle_write_bytes()
    clean_df = decontamination.drop_contaminated(
        docs_df, items(spark, [(1, generate_text(7, 30))])
    )
    assert to_row_multiset(clean_df) == Counter(
        row for row in enumerate(texts) if row[0] != 7
    )
    assert 0 < get_shuffle_write_bytes() - bytes_before < sum(map(len, texts)) / 50


def test_short_item_requires_whole_document_match(spark):
    docs_df = documents(
        spark, enumerate(["Yes, sir", f"yes sir {generate_text(1)}", "yes"])
    )
    assert to_row_multiset(
        decontamination.find_contamination(docs_df, items(spark, [(1, "yes sir")]))
    ) == {(0, 1, 1): 1}


def test_handles_edge_case_rows(spark, odd_docs):
    tail = generate_text(10, 40_000)[-300:].partition(" ")[2]
    rows = [
        (1, None),
        (2, ""),
        (4, generate_text(5, 30)),
        (3, generate_text(5, 30)),
        (3, generate_text(5, 30)),
    ]
    rows += [(None, generate_text(60, 20)), (5, generate_text(7, 20)), (6, tail)]
    benchmark_df = items(spark, rows)
    assert to_row_multiset(
        decontamination.find_contamination(odd_docs, benchmark_df)
    ) == brute_force_overlaps(EDGE_CASE_ROWS, rows)
    flags = to_row_multiset(decontamination.flag_contaminated(odd_docs, benchmark_df))
    assert flags.total() == len(EDGE_CASE_ROWS)
    assert (flags[5, True, 2, 3, 1.0], flags[6, False, 0, None, None]) == (2, 1)
    clean_df = decontamination.drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.dtypes == odd_docs.dtypes
    assert to_row_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if not brute_force_overlaps([r], rows)
    )


def test_handles_empty_inputs(spark, no_docs, odd_docs):
    assert decontamination.flag_contaminated(
        no_docs, items(spark, [(1, generate_text(1))])
    ).isEmpty()
    assert decontamination.drop_contaminated(odd_docs, items(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_benchmark_leaks_matches_brute_force_on_sample_data(spark, sample_dir):
    doc_rows = to_row_multiset(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    leaks = brute_force_overlaps(
        doc_rows, to_row_multiset(queries.read_table(spark, sample_dir, "benchmark"))
    )
    leak_counts = Counter(doc_id for doc_id, _, _ in leaks)
    actual = to_row_multiset(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "n_items"
    )
    assert leaks and actual == Counter(
        (n, n in leak_counts, leak_counts[n]) for n, _ in doc_rows
    )
