"""Tests for substring deduplication and suffix arrays against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries, substring_dedup, suffix_array
from quotemill.llm.substring_dedup import remove_duplicate_spans, deduplicate_substrings
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text
from tests.support.compare import collect_rows


def reference_substring_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        cleaned = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, len(text), tuple(boundaries), cleaned] += 1
    return results


def run_substring_dedup(docs, length):
    return Counter(
        (
            doc_id,
            n_bytes,
            tuple(boundary for span in spans for boundary in span.values()),
            cleaned,
        )
        for doc_id, n_bytes, spans, cleaned in collect_rows(
            remove_duplicate_spans(docs, length)
        )
    )


def test_difference_cover_yields_each_nonzero_residue_once():
    cover = suffix_array.DIFFERENCE_COVER
    period = suffix_array.COVER_PERIOD
    assert sorted((a - b) % period for a in cover for b in cover if a != b) == [
        *range(1, period)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 40, b"\0" * 70, b"\xff"]), min_size=1
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "BUCKET_SUFFIXES", 17)
        buckets = list(suffix_array.iter_sorted_buckets(text, np.arange(len(text))))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_overlapping_chunks_yield_each_adjacent_pair_once(monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_SUFFIXES", 3)
    buckets = np.split(np.arange(20), [0, 1, 1, 4, 12])
    pairs = [
        pair
        for chunk in substring_dedup._iter_overlapping_chunks(iter(buckets))
        for pair in pairwise(chunk)
    ]
    assert pairs == list(pairwise(range(20)))


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    exact, short, split = (
        generate_text(seed)[:size] for seed, size in [(1, 200), (2, 199), (3, 200)]
    )
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        split[:99],
        split[99:],
        split,
    ]
    actual = {
        row[0]: row[2:]
        for row in run_substring_dedup(documents(spark, enumerate(texts)), 200)
    }
    assert [actual[0], actual[1]] == [((1, 201), b"<>"), ((1, 201), b"[]")]
    assert all(actual[doc_id] == ((), texts[doc_id].encode()) for doc_id in range(2, 7))


def test_handles_overlaps_periodic_text_adjacent_spans_and_split_utf8(
    spark, like_a_cluster
):
    first = generate_text(1)[:200]
    second = generate_text(2)[:200]
    texts = [
        "a" * 200,
        "b" * 201,
        "cd" * 100 + "c",
        "ef" * 101,
        "ghi " * 9000,
        "\0" * 300,
    ]
    texts += [
        first + second,
        f"{first}!{second}",
        f"é{generate_text(3)}é",
        f"ũ{generate_text(3)}è",
        generate_text(4) * 2,
    ]
    rows = list(enumerate(texts))
    assert run_substring_dedup(
        documents(spark, rows), 200
    ) == reference_substring_dedup(rows, 200)


@pytest.mark.parametrize("length", [1, 14])
def test_matches_reference_on_random_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(60)]
    rows.append((60, "xyzzy"))
    assert run_substring_dedup(
        documents(spark, rows), length
    ) == reference_substring_dedup(rows, length)


def test_splits_bucket_larger_than_block_size(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4000)
    phrase = generate_text(0)[:170]
    passage = generate_text(1)
    texts = [
        f"{generate_text(n, 20)}{phrase}{generate_text(-n, 20)}{passage * (n % 2)}"
        for n in range(2, 90)
    ]
    rows = list(enumerate(texts + [texts[0]] * 40))
    assert run_substring_dedup(
        documents(spark, rows), 200
    ) == reference_substring_dedup(rows, 200)


def test_near_duplicates_do_not_cause_row_explosion(spark, monkeypatch):
    row_counts = []
    original_shared_pieces = substring_dedup._shared_pieces

    def spy_shared_pieces(*args):
        pieces_df = original_shared_pieces(*args)
        row_counts.append(pieces_df.count())
        return pieces_df

    monkeypatch.setattr(substring_dedup, "_shared_pieces", spy_shared_pieces)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 40_000)
    passage = generate_text(1)[:300]
    rows = [(n, f"{n:04d}{passage}{n * 7 % 1000:03d}") for n in range(600)]
    assert run_substring_dedup(
        documents(spark, rows), 200
    ) == reference_substring_dedup(rows, 200)
    assert len(row_counts) == 2 and max(row_counts) < 10 * len(rows)


def test_edge_case_rows(odd_docs):
    assert run_substring_dedup(odd_docs, 200) == reference_substring_dedup(
        EDGE_CASE_ROWS, 200
    )


def test_deduplication_preserves_schema(odd_docs):
    deduplicated_df = deduplicate_substrings(odd_docs)
    duplicate_texts = (generate_text(1), generate_text(5))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = Counter(
        (doc_id, "" if text in duplicate_texts else text)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == expected


def test_empty_input(no_docs):
    assert not run_substring_dedup(no_docs, 200)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = to_row_multiset(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert set(to_row_multiset(queries.repeated_substrings(spark, sample_dir))) == {
        (
            doc_id,
            size,
            size - len(cleaned),
            len(boundaries) // 2,
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, boundaries, cleaned in reference_substring_dedup(rows, 200)
    }
