"""Tests that the Bloom filter has no false negatives, and few false positives until saturated."""

import pytest

from quotemill.llm import sieve
from quotemill.llm.sieve import BloomFilter
from tests.llm.corpus import to_row_multiset


@pytest.mark.parametrize(
    ("block_bits", "most_strangers"), [(18, 0), (6, 1000), (1, 100_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, block_bits, most_strangers
):
    monkeypatch.setattr(sieve, "BLOCK_BITS", block_bits)
    ids_df = spark.range(100_000)
    bloom_filter = BloomFilter(spark.range(0, 100_000, 40), "id")
    candidates_df = bloom_filter.possible(ids_df, "id")
    rejected_df = bloom_filter.ruled_out(ids_df, "id")
    assert candidates_df.filter("id % 40 = 0").count() == 2500
    assert candidates_df.filter("id % 40 != 0").count() <= most_strangers
    assert candidates_df.count() + rejected_df.count() == 100_000


def test_edge_case_rows(odd_docs):
    members_df = odd_docs.filter(
        "doc_id IS NULL OR doc_id IN (5, -9223372036854775808)"
    )
    candidates_df = BloomFilter(members_df, "doc_id").possible(odd_docs, "doc_id")
    assert candidates_df.dtypes == odd_docs.dtypes
    assert to_row_multiset(candidates_df, "doc_id", "text") == to_row_multiset(
        members_df, "doc_id", "text"
    )


def test_empty_filter_rejects_all_rows(odd_docs, no_docs):
    assert (
        BloomFilter(no_docs, "doc_id").ruled_out(odd_docs, "doc_id").count()
        == odd_docs.count()
    )
