"""Tests for quality metrics and the policies and ablations derived from the failure bitmask."""

from collections import Counter

import pytest

from quotemill.llm import quality, queries
from quotemill.llm.quality import BASE_POLICY, RULE_BITS, STANDARD_POLICY, STRICT_POLICY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import assert_tables_equal, sorted_rows

# Synthetic low-quality texts, keyed by the only rule that each one fails.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_words": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "symbols": generate_text(3).replace(" ", "# "),
    "repeated_lines": generate_text(4)
    + "".join(f"\n{word}." for word in "aabbccacbab"),
    "word_length": " ".join(generate_text(n, 5).replace(" ", "") for n in range(60)),
    "few_letters": " ".join(map(str, range(100, 140))) + " " + generate_text(5, 40),
    "shouting": generate_text(6).upper(),
    "bullets": "\n".join(f"- {generate_text(n, 9)}" for n in range(9)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 9)}.." for n in range(9)),
    "no_sentences": generate_text(7)[:-1],
    "many_words": " ".join(f"w{n}" for n in range(100_001)) + ".",
}


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(8, 50),
        generate_text(9, 10).upper(),
    ]
    return spark.createDataFrame(
        quality.compute_quality_metrics(documents(spark, enumerate(texts))).toArrow()
    )


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c\n\n \n \né< |\né< |\né< |\r", "z z z z", "z z z"]
    metrics_df = quality.compute_quality_metrics(documents(spark, enumerate(texts)))
    assert sorted_rows(metrics_df.select("doc_id", *quality.METRICS[:5])) == [
        (0, 10, 19, 6, 1, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
    ]


def test_each_rule_sets_its_own_failure_bit(ledger):
    actual = sorted_rows(
        ledger.select("doc_id", "failure_bits", quality.broken_rules())
    )
    assert [row[1:] for row in actual] == [
        *((RULE_BITS[rule], [rule]) for rule in quality.RULES),
        (0, []),
        (RULE_BITS["few_words"] | RULE_BITS["shouting"], ["few_words", "shouting"]),
    ]


def test_ablations_match_each_policy_with_rule_disabled(ledger):
    rows = sorted_rows(ledger.select("failure_bits", "n_words"))
    ablations = {
        row[:2]: row[2:] for row in sorted_rows(quality.compute_rule_ablations(ledger))
    }
    assert len(ablations) == len(
        BASE_POLICY.rules + STANDARD_POLICY.rules + STRICT_POLICY.rules
    )
    for policy in quality.POLICIES:
        baseline = [n_words for bits, n_words in rows if not bits & policy.mask]
        for rule in policy.rules:
            ablated = [
                n_words
                for bits, n_words in rows
                if not bits & policy.mask & ~RULE_BITS[rule]
            ]
            n_failed = sum(bool(bits & RULE_BITS[rule]) for bits, _ in rows)
            regained = len(ablated) - len(baseline), sum(ablated) - sum(baseline)
            assert ablations[policy.version, rule][:4] == (
                len(baseline),
                n_failed,
                *regained,
            )
    assert ablations["2", "shouting"][4] == RULE_BITS["few_words"]


def test_compare_policies_counts_documents_by_outcome(ledger):
    comparison_df = quality.compare_policies(ledger, BASE_POLICY, STANDARD_POLICY).drop(
        "n_words"
    )
    assert sorted_rows(comparison_df) == [
        (False, False, 3),
        (True, False, 5),
        (True, True, 5),
    ]


def test_handles_edge_case_rows(odd_docs):
    word_counts = to_row_multiset(
        quality.compute_quality_metrics(odd_docs), "doc_id", "n_words"
    )
    assert word_counts == Counter(
        (n, len((text or "").encode().split())) for n, text in EDGE_CASE_ROWS
    )
    filtered_df = quality.filter_by_policy(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert to_row_multiset(filtered_df, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if (r[1] or "").strip()
    )


def test_handles_empty_input(no_docs):
    assert quality.filter_by_policy(no_docs).isEmpty()
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(no_docs)
    ).isEmpty()


def test_quality_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        text
        for text in [*LOW_QUALITY_TEXTS.values(), *dict(EDGE_CASE_ROWS).values()]
        if len(text or "") < 9999
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_tables_equal(
            queries.quality_verdicts(spark, data_dir),
            run_reference_sql("quality_verdicts", data_dir),
        )


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    assert set(
        to_row_multiset(verdicts_df.join(labels_df, "doc_id"), "quality", "kept")
    ) == {(0, False), (1, True)}
