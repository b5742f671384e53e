"""Tests the classifier on held-out texts, and sampling rates against targets and least squares."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.columns import split_words
from quotemill.llm.domains import train_classifier
from quotemill.llm.mixing import MixtureConfig, fit_mixture, fit_rates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    table,
)
from tests.support.compare import sorted_rows

LANGUAGES = ["en"] * 4 + ["de", "fr"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), domain=pa.string())


def fit_sampling_rates(spark, token_counts, posteriors, config):
    rows = zip(range(len(token_counts)), token_counts, posteriors, strict=True)
    posteriors_type = pa.list_(pa.float64())
    scored_df = table(
        spark, rows, n=pa.int64(), n_tokens=pa.int64(), posteriors=posteriors_type
    )
    rates_df, target_tokens, expected_tokens = fit_rates(
        scored_df, list("abc"[: len(posteriors[0])]), config
    )
    return (
        np.array([rate for _, rate in sorted_rows(rates_df.select("n", "rate"))]),
        target_tokens,
        expected_tokens,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(n, generate_text(n, 40 + n % 50, LANGUAGES[n % 6])) for n in range(1800)],
    )


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [(n, LANGUAGES[n % 6]) for n in range(300)] + [
        (None, "en"),
        (1, None),
        (-1, "es"),
    ]
    return train_classifier(corpus, make_labels_df(spark, labels), max_examples=200)


def test_posteriors_are_accurate_on_unseen_texts_and_soft_on_mixed_texts(
    spark, classifier
):
    assert classifier.domains == ["de", "en", "fr"]
    texts = [generate_text(9000, lang=lang) for lang in classifier.domains]
    texts += [f"{generate_text(9001, 10, 'de')} {generate_text(9002, 10, 'fr')}", ""]
    df = documents(spark, enumerate(texts))
    df = df.select("doc_id", classifier.posteriors(split_words(F.col("text"))))
    actual = np.array([posteriors for _, posteriors in sorted_rows(df)])
    assert actual[:3] == pytest.approx(np.eye(3), abs=0.01)
    assert min(actual[3, 0], actual[3, 2]) > 0.1
    assert actual[4] == pytest.approx(np.exp(classifier.log_priors), abs=1e-3)


def test_rates_for_soft_assignments_match_least_squares_solution(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.3] * 3, 200)
    config = MixtureConfig({"a": 4, "b": 3, "c": 3}, tolerance=1e-6)
    rates, target_tokens, expected_tokens = fit_sampling_rates(
        spark, token_counts.tolist(), posteriors.tolist(), config
    )
    gram = posteriors.T @ (token_counts[:, None] * posteriors)
    residual = target_tokens - token_counts @ posteriors
    assert target_tokens == pytest.approx(
        token_counts.sum() * np.array([0.4, 0.3, 0.3])
    )
    assert expected_tokens == pytest.approx(target_tokens, rel=1e-4)
    assert rates == pytest.approx(
        1 + posteriors @ np.linalg.solve(gram, residual), abs=1e-4
    )


def test_rates_stay_within_bounds_when_targets_are_infeasible(spark):
    inputs = [100, 100, 100], [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]
    rates, _, _ = fit_sampling_rates(
        spark, *inputs, MixtureConfig({"a": 1}, max_rate=2, total_tokens=300)
    )
    assert rates == pytest.approx([2, 1, 0], abs=0.01)
    with pytest.warns(UserWarning, match="not settled"):
        fit_sampling_rates(spark, *inputs, MixtureConfig({"a": 1}, max_steps=1))


@pytest.mark.parametrize("max_rate", [1, float("inf")])
def test_sampled_documents_match_target_proportions(corpus, classifier, max_rate):
    mixture = fit_mixture(
        corpus, classifier, MixtureConfig({"en": 2, "de": 1, "fr": 1}, max_rate)
    )
    sampled_rows = to_row_multiset(mixture.apply(corpus))
    token_counts = Counter()
    for doc_id, text in sampled_rows.elements():
        token_counts[LANGUAGES[doc_id % 6]] += len(text.split())
    assert mixture.expected == pytest.approx(mixture.wanted, rel=0.005)
    assert dict(token_counts) == pytest.approx(mixture.wanted, rel=0.08)
    assert max(sampled_rows.values()) == min(max_rate, 2)


def test_handles_edge_case_rows(odd_docs, classifier):
    with pytest.warns(UserWarning, match="no tokens of"):
        mixture = fit_mixture(
            odd_docs, classifier, MixtureConfig({"en": 1, "xx": 1}, max_rate=1)
        )
    rates = to_row_multiset(mixture.rates().selectExpr("doc_id", "round(rate, 2)"))
    assert rates == Counter(
        (n, float(bool((text or "").strip()))) for n, text in EDGE_CASE_ROWS
    )
    sampled_df = mixture.apply(odd_docs)
    assert sampled_df.dtypes == odd_docs.dtypes
    assert to_row_multiset(sampled_df, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if (r[1] or "").strip()
    )


def test_handles_empty_inputs(spark, corpus, no_docs, classifier):
    assert (
        fit_mixture(no_docs, classifier, MixtureConfig({"en": 1}))
        .apply(no_docs)
        .isEmpty()
    )
    empty_classifier = train_classifier(corpus, make_labels_df(spark, []))
    assert to_row_multiset(
        fit_mixture(corpus, empty_classifier, MixtureConfig({"en": 1})).apply(corpus)
    ) == to_row_multiset(corpus)


def test_mixture_rates_classifies_unlabelled_documents_and_meets_target_weights(
    spark, sample_dir
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    rates_df = queries.mixture_rates(spark, sample_dir).join(
        docs_df.drop("text"), "doc_id"
    )
    rates_df = rates_df.join(labels_df, "doc_id", "left").toArrow().to_pandas()
    held_out_df = rates_df[rates_df.quality.isna()]
    assert (held_out_df.domain == held_out_df.lang).mean() > 0.93
    posteriors_df = (
        queries.fit_language_mixture(docs_df, labels_df)
        .rates()
        .select("*", F.explode("posteriors"))
    )
    token_counts = dict(
        sorted_rows(
            posteriors_df.groupBy("key").agg(F.expr("sum(rate * n_tokens * value)"))
        )
    )
    actual_weights = {
        domain: 16 * total / sum(token_counts.values())
        for domain, total in token_counts.items()
    }
    assert actual_weights == pytest.approx(queries.MIXTURE_CONFIG.weights, rel=0.01)
