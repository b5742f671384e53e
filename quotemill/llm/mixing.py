"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with `n` tokens, posteriors `p` and sampling rate `r` contributes `r * n * p[d]` expected
tokens to domain `d`. Projected gradient descent finds nonnegative rates whose totals match the
targets in the least-squares sense. Each step runs one aggregation and collects one value per domain.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import (
    nested_literal,
    text_or_empty,
    steps,
    hash_to_uniform,
    split_words,
)
from quotemill.llm.domains import DomainClassifier
from quotemill.llm.frames import hint_shuffle_join, document_key, pack_with_key, stored
from quotemill.operators.skew import skew_join_aggregate
from quotemill.session import materialize

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and solver settings. `weights` are relative; unlisted domains get weight 0.

    `max_rate` caps the expected number of copies of a document. `total_tokens` defaults to the
    largest budget that this cap allows, up to the corpus size. Fitting converges when a step changes
    no domain's total by more than `tolerance` times the budget, and warns if it has not converged
    after `max_steps`.
    """

    weights: Mapping[str, float]
    max_rate: float = math.inf
    total_tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or self.max_rate <= 0:
            raise ValueError(
                "Weights can't be negative, and the largest rate must be positive."
            )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (`wanted`) and `expected` token counts per domain."""

    plan: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]

    def rates(self) -> DataFrame:
        """Return `doc_id`, `n_tokens`, per-domain `posteriors`, `rate` and `copies` for each row.

        `copies` is the rate after hash-based stochastic rounding, so its expected value is `rate`.
        """
        return self.plan.select(
            "key.doc_id", "n_tokens", "posteriors", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the fitted documents, emitting each row unchanged `copies` times."""
        copy_counts = self.plan.filter("copies > 0").select("key", "copies").distinct()
        sampled = skew_join_aggregate(
            hint_shuffle_join(pack_with_key(docs)), copy_counts, ["key"]
        )
        return sampled.select("row", F.explode(steps(F.col("copies")))).select("row.*")


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> Mixture:
    """Fit a sampling rate for each document, using its full word count as its token count.

    Null and empty texts have no tokens and get rate 0. Duplicate rows are counted separately and
    get the same number of copies; null ids are treated like any other id. Weights of domains unknown
    to the classifier are redistributed over the rest, with a warning; if no weighted domain remains,
    every document with tokens gets rate 1. Infeasible targets yield the closest achievable totals.
    """
    doc_features = docs.select(
        document_key(), split_words(text_or_empty("text")).alias("words")
    )
    posteriors = classifier.posteriors(F.col("words")).alias("posteriors")
    doc_features = stored(
        doc_features.select(
            "key", F.expr("bigint(size(words)) AS n_tokens"), posteriors
        )
    )
    domains = classifier.domains
    doc_rates, targets, expected = fit_rates(doc_features, domains, config)
    plan = doc_rates.withColumns(
        {
            "posteriors": F.map_from_arrays(
                nested_literal(domains, "array<string>"), "posteriors"
            ),
            "copies": F.floor(
                F.col("rate") + hash_to_uniform(F.lit(config.seed), F.col("key"))
            ),
        }
    )
    totals_by_domain = (
        dict(zip(domains, totals, strict=True)) for totals in (targets, expected)
    )
    return Mixture(plan, *totals_by_domain)


def fit_rates(
    doc_features: DataFrame, domains: list[str], config: MixtureConfig
) -> tuple[DataFrame, list[float], list[float]]:
    """Return `doc_features` with a fitted `rate` column, plus target and expected domain totals.

    The input needs `n_tokens` and `posteriors` columns. Each domain's squared error is normalized
    by its available tokens, and each document's gradient by its token count. Since posteriors sum
    to one, a step size of 1 never overshoots, and documents with the same posteriors get the same
    rate regardless of length.
    """
    doc_rates = doc_features.withColumn("rate", (F.col("n_tokens") > 0).cast("double"))
    available = expected = _compute_domain_totals(doc_rates, len(domains))
    # Square the posteriors to discount a domain's supply from documents that only partly belong to it.
    discounted = doc_rates.withColumn(
        "posteriors", F.transform("posteriors", lambda p: p * p)
    )
    targets = _compute_target_tokens(
        domains,
        _compute_domain_totals(discounted, len(domains)),
        sum(available),
        config,
    )
    if targets is None:
        return doc_rates, available, available
    rate_cap = F.when(F.col("n_tokens") > 0, config.max_rate).otherwise(0.0)
    for step in range(1, config.max_steps + 1):
        gradient = sum(
            F.col("posteriors")[index] * ((expected[index] - targets[index]) / tokens)
            for index, tokens in enumerate(available)
            if tokens > 0
        )
        projected = F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), rate_cap)
        doc_rates = doc_rates.withColumn("rate", projected)
        if step % _STEPS_PER_CHECKPOINT == 0:
            doc_rates = materialize(doc_rates)
        previous, expected = expected, _compute_domain_totals(doc_rates, len(domains))
        max_delta = max(
            abs(new - old) for new, old in zip(expected, previous, strict=True)
        )
        if max_delta <= config.tolerance * sum(targets):
            break
    else:
        warnings.warn(
            f"The rates have not settled in {config.max_steps} steps.", stacklevel=2
        )
    return doc_rates, targets, expected


def _compute_target_tokens(
    domains: list[str],
    domain_tokens: list[float],
    corpus_tokens: float,
    config: MixtureConfig,
) -> list[float] | None:
    """Return the target token count per domain, or None if no weighted domain has any tokens."""
    available = {
        name: tokens
        for name, tokens in zip(domains, domain_tokens, strict=True)
        if tokens >= 1
    }
    requested = {name: weight for name, weight in config.weights.items() if weight > 0}
    if available and (missing := sorted(requested.keys() - available.keys())):
        warnings.warn(
            f"The corpus has no tokens of {', '.join(missing)}.", stacklevel=3
        )
    weights = {name: weight for name, weight in requested.items() if name in available}
    if not weights:
        return None
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    token_budget = config.total_tokens
    if token_budget is None:
        limits = (
            config.max_rate * available[name] / share for name, share in shares.items()
        )
        token_budget = min(corpus_tokens, *limits)
    return [token_budget * shares.get(name, 0.0) for name in domains]


def _compute_domain_totals(doc_rates: DataFrame, n_domains: int) -> list[float]:
    def sum_tokens(index: int) -> Column:
        return F.coalesce(
            F.expr(f"sum(rate * n_tokens * posteriors[{index}])"), F.lit(0.0)
        )

    return (
        list(doc_rates.agg(*map(sum_tokens, range(n_domains))).first())
        if n_domains
        else []
    )
