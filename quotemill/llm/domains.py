"""A naive Bayes classifier that computes per-domain posteriors from hashed word features."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import nested_literal, let, text_or_empty, split_words


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model with a log prior and per-bucket log likelihoods for each sorted domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]
    buckets: int

    def posteriors(self, words: Column) -> Column:
        """Return each domain's probability given an array of words, or the priors if it is empty.

        Words aren't independent, so the log likelihood is divided by the square root of the word
        count. This avoids overconfident predictions for texts that span several domains.
        """
        log_priors = nested_literal(self.log_priors, "array<double>")

        def compute_scores(word_buckets: Column) -> Column:
            damping = F.sqrt(F.greatest(F.size(word_buckets), F.lit(1)))
            log_likelihoods = F.transform(
                nested_literal(self.log_likelihoods, "array<array<double>>"),
                lambda log_probs: F.aggregate(
                    word_buckets,
                    F.lit(0.0),
                    lambda acc, bucket: acc + log_probs[bucket],
                ),
            )
            return F.zip_with(
                log_priors,
                log_likelihoods,
                lambda log_prior, log_lik: log_prior + log_lik / damping,
            )

        word_buckets = F.transform(words, lambda word: _hash_bucket(word, self.buckets))
        return let(let(word_buckets, compute_scores), _softmax)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 4096,
) -> DomainClassifier:
    """Train a classifier on at most `max_examples` (`doc_id`, `domain`) pairs from `labels`.

    Examples are sampled by smallest `doc_id` hash. Labels with a null id, a null domain or no
    matching document are ignored, and duplicate labels count once. Only the counts by domain and
    bucket are collected to the driver.
    """
    labels = labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    word_buckets = F.transform(
        split_words(text_or_empty("text")), lambda word: _hash_bucket(word, n_buckets)
    )
    # Append a sentinel bucket to each example so that examples are counted in the same pass.
    features = examples.select(
        "domain", F.explode(F.array_append(word_buckets, n_buckets))
    )
    counts: dict[str, list[int]] = {}
    for domain, bucket, count in features.groupBy(*features.columns).count().collect():
        counts.setdefault(domain, [0] * (n_buckets + 1))[bucket] = count
    domains = sorted(counts)
    return DomainClassifier(
        domains,
        _smoothed_log_probs([counts[domain][n_buckets] for domain in domains]),
        [_smoothed_log_probs(counts[domain][:n_buckets]) for domain in domains],
        n_buckets,
    )


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(n_buckets))


def _smoothed_log_probs(counts: list[int]) -> list[float]:
    """Convert counts to log probabilities with Laplace (add-one) smoothing."""
    total = sum(counts) + len(counts)
    return [round(math.log((count + 1) / total), 4) for count in counts]


def _softmax(scores: Column) -> Column:
    def to_probability(score: Column) -> Column:
        return 1 / F.aggregate(
            scores, F.lit(0.0), lambda acc, other: acc + F.exp(other - score)
        )

    return F.transform(scores, to_probability)
