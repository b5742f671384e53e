"""Rule-based quality filtering using per-document metrics and a failure bitmask.

Texts are scanned once to build a metrics table. A policy is a mask over the failure bits, so
changing the policy, comparing two versions or running a rule ablation never rescans the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import nested_literal, utf8_bytes
from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capitals",
    "n_bullet_lines",
    "n_cut_off_lines",
    "n_ended_lines",
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the
# end to stay compatible with stored metrics tables.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
    "no_sentences": "100 * n_ended_lines < 12 * n_lines",
    "many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_LETTERS = bytes(
    b for b in range(0x80) if not (bytes([b]).isalpha() or bytes([b]).isspace())
)
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", '"', "”", "»", "。"))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true when a metrics row passes all of the policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("1", ("few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    "2",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
    ),
)
STRICT_POLICY = QualityPolicy(
    "3",
    (*STANDARD_POLICY.rules, "bullets", "cut_off_lines", "no_sentences", "many_words"),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `METRICS` and `failure_bits` (one bit per failed rule) for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text has
    all-zero metrics and fails `few_words`. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows and null ids each get their own output row.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged and without a shuffle.

    Null and empty texts fail `few_words`, so every built-in policy drops them.
    """
    return (
        _with_quality_metrics(docs, F.struct("*").alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def broken_rules(policy: QualityPolicy = STRICT_POLICY) -> Column:
    """Return an array of the names of the policy's rules that a metrics row fails."""
    names = [
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[r]) != 0, r)
        for r in policy.rules
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy, per `version` and `rule`.

    `n_kept` counts documents that pass the policy, and `n_failed` those that fail the rule. Without
    the rule, another `n_regained` documents with `words_regained` words would pass. `fails_with` is
    the bitmask of all other rules that fail together with this one on at least one document.
    """
    failure_counts = _aggregate_by_failure_bits(metrics)
    policy_rules = [
        {
            "version": policy.version,
            "mask": policy.mask,
            "rule": rule,
            "bit": RULE_BITS[rule],
        }
        for policy in policies
        for rule in policy.rules
    ]
    policy_rules = nested_literal(
        policy_rules, "array<struct<version string, mask long, rule string, bit long>>"
    )
    exploded = failure_counts.select("*", F.inline(policy_rules))
    return exploded.groupBy("version", "rule").agg(
        F.expr("sum(if(failure_bits & mask = 0, n_docs, 0)) AS n_kept"),
        F.expr("sum(if(failure_bits & bit != 0, n_docs, 0)) AS n_failed"),
        F.expr("sum(if(failure_bits & mask = bit, n_docs, 0)) AS n_regained"),
        F.expr("sum(if(failure_bits & mask = bit, n_words, 0)) AS words_regained"),
        F.expr(
            "bit_or(if(failure_bits & bit != 0, failure_bits ^ bit, 0)) AS fails_with"
        ),
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by outcome under `old` (`kept_before`) and `new` (`kept_after`)."""
    pass_flags = [old.keeps().alias("kept_before"), new.keeps().alias("kept_after")]
    totals = [F.sum(name).alias(name) for name in ("n_docs", "n_words")]
    return _aggregate_by_failure_bits(metrics).groupBy(*pass_flags).agg(*totals)


def _aggregate_by_failure_bits(metrics: DataFrame) -> DataFrame:
    totals = [F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")]
    return metrics.groupBy("failure_bits").agg(*totals)


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    @F.arrow_udf(f"struct<{', '.join(f'{name} long' for name in METRICS)}>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics_type = pa.struct([(name, pa.int64()) for name in METRICS])
        return pa.array(
            [_compute_text_metrics(text.as_py()) for text in texts], metrics_type
        )

    metrics = docs.select(
        passthrough_col, compute_metrics(utf8_bytes("text")).alias("measures")
    )
    failures = [
        F.expr(f"if({RULES[rule]}, {bit}L, 0L)") for rule, bit in RULE_BITS.items()
    ]
    metrics = metrics.select(metrics.columns[0], "measures.*")
    return metrics.withColumn("failure_bits", reduce(Column.bitwiseOR, failures))


def _compute_text_metrics(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    trimmed = [line.strip() for line in lines]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": len(lines),
        "n_letter_words": len(text.translate(None, _NON_LETTERS).split()),
        "n_capitals": len(text) - len(text.translate(None, _UPPERCASE_BYTES)),
        "n_bullet_lines": sum(line.startswith(_BULLETS) for line in trimmed),
        "n_cut_off_lines": sum(line.endswith(_ELLIPSES) for line in trimmed),
        "n_ended_lines": sum(line.endswith(_SENTENCE_ENDS) for line in trimmed),
    }


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    """Count the words covered by repeated trigrams, using collision-free integer n-gram ids."""
    if len(words) < 3:
        return 0
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int64, len(words)
    )
    bigram_ids = np.unique_inverse(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    ).inverse_indices
    trigram_ids = np.unique_inverse(
        bigram_ids * len(word_ids) + word_ids[2:]
    ).inverse_indices
    return np.count_nonzero(
        np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1, 1, 1])
    )
