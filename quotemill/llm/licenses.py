"""License detection by exact set-similarity join of text blocks and templates (Xiao et al., 2008).

Words are ordered by block frequency, rarest first. A block and template with enough overlap must
share a word in their prefixes, so only prefix tokens are used as join keys. Length and positional
filters prune more pairs, and the remaining candidates are verified.

A single join covers all templates, using blocks sized for the longest. Each match is then narrowed
to windows sized for its own template, so templates don't affect each other's results.
"""

import math
import re
import string
import zlib
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import nested_literal, text_or_empty, steps
from quotemill.llm.frames import broadcast_if_small, stored
from quotemill.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return `doc_id`, `n_words` and license `findings`, sorted by `start` word, for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A notice is
    matched against windows twice its length with 50% overlap, so every occurrence fits in a window.
    A window matches if it has at least `threshold` of the notice's distinct words, and that fraction
    is reported as `containment`. A `phrase` is reported at each offset where it starts. Null and
    empty texts have no words or findings. Each row is scanned in full and independently of its id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    template_tokens = [
        re.findall(WORD_PATTERN, t.text.encode().lower().decode()) for t in templates
    ]
    if not template_tokens or not all(template_tokens):
        raise ValueError("There must be a template, and each needs a word.")
    vocabulary = sorted({word for words in template_tokens for word in words})
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary, start=1)}
    template_tokens = [
        [word_to_id[word] for word in words] for words in template_tokens
    ]

    row_id = F.monotonically_increasing_id().alias("row")
    encoded_docs = stored(
        docs.select(
            row_id,
            "doc_id",
            _encode_words(text_or_empty("text"), word_to_id).alias("codes"),
        )
    )
    stride = 2 * max(map(len, template_tokens))
    blocks = _blocks(encoded_docs, stride)
    ranks = _rank_by_frequency(blocks, len(vocabulary))
    patterns = _build_patterns(docs, templates, template_tokens, ranks, threshold)
    member_ranks = F.transform(
        "members", lambda word_id: nested_literal(ranks, "array<int>")[word_id]
    )
    matches = containment_join(
        blocks.withColumn("members", F.sort_array(member_ranks)), patterns
    )

    finding = F.struct("start", "label", "phrase", "containment")
    findings = _aggregate_findings(matches, stride).groupBy("row")
    findings = findings.agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    word_counts = encoded_docs.select(
        "row", "doc_id", F.size("codes").cast("long").alias("n_words")
    )
    scanned = word_counts.join(findings, "row", "left").drop("row")
    return scanned.withColumn("findings", F.coalesce("findings", F.array()))


def containment_join(sets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join sets to patterns where `members` contains at least `needed` of the pattern's `tokens`.

    Both arrays must be deduplicated and sorted ascending. Each matching pair is returned once, with
    its number of shared tokens as `overlap`.
    """
    min_overlap = patterns.agg(F.min("needed")).first()[0] or 1
    prefixes = patterns.select(
        "*", _prefix_filter_tokens("tokens", F.col("needed")).alias("token_at", "token")
    )
    probes = sets.filter(F.size("members") >= min_overlap)
    probes = probes.select(
        "*",
        _prefix_filter_tokens("members", F.lit(min_overlap)).alias(
            "member_at", "token"
        ),
    )
    candidates = (
        probes.join(broadcast_if_small(prefixes), "token")
        .filter("size(members) >= needed")
        .filter("least(size(members) - member_at, size(tokens) - token_at) >= needed")
        .withColumn("common", F.array_intersect("tokens", "members"))
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the first.
    verified = candidates.filter("common[0] = token AND size(common) >= needed")
    return verified.select(
        *sets.columns, *patterns.columns, F.size("common").alias("overlap")
    )


def _prefix_filter_tokens(col_name: str, min_overlap: Column) -> Column:
    """Explode prefix tokens with their positions. One must match to reach `min_overlap`."""
    return F.posexplode(F.slice(col_name, 1, F.size(col_name) - min_overlap + 1))


def _encode_words(text: Column, word_to_id: dict[str, int]) -> Column:
    """Encode each word as its vocabulary id, or 0 if it is out of vocabulary.

    Spark map lookups are linear scans, so the vocabulary is hashed into many small maps.
    """
    buckets = [{} for _ in range(2 * len(word_to_id))]
    for word, word_id in word_to_id.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = word_id
    lookup_table = nested_literal(buckets, "array<map<string, int>>")

    def encode_word(word: Column) -> Column:
        bucket = lookup_table[(F.crc32(word.cast("binary")) % len(buckets)).cast("int")]
        return F.coalesce(bucket[word], F.lit(0))

    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), encode_word
    )


def _blocks(encoded_docs: DataFrame, stride: int) -> DataFrame:
    """Return overlapping blocks with `row`, `start`, `codes` and distinct in-vocabulary `members`."""

    def build_block(start: Column) -> Column:
        word_ids = F.slice("codes", start + 1, 2 * stride)
        return F.struct(start.alias("start"), word_ids.alias("codes"))

    blocks = encoded_docs.select(
        "row", F.inline(F.transform(steps(F.size("codes"), stride), build_block))
    )
    return blocks.withColumn("members", F.array_distinct(F.array_remove("codes", 0)))


def _rank_by_frequency(blocks: DataFrame, vocab_size: int) -> list[int]:
    """Rank word ids by block frequency, rarest first. Collects only one count per template word."""
    word_ids = blocks.select(F.explode("members").alias("code"))
    counts = dict(word_ids.groupBy("code").count().collect())
    sorted_ids = sorted(
        range(vocab_size + 1), key=lambda word_id: counts.get(word_id, 0)
    )
    return sorted(range(vocab_size + 1), key=sorted_ids.__getitem__)


def _build_patterns(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_tokens: list[list[int]],
    ranks: list[int],
    threshold: float,
) -> DataFrame:
    rows = []
    for template, word_ids in zip(templates, template_tokens, strict=True):
        tokens = sorted({ranks[word_id] for word_id in word_ids})
        min_overlap = math.ceil(
            len(tokens) * (1 if template.phrase else Fraction(str(threshold)))
        )
        rows.append((template.label, template.phrase, word_ids, tokens, min_overlap))
    schema = "label string, phrase boolean, wording array<int>, tokens array<int>, needed int"
    return docs.sparkSession.createDataFrame(rows, schema)


def _aggregate_findings(matches: DataFrame, stride: int) -> DataFrame:
    """Return findings that start in the first half of a block, so overlaps aren't double-counted."""
    template_tokens = F.col("wording")
    length = F.size("wording")

    def is_window_start(offset: Column) -> Column:
        matches_phrase = F.slice("codes", offset + 1, length) == template_tokens
        return F.when(F.col("phrase"), matches_phrase).otherwise(
            (F.col("start") + offset) % length == 0
        )

    def score_window(offset: Column) -> Column:
        overlap = F.size(
            F.array_intersect(template_tokens, F.slice("codes", offset + 1, 2 * length))
        )
        return F.struct(
            (F.col("start") + offset).cast("long").alias("start"),
            overlap.alias("shared"),
        )

    windows = F.inline(
        F.transform(F.filter(steps(F.lit(stride)), is_window_start), score_window)
    )
    candidates = matches.select("row", "label", "phrase", "tokens", "needed", windows)
    return candidates.filter("shared >= needed").selectExpr(
        "row", "start", "label", "phrase", "shared / size(tokens) AS containment"
    )
