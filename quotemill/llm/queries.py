"""Queries that run each operator with its production parameters, given `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `pages`, `benchmark` and `labels`. Queries that
produce files write them to a scratch directory and read them back to build the result.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import quality, token_shards
from quotemill.llm.columns import utf8_bytes
from quotemill.llm.decontamination import flag_contaminated
from quotemill.llm.domains import train_classifier
from quotemill.llm.frames import create_scratch_path
from quotemill.llm.licenses import scan_licenses
from quotemill.llm.line_dedup import drop_template_lines
from quotemill.llm.mixing import Mixture, MixtureConfig, fit_mixture
from quotemill.llm.sharding import ShardTree, assign_shards
from quotemill.llm.simhash import cluster_near_duplicates
from quotemill.llm.substring_dedup import remove_duplicate_spans
from quotemill.llm.tokenizer import Tokenizer
from quotemill.llm.warc_reader import header_field, read_archives, resolve_revisits
from quotemill.llm.warc_writer import PAGE_ID_FIELD, write_archives

# Language weights for the training mixture. The rate is capped at 1, so nothing is upsampled.
MIXTURE_CONFIG = MixtureConfig({"en": 8, "de": 3, "fr": 3, "es": 2}, max_rate=1.0)
# 2 regions x 3 racks x 4 shards. Both regions are full, so the next shard goes in a third region.
SHARD_TREE = ShardTree.even(24)
EXPANDED_SHARD_TREE = SHARD_TREE.with_shard(region=2, rack=6)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit `MIXTURE_CONFIG` with a language classifier trained on documents labeled high quality."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    examples = docs.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return fit_mixture(docs, train_classifier(docs, examples), MIXTURE_CONFIG)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 200+ bytes; return per-document counts and the output's SHA-256."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, sampling rate and number of sampled copies."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    top_prediction = (
        "array_max(transform(map_entries(posteriors), e -> struct(e.value, e.key)))"
    )
    return (
        fit_language_mixture(docs, labels)
        .rates()
        .selectExpr(
            "doc_id",
            "n_tokens",
            f"{top_prediction}.key AS domain",
            f"{top_prediction}.value AS posterior",
            "rate",
            "copies",
        )
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose template appears in at least five documents."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC, returning a response record or, for duplicates, a revisit."""
    path = create_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).select(
        header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_id", "record_type", "refers_to"),
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license matches per document: exact-phrase baseline, all `labels`, best `score`."""

    def concat_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    findings = F.col("findings")
    phrase_matches = F.filter(findings, lambda finding: finding["phrase"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        concat_labels(phrase_matches).alias("base_labels"),
        concat_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["containment"]), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its results under the base and standard policies."""
    return quality.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.STANDARD_POLICY.keeps().alias("kept"),
        "failure_bits",
        F.array_join(quality.broken_rules(quality.STANDARD_POLICY), ",").alias(
            "broken_rules"
        ),
        F.lit(quality.STANDARD_POLICY.version).alias("policy"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding a 25th."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 8).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(digests, SHARD_TREE, ties=["text_crc32"]).select(
        *digests.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        EXPANDED_SHARD_TREE.place(F.col("doc_id"))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the slot, file location, documents and checksum of each 2,048-token sequence.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    tokenizer = Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    path = create_scratch_path(spark)
    token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"), path, tokenizer
    )
    sequences = token_shards.read_token_shards(spark, path)
    sequences = sequences.withColumn("tokens_crc32", F.crc32("tokens")).drop("tokens")
    # Force a sort-merge join: the planner estimates the size of `sequences` from its shard list and
    # would broadcast it regardless of its actual size.
    return token_shards.read_index(spark, path).join(sequences.hint("merge"), "slot")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's smallest id (Hamming threshold of 2)."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(docs, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark, shingle_words=5, threshold=0.8)


QUERIES = (
    quality_verdicts,
    repeated_substrings,
    boilerplate_lines,
    simhash_classes,
    benchmark_leaks,
    license_mentions,
    mixture_rates,
    shard_assignments,
    training_sequences,
    archived_pages,
)
