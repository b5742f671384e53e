"""Pipeline that turns raw documents into a sharded training dataset.

Each stage consumes the full output of the previous one. All stages except the last only filter rows
and preserve the input schema, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.frames import stored
from quotemill.llm.quality import STANDARD_POLICY, filter_by_policy
from quotemill.llm.queries import SHARD_TREE, fit_language_mixture, read_table
from quotemill.llm.sharding import assign_shards
from quotemill.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard row-level quality policy, including null and empty texts."""
    return filter_by_policy(docs, STANDARD_POLICY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target share.

    Texts with no words are dropped, and duplicate rows are kept or dropped together. A null `lang`
    only excludes a document from the training examples. If there are no training examples, all rows
    that contain words are kept.
    """
    return fit_language_mixture(docs, read_table(spark, sf_dir, "labels")).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot` columns, overwriting any that already exist."""
    return assign_shards(docs, SHARD_TREE)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
