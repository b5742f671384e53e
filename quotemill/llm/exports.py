"""Export jobs for downstream consumers: archives, shards, token ids and quality metrics.

Each job reads the tables in `data_dir` and writes to a new directory, `output`.
"""

from pyspark.sql import SparkSession

from quotemill.llm.frames import qualify_path
from quotemill.llm.quality import compute_rule_ablations, compute_quality_metrics
from quotemill.llm.queries import read_table
from quotemill.llm.sharding import ShardTree, write_shards
from quotemill.llm.token_shards import write_token_shards
from quotemill.llm.tokenizer import Tokenizer
from quotemill.llm.warc_writer import write_archives


def export_ledger(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write quality metrics to `ledger` and each policy's rule ablations to `ablations`."""
    metrics = compute_quality_metrics(read_table(spark, data_dir, "documents"))
    metrics.write.parquet(f"{output}/ledger")
    compute_rule_ablations(spark.read.parquet(f"{output}/ledger")).write.parquet(
        f"{output}/ablations"
    )


def export_archives(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the pages as gzipped WARC files."""
    write_archives(read_table(spark, data_dir, "pages"), output)


def export_shards(
    spark: SparkSession, data_dir: str, output: str, n_shards: int
) -> None:
    """Write the documents as equally weighted shards, partitioned by region, rack and shard."""
    write_shards(
        read_table(spark, data_dir, "documents"), ShardTree.even(n_shards), output
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str,
    vocabulary: str,
    key: str,
    sequence_length: int,
) -> None:
    """Write the documents' token ids in training order, as binary shards with a manifest."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file(vocabulary)
    write_token_shards(
        docs, qualify_path(spark, output), tokenizer, key, sequence_length
    )
