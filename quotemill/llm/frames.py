"""DataFrame helpers for document keys, materialization and row numbering without a global sort."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.storage.location import create_scratch_folder

BROADCAST_ROWS = 500_000
STRIPE_BITS = 14
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a document's join `key`: a struct of its id and text hash.

    Nulls inside a struct compare equal in joins, so results join back to the correct rows even when
    ids are null or duplicated. Rows share a key only if both id and text match.
    """
    # Match the nullability of a key read from Parquet, or joins would cast it and lose partitioning.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    return F.struct(F.col("doc_id"), text_hash).alias("key")


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same outside Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in a new shared scratch directory that is removed on application exit."""
    return qualify_path(spark, (create_scratch_folder(spark, "corpus") / "data").path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory, which survives executor loss.

    Unlike a checkpoint, it is compressed, supports column pruning and gives the planner a known size.
    """
    spark = rows.sparkSession
    path = create_scratch_path(spark)
    with releasing_shuffles(spark):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count `rows` and add a broadcast hint if within `BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the corpus.

    The planner would estimate their sizes from the compressed table they are read or exploded from.
    """
    return rows.hint("merge")


def hash_stripe(order: Column, n_groups: int = 1) -> Column:
    """Bucket a 64-bit hash into equal-width ranges, with about 16,384 stripes across all groups."""
    bits = max(1, STRIPE_BITS + 1 - n_groups.bit_length())
    return F.shiftright(order, 64 - bits).cast("int").alias("stripe")


def compute_stripe_offsets(
    rows: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Return the cumulative weight of preceding stripes as `base`, per group and `stripe`.

    Adding a running total within each stripe numbers a group's rows without a single-task sort. The
    result is broadcast, so the caller must bound the number of groups.
    """
    totals = rows.groupBy(*group_cols, "stripe").agg(F.sum(weight).alias("weight"))
    window = Window.partitionBy(*group_cols).orderBy("stripe")
    offset = F.sum("weight").over(window) - F.col("weight")
    return F.broadcast(totals.select(*group_cols, "stripe", offset.alias("base")))
