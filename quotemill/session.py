"""Spark session setup, and helpers for checkpointing, serialization and concurrent jobs."""

import sys
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, so time filters can't skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One symbol can be a third of a feed, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint DataFrames in every micro-batch. Clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache of 100 classes is too small for reuse across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the warehouse. Results don't depend on this tuning."""
    config = {"spark.app.name": "quotemill", **SETTINGS, **(overrides or {})}
    return SparkSession.builder.config(map=config).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if unset.

    Uses `spark.checkpoint.dir`, then the context's own directory. If neither is set, only a local
    session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and compute a small aggregate in the same pass."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, aggregate.alias("value")))
    return checkpointed, observation.get["value"]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that a small one doesn't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
