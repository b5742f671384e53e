"""Helpers for creating Spark sessions with isolated configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Mimic plans for large datasets: disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session whose configuration and temporary views are isolated from other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
