"""Helpers for capturing the physical plans executed by a job."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Yield a list that is filled on exit with the node names of each plan run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_id = get_latest_execution_id() + 1
    yield plans
    for execution_id in range(first_id, get_latest_execution_id() + 1):
        description = store.execution(execution_id).get().physicalPlanDescription()
        tree = description.partition("\n\n")[0].partition("== Initial Plan ==")[0]
        plans.append(re.findall(r"(\w+) +\(\d+\)", tree))
