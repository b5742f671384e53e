"""Fault injection helpers for testing recovery from interrupted jobs."""

from collections.abc import Callable
from pathlib import PurePath
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.storage.location import Location

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(job: Callable[[], object]) -> set[str]:
    """Retry a job until it succeeds, injecting a failure before the first publish to each directory.

    Returns the directories where a failure was injected, such as "fact_price/versions".
    """
    failed_dirs = set()
    lock = Lock()
    original_publish = Location.publish

    def publish_or_fail(target: Location, staging: Location) -> None:
        target_dir = "/".join(PurePath(target.path).parts[-3:-1])
        with lock:
            if target_dir not in failed_dirs:
                failed_dirs.add(target_dir)
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        original_publish(target, staging)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish", publish_or_fail)
        while True:
            try:
                job()
            except (InterruptedError, StreamingQueryException) as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                return failed_dirs
