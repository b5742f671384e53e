"""Helpers for running small queries concurrently, since each alone underutilizes the machine."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 4


def precompute_test_results(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case` with the parameters of each selected test that uses the calling fixture.

    Yields a dict of futures keyed by tuples of parameter values, ordered by parameter name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [dict(sorted(test.callspec.params.items())) for test in tests]
    pool = ThreadPoolExecutor(THREADS)
    yield {tuple(case.values()): pool.submit(run_case, **case) for case in cases}
    pool.shutdown(cancel_futures=True)
