"""Run small checks concurrently, since queries on small inputs spend most of their time waiting on their own stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit `check` for each selected test using the calling module fixture; yield futures keyed by (`name`, `folder`)."""
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): executor.submit(
            check, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)
