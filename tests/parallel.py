"""Run a module's tests concurrently in the shared Spark session.

Small Spark jobs spend most of their time in single-threaded query planning, so several can run at
once. Tests marked ``side_by_side`` may take parametrized arguments, ``data``, ``output``, and
module- or session-scoped fixtures. They start early, and results are reported in normal test order.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.rows import DataFolder

side_by_side = pytest.mark.usefixtures("started_tests")

_THREADS = 8


def start_marked_tests(
    request: pytest.FixtureRequest,
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit the requesting module's selected ``side_by_side`` tests to a thread pool."""
    kwargs_by_test = {
        test: _resolve_test_arguments(test, request)
        for test in request.session.items
        if request.fixturename in test.fixturenames and test.module is request.module
    }
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {
            test: pool.submit(test.function, **kwargs)
            for test, kwargs in kwargs_by_test.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict[str, object]:
    param_names = inspect.signature(test.function).parameters
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("side-by-side")
    overrides = {"output": str(tmp_dir / "output")}
    if "data" in param_names:
        overrides["data"] = DataFolder(tmp_dir / "data")
    if hasattr(test, "callspec"):
        overrides.update(test.callspec.params)
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }
