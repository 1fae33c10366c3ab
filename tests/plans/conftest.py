"""Shared fixtures for plan tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Map each ``plan`` used by the module's selected tests to a future for its result.

    Plans run concurrently because a single plan leaves most cores idle on small tables.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            plan: pool.submit(lambda plan_fn: plan_fn(spark, data_dir).toArrow(), plan)
            for plan in plans
        }
        pool.shutdown(cancel_futures=True)
