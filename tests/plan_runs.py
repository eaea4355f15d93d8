"""Run plans concurrently, since a single plan leaves most cores idle on small tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def running(request, plans, spark, data_dir):
    """Submit the plans needed by the selected tests that use the requesting fixture, and yield futures by plan name."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if test.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(lambda plan=plans[name]: plan(spark, data_dir).collect())
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)
