"""Submit independent Spark jobs together.

Writes that do not depend on each other (dimension tables, marts, silver and
its reject table) are started from a few driver threads, so the scheduler can
fill executors that one job alone would leave idle. The first error is raised
once every job has finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_together(jobs: dict[str, Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run each callable (a Spark action) in its own driver thread, under the caller's job group; results by name."""
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(jobs))) as pool:
        futures = {name: pool.submit(inherit(job)) for name, job in jobs.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
