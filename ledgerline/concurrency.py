"""Submitting independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


#: Jobs that run at the same time at most.
MOST_THREADS = 16


def run_concurrently(tasks: list[Callable[[], object]]) -> list:
    """Run independent Spark jobs from a small thread pool; results in order, first failure raised.

    However many tasks there are, the pool stays small.
    Spark schedules jobs submitted from several threads side by side, so
    one job's stragglers do not leave the cluster idle.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(len(tasks), MOST_THREADS)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
