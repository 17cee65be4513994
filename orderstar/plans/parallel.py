"""Running independent Spark jobs side by side.

Writing the tables of a snapshot or a star set are independent jobs. Small
tables leave most executor cores idle while one job runs, so they are
submitted from a few driver threads at once; Spark's scheduler shares the
cluster between them. Order between groups of writes (facts emptied before
dimensions change) is kept by running the groups one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_WORKERS = 4


def run_all(tasks: Iterable[Callable[[], object]], workers: int = DEFAULT_WORKERS) -> list:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
