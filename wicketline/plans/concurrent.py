"""Running independent Spark jobs of one step at the same time.

The seven tables of a batch are written to seven different places; each write is its
own job and none reads another's output. Submitting them from driver threads lets the
scheduler run their tasks side by side instead of one job after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def run_all(jobs: Iterable[Callable[[], object]], max_workers: int = 7) -> list:
    """Runs the jobs concurrently and returns their results in order.

    Every job is waited for; if any failed, the first failure is raised afterwards.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
