"""Running independent Spark actions as concurrent jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions as concurrent jobs and return their
    results in order. Small outputs each leave most of the cluster idle;
    submitted together they share it. The first failure is re-raised after
    every action has finished."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]
