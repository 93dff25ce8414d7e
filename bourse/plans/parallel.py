"""Submit independent Spark jobs together.

A layer build writes several tables that do not depend on each other.  Spark
schedules jobs submitted from different threads side by side, so a small
dimension write fills cores that a large table's last tasks leave idle,
instead of waiting for it.  Each step is a function without arguments.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_together(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    The first failure is raised once every step has finished, so no step is
    left running behind the caller.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        done = [f.exception() for f in futures]
    for error in done:
        if error is not None:
            raise error
    return [f.result() for f in futures]
