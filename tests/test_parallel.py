"""Concurrent submission of independent steps."""

import threading
import time

import pytest

from bourse.plans.parallel import run_together


def test_results_come_back_in_step_order():
    assert run_together(lambda: 1, lambda: "two", lambda: [3]) == [1, "two", [3]]
    assert run_together(lambda: 5) == [5]


def test_steps_run_at_the_same_time():
    barrier = threading.Barrier(3, timeout=10)

    def step(i):
        return lambda: (barrier.wait(), i)[1]

    # Each step waits for the other two, so this only finishes when all three run together.
    assert run_together(step(0), step(1), step(2)) == [0, 1, 2]


def test_a_failure_is_raised_after_every_step_finished():
    finished = []

    def slow():
        time.sleep(0.3)
        finished.append("slow")
        return "ok"

    def failing():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        run_together(failing, slow)
    assert finished == ["slow"]
