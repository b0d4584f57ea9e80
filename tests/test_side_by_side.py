"""Independent steps of a job run at the same time."""

from __future__ import annotations

import threading

import pytest

from wattflow.session import side_by_side


def test_steps_run_at_the_same_time_and_return_in_order(spark):
    met = threading.Barrier(2, timeout=60)

    def step(n):
        met.wait()                           # passes only once both steps have begun
        return spark.range(n).count()

    assert side_by_side(spark, lambda: step(3), lambda: step(5)) == [3, 5]


def test_an_error_is_raised_after_all_steps_ended(spark):
    ended = []

    def fail():
        raise OSError("failed for the test")

    with pytest.raises(OSError):
        side_by_side(spark, fail, lambda: ended.append(spark.range(4).count()))
    assert ended == [4]
