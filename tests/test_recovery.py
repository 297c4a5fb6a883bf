"""Test that jobs that sample, slice or iterate are deterministic under stage recomputation."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from duebook.jobs import JOBS
from tests.support import assert_results_equal


@contextmanager
def losing_shuffle_output(spark):
    """Simulate repeated worker loss by invalidating Spark's shuffle output.

    Yields the IDs of the affected Spark jobs. Each is disrupted only once so that it can finish.
    """
    context = spark._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_worker_loss():
        while not stop_event.wait(0.05):
            if (
                new_jobs := {job for job in tracker.getActiveJobsIds() if job % 3 == 0}
                - affected_jobs
            ):
                affected_jobs.update(new_jobs)
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize("job", ["ledger_sequence", "clearing_groups"])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd, as_if_large, job):
    expected = JOBS[job](spark, odd).toArrow()
    with losing_shuffle_output(spark) as affected_jobs:
        recovered = JOBS[job](spark, odd).toArrow()
    assert affected_jobs
    assert_results_equal(recovered, expected)
