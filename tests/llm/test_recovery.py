"""Test that jobs return the same rows after losing shuffle output to a simulated worker failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from foldspar.llm import jobs
from tests.helpers import assert_same_rows


@contextmanager
def losing_shuffles(spark):
    """Simulate worker loss whenever a new shuffle has map output. Yield the affected shuffle IDs."""
    sc = spark._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    baseline_id = sc.newShuffleId()
    lost_ids = set()
    stop_event = Event()

    def inject_failures():
        while not stop_event.wait(0.01):
            shuffle_ids = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            if new_ids := {
                n
                for n in shuffle_ids - lost_ids
                if n > baseline_id and tracker.getNumAvailableOutputs(n)
            }:
                sc.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                lost_ids.update(new_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_file_contents,
        jobs.packed_sequences,
        jobs.repeated_passages,
        jobs.near_duplicates,
        jobs.quality_verdicts,
        jobs.personal_data_spans,
        jobs.toxicity_scores,
        jobs.contaminated_documents,
    ],
)
def test_output_is_unchanged_after_shuffle_loss(spark, small_dir, large_plans, job):
    expected = job(spark, small_dir).collect()
    with losing_shuffles(spark) as lost_shuffle_ids:
        result = job(spark, small_dir).collect()
    assert lost_shuffle_ids
    assert_same_rows(result, expected)
