"""Tests that query results are unaffected by repeated executor loss during execution."""

import threading
from contextlib import contextmanager

import pytest

from starloom.queries import factor_model, graph, model_inputs
from tests.support import assert_rows_equal

SECONDS_BETWEEN_LOSSES = 0.4
MAX_EXECUTOR_LOSSES = 16


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(MAX_EXECUTOR_LOSSES):
            if stop_event.wait(SECONDS_BETWEEN_LOSSES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        graph.k_core_trace,
        model_inputs.indexed_ratings,
        factor_model.als_test_predictions,
    ],
    ids=lambda query: query.__name__,
)
def test_executor_loss_does_not_change_results(spark, sample_shop, query):
    expected = query(spark, sample_shop).collect()
    with losing_executors(spark):
        actual = query(spark, sample_shop).collect()
    assert_rows_equal(actual, expected, tolerance=1e-6)
