"""Tests that job results are unchanged by simulated executor loss (repeatedly dropped shuffle output and cache)."""

import threading
from contextlib import contextmanager

import pytest

from tests.compare import assert_matches_sql
from tests.test_plans import REFERENCE_SQL_BY_PLAN
from tickloom.plans import feed, live, serving, upkeep


@contextmanager
def losing_intermediate_data(spark):
    """Drop each shuffle's map output once, as soon as any is available, and evict all cached blocks with it."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    dropped_shuffle_ids = []
    tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1

    def simulate_executor_loss():
        while not stop_event.wait(0.02):
            for shuffle_id in range(
                first_shuffle_id, max(dropped_shuffle_ids, default=first_shuffle_id) + 8
            ):
                if (
                    shuffle_id not in dropped_shuffle_ids
                    and tracker.getNumAvailableOutputs(shuffle_id)
                ):
                    dropped_shuffle_ids.append(shuffle_id)
                    tracker.removeOutputsOnExecutor(spark_env.executorId())
                    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
                        block_manager.removeRdd(rdd_id)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield dropped_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "plan",
    [
        feed.ingest_exchange_feed,
        feed.stream_metrics_append,
        live.stream_trades_vs_vwap,
        upkeep.merge_new_trades_into_bars,
        serving.alert_report,
    ],
)
def test_plan_recovers_from_shuffle_and_cache_loss(spark, awkward_capture, plan):
    with losing_intermediate_data(spark) as dropped_shuffle_ids:
        result_df = plan(spark, awkward_capture)
    assert dropped_shuffle_ids
    assert_matches_sql(result_df, REFERENCE_SQL_BY_PLAN[plan], awkward_capture)
