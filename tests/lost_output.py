"""Simulate executor loss by removing completed shuffle output from running jobs."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import SHUFFLE_PARTITIONS
from tests.support import session_settings


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Remove all shuffle output once per job run in this context, while one of its stages is partially complete.

    Stages have more tasks than there are cores, so early tasks read the original output and later tasks read the
    recomputed output.
    """
    sc, stop_event = spark.sparkContext, Event()
    status_tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def has_partially_completed_stage(job_id: int) -> bool:
        stages = map(
            status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
        )
        return any(
            stage and 0 < stage.numCompletedTasks < stage.numTasks for stage in stages
        )

    def inject_shuffle_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.005):
            if job_ids := set(
                filter(
                    has_partially_completed_stage,
                    set(status_tracker.getActiveJobsIds()) - affected_job_ids,
                )
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids |= job_ids
        return affected_job_ids

    n_partitions = str(3 * sc.defaultParallelism)
    conf_overrides = {
        SHUFFLE_PARTITIONS: n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf_overrides), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    if not injection_future.result():
        pytest.skip("No job ran long enough to lose anything")
