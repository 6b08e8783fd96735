"""Measure shuffle writes for a block of Spark code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def shuffled(spark):
    """Yield shuffle write metrics, set on exit: total `bytes` and the largest per-stage row count, `most_rows`."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.most_rows = max(stage.shuffleWriteRecords() for stage in stages)
