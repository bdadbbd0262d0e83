"""Helpers for collecting Spark stage metrics from the jobs an action triggers."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Completed task count and shuffle write metrics for one stage."""

    tasks: int
    shuffled_bytes: int
    shuffled_rows: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run the action and return metrics for each executed stage."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleWriteBytes(),
            stage.shuffleWriteRecords(),
        )
        for stage in map(scala_sc.statusStore().lastStageAttempt, sorted(stage_ids))
        if stage.numCompleteTasks()
    ]
