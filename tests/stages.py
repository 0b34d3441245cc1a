"""Collect the per-stage metrics recorded by Spark's status listener."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """Record counts for one stage: total shuffle write, maximum input per task and maximum shuffle read per task."""

    shuffled: int
    most_scanned: int
    most_received: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage that ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        if task_metrics := [
            option.get() for option in optional_metrics if option.isDefined()
        ]:
            shuffle_write_records = sum(
                metrics.shuffleWriteMetrics().recordsWritten()
                for metrics in task_metrics
            )
            max_input_records = max(
                metrics.inputMetrics().recordsRead() for metrics in task_metrics
            )
            stages.append(
                StageMetrics(
                    shuffle_write_records,
                    max_input_records,
                    max(
                        metrics.shuffleReadMetrics().recordsRead()
                        for metrics in task_metrics
                    ),
                )
            )
