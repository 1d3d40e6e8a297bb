"""Helpers for reading stage metrics from Spark's status store."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the aggregated metrics of each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = []
    # In long sessions the status store evicts skipped stages first. They did no work, but every executed stage must be present.
    for stage_id in stage_ids:
        with suppress(Py4JJavaError):
            attempts.append(store.lastStageAttempt(stage_id))
    executed_stages = [
        stage for stage in attempts if stage.status().name() != "SKIPPED"
    ]
    assert len(executed_stages) + sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    ) >= len(stage_ids)
    return executed_stages


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def measure_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )
