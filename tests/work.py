"""Helpers for collecting input and shuffle row counts from Spark task metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and sum the input and shuffle write row counts across the stages it triggers."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return StageMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )
