"""Helpers for reading runtime metrics from Spark physical plans and stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _walk_plan(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _walk_plan(node.children().apply(index))


def collect_plan_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` and return the value of ``metric_name`` for every plan node that reports it."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.metrics().contains(metric_name)
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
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
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, skipped stages may already have been evicted from the status store.
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
