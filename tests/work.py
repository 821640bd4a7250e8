"""Helpers for measuring rows read and written, based on Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_written: int = 0
    stages: list[int] = field(default_factory=list)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[JobMetrics]:
    """Count rows read from tables or caches and written to tables by the block's jobs. Metrics are set on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = JobMetrics()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    # Spark evicts skipped stages from its status store early, so keep only the stages it still tracks.
    metrics.stages += filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(jvm_context.statusStore().lastStageAttempt, metrics.stages):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()


def count_rows_read(df: DataFrame) -> int:
    with work_done(df.sparkSession) as metrics:
        df.collect()
    return metrics.rows_read


def max_shuffle_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of shuffle records read by any task, including rows it later filters out."""
    with work_done(df.sparkSession) as metrics:
        df.collect()
    status_store = df.sparkSession.sparkContext._jsc.sc().statusStore()
    task_lists = [
        status_store.taskList(stage_id, 0, 2**31 - 1) for stage_id in metrics.stages
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return max(
        metrics_opt.get().shuffleReadMetrics().recordsRead()
        for metrics_opt in task_metrics
        if metrics_opt.isDefined()
    )


def output_rows_per_task(df: DataFrame) -> list[int]:
    """Return the output row count of each final-stage task that produces rows."""
    partition_ids = [
        row["task"]
        for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    return [partition_ids.count(partition_id) for partition_id in set(partition_ids)]
