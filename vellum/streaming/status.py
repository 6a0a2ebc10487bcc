"""Task status tracking as a Structured Streaming job.

Status messages are aggregated by task: the latest one in order of arrival, and
their number. The aggregation's state, which the stream checkpoints anyway, is
the task table; readers query it through Spark's state data source. A restart
goes on from the last checkpointed state, so no message counts twice, and a
micro-batch costs what its own messages cost, however many tasks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.status import TASK_COLUMNS, arrival_order, job_rollup, job_status


class TaskStatus:
    """The task and job tables as of the stream's last finished micro-batch."""

    def __init__(self, spark: SparkSession, checkpoint: str, jobs: DataFrame):
        self.spark = spark
        self.checkpoint = checkpoint
        self.jobs = jobs

    def task_table(self) -> DataFrame:
        """The latest message of every task, with the number of its deliveries."""
        state = self.spark.read.format("statestore").load(self.checkpoint)
        # The state holds what the aggregates need: the message that leads so far, its order, and the count.
        latest, _, messages = (F.col("value")[name] for name in state.schema["value"].dataType.names)
        return state.select(F.col("key.task_id").alias("task_id"), latest.alias("latest"), messages.alias("messages")
                            ).select(*[F.col("task_id") if c == "task_id" else F.col(f"latest.{c}")
                                       for c in TASK_COLUMNS], "messages")

    def job_table(self) -> DataFrame:
        """One state for each job, from the latest message of each of its tasks."""
        return job_status(self.jobs, job_rollup(self.task_table()))


def track_task_status(updates: DataFrame, jobs: DataFrame, state_dir: str) -> TaskStatus:
    """Drain a stream of status messages into the task table; resumes from its checkpoint.

    ``updates`` is any streaming DataFrame with the columns of status messages.
    """
    fields = [c for c in TASK_COLUMNS if c != "task_id"]
    latest = updates.groupBy("task_id").agg(
        F.max_by(F.struct(*fields), arrival_order(updates)).alias("latest"), F.count(F.lit(1)).alias("messages"))
    checkpoint = f"{state_dir.rstrip('/')}/_checkpoint"
    query = (latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return TaskStatus(updates.sparkSession, checkpoint, jobs)
