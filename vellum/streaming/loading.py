"""Draining the row message queue into Employees and PayChecks tables.

Redeliveries are removed inside the stream: ``dropDuplicates`` on (job_id,
SHA-256 of the body) keeps the keys seen so far in the state store, which is
checkpointed with the stream and spread over the shuffle partitions, so a
restart neither forgets nor repeats a key and no micro-batch rereads the
tables already loaded. Each micro-batch then parses its messages,
quarantines bad ones and writes its rows to ``batch_id=<id>`` folders with
overwrite; a commit log records finished batches, so a re-run batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.collections import (EMPLOYEE_FIELDS, EMPLOYEE_TYPES, PAYCHECK_FIELDS,
                                      PAYCHECK_TYPES, checked_messages)
from vellum.streaming.batches import VersionedTables

TARGETS = {"Employees": ("employees", EMPLOYEE_FIELDS, EMPLOYEE_TYPES),
           "PayChecks": ("paychecks", PAYCHECK_FIELDS, PAYCHECK_TYPES)}


class QueueLoader:
    """foreachBatch handler writing each micro-batch's parsed messages exactly once."""

    def __init__(self, spark: SparkSession, target_dir: str, jobs: DataFrame):
        self.spark = spark
        self.tables = VersionedTables(spark, target_dir)
        self.root = target_dir.rstrip("/")
        self.jobs = jobs.select("job_id", "collection", "source_type")

    def _loaded(self, name: str) -> DataFrame | None:
        done = self.tables.committed()
        if not done:
            return None
        paths = [f"{self.root}/{name}/batch_id={b}" for b in done]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.tables.committed():
            return
        # Both targets read the batch; keep it instead of replaying the source.
        batch = batch.persist()
        try:
            for collection, (name, fields, types) in TARGETS.items():
                jobs = self.jobs.where((F.col("collection") == collection)
                                       & (F.col("source_type") == "relational")).select("job_id")
                # Parsed once; the loaded rows and the quarantine are both read from it.
                checked = checked_messages(batch.join(jobs, "job_id", "left_semi"), fields,
                                           types).persist()
                try:
                    good = F.col("reason").isNull()
                    checked.where(good).select("job_id", *fields).write.mode("overwrite").parquet(
                        f"{self.root}/{name}/batch_id={batch_id}")
                    bad = checked.where(~good).select("delivery_id", "job_id", "body", "reason")
                    bad.write.mode("overwrite").parquet(
                        f"{self.root}/{name}_quarantine/batch_id={batch_id}")
                finally:
                    checked.unpersist()
            self.tables.commit(batch_id)
        finally:
            batch.unpersist()

    def table(self, collection: str) -> DataFrame:
        name, fields, _ = TARGETS[collection]
        loaded = self._loaded(name)
        if loaded is None:
            raise ValueError(f"nothing has been loaded into {collection} yet")
        return loaded.select("job_id", *fields)

    def quarantine(self, collection: str) -> DataFrame | None:
        name, _, _ = TARGETS[collection]
        done = self.tables.committed()
        if not done:
            return None
        return self.spark.read.parquet(
            *[f"{self.root}/{name}_quarantine/batch_id={b}" for b in done])


def distinct_deliveries(stream: DataFrame) -> DataFrame:
    """The first delivery of every (job_id, body); later redeliveries are dropped.

    The key holds a fixed-size digest of the body, so the state store stays
    small however large the messages are.
    """
    return (stream.withColumn("_body_key", F.sha2(F.col("body"), 256))
            .dropDuplicates(["job_id", "_body_key"]).drop("_body_key"))


def load_queue(messages: DataFrame, jobs: DataFrame, target_dir: str) -> QueueLoader:
    """Drain a stream of queued messages into the target tables; resumes from its checkpoint.

    ``messages`` is any streaming DataFrame with the columns of queued messages.
    """
    loader = QueueLoader(messages.sparkSession, target_dir, jobs)
    query = (distinct_deliveries(messages).writeStream.foreachBatch(loader)
             .option("checkpointLocation", f"{target_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader
