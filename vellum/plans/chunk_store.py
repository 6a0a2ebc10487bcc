"""Stored document chunks that follow their file listing.

Each refresh extracts the text of new and changed files only. It writes their
chunks to a table of its own, and an index that says for every listed file
which refresh holds its chunks. Chunks of removed files and of older versions
are in no index and are no longer read. A refresh counts once it is in the
commit log, so one that fails leaves the store as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.documents import DEFAULT_CHUNK_BYTES, chunk_text
from vellum.streaming.batches import VersionedTables

INDEX_SCHEMA = "fileId string, modified_at timestamp, run int"
CHUNK_SCHEMA = "fileId string, chunkNumber int, fileContent string, run int"
FAILURE_SCHEMA = "fileId string, reason string, run int"


class ChunkStore:
    """Chunks of the files of a listing, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = VersionedTables(spark, root)

    def files(self) -> DataFrame:
        """(fileId, modified_at, run): the listed files, and the refresh that read each."""
        run = self.tables.latest_version()
        if run is None:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.tables.path("files", run))

    def _current(self, name: str, schema: str) -> DataFrame:
        """Rows of a table that all refreshes write, for the listed version of each file."""
        paths = [self.tables.path(name, run) for run in self.tables.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).join(self.files(), ["fileId", "run"], "left_semi")

    def chunks(self) -> DataFrame:
        """(fileId, chunkNumber, fileContent, run) of every listed file with text."""
        return self._current("chunks", CHUNK_SCHEMA).select("fileId", "chunkNumber", "fileContent", "run")

    def failures(self) -> DataFrame:
        """(fileId, reason, run) of every listed file that could not be fetched or parsed."""
        return self._current("failures", FAILURE_SCHEMA).select("fileId", "reason", "run")

    def refresh(self, listing: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                limit: int = DEFAULT_CHUNK_BYTES) -> bool:
        """Bring the store up to date with ``listing``; returns whether anything had changed.

        The listing has one row per ``fileId`` with its ``modified_at``. ``fetch``
        gets the rows of new and changed files and returns their ``fileId``,
        ``text`` and ``error``. A file counts as changed if its time differs
        from the stored one, whichever is later.
        """
        stored = self.files().select("fileId", F.col("modified_at").alias("_read_at"), F.col("run").alias("_run"))
        run = (self.tables.latest_version() or 0) + 1
        same = F.col("_run").isNotNull() & F.col("modified_at").eqNullSafe(F.col("_read_at"))
        (listing.select("fileId", "modified_at").join(stored, "fileId", "left")
         .select("fileId", "modified_at", F.when(same, F.col("_run")).otherwise(run).cast("int").alias("run"))
         .write.mode("overwrite").parquet(self.tables.path("files", run)))
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self.tables.path("files", run))
        changed = index.where(F.col("run") == run)
        if changed.isEmpty() and index.count() == stored.count():
            return False
        texts = fetch(listing.join(changed.select("fileId"), "fileId", "left_semi"))
        texts.select("fileId", "text", "error").write.mode("overwrite").parquet(self.tables.path("texts", run))
        texts = self.spark.read.schema("fileId string, text string, error string").parquet(
            self.tables.path("texts", run))
        (chunk_text(texts.where("error is null"), "text", limit, keep=["fileId"])
         .select("fileId", F.col("chunk_number").alias("chunkNumber"), F.col("chunk").alias("fileContent"),
                 F.lit(run).alias("run"))
         .write.mode("overwrite").parquet(self.tables.path("chunks", run)))
        (texts.where("error is not null").select("fileId", F.col("error").alias("reason"), F.lit(run).alias("run"))
         .write.mode("overwrite").parquet(self.tables.path("failures", run)))
        self.tables.commit(run)
        return True
