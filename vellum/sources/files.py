"""Listing and fetching files of a folder tree as distributed jobs.

Listing goes down the tree in rounds: tasks list folders with Arrow's file
system API, which sees hidden files too (Spark's file sources skip names
starting with a dot or an underscore), and hand on subfolders that would keep
them busy for long, so that the next round deals those out again. Fetching
reads only the files a manifest names, in shares of equal size.
"""

from __future__ import annotations

import sys
from collections import deque
from typing import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.ranges import with_running_totals
from vellum.session import run_dir, shared_dir

# The task functions travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, size long, pending boolean"
FETCH_SCHEMA = "fileId string, content binary, fileSize long"

# Subfolders that a listing task goes into by itself before it hands on the rest.
FOLDERS_AT_ONCE = 200

# Bytes that a fetching task reads, at least; larger files are read in parts of this size.
SHARE_BYTES = 64 << 20

# What opening a file costs, in bytes read meanwhile.
OPEN_COST = 64 << 10

# Bytes of files per output batch; keeps Arrow batches of whole files small.
FETCH_BATCH_BYTES = 16 << 20


def filesystem_for(root: str) -> tuple[pafs.FileSystem, str]:
    """Arrow file system and path for a URI, a ``file:`` URI or a local path."""
    if root.startswith("file:") and not root.startswith("file://"):
        root = "/" + root[len("file:"):].lstrip("/")
    filesystem, path = pafs.FileSystem.from_uri(root) if "://" in root else (
        pafs.LocalFileSystem(), root)
    return filesystem, path.rstrip("/")


def _list(root: str, folders_at_once: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            dealt, more = deque(batch["path"]), deque()
            extra = folders_at_once
            while dealt or more and extra > 0:
                extra -= not dealt
                folder = (dealt or more).popleft()
                infos = filesystem.get_file_info(pafs.FileSelector(base + folder, allow_not_found=True))
                files = [i for i in infos if i.type == pafs.FileType.File]
                more.extend(i.path[len(base):] for i in infos if i.type == pafs.FileType.Directory)
                if files:
                    yield pd.DataFrame({"path": [i.path[len(base):] for i in files], "size": [i.size for i in files],
                                        "pending": False})
            if more:
                yield pd.DataFrame({"path": list(more), "size": 0, "pending": True})
    return run


def list_files(spark: SparkSession, root: str, folders_at_once: int = FOLDERS_AT_ONCE) -> DataFrame:
    """(fileId, fileName, filePath, fileExtension, fileSize) of every file below ``root``.

    Directories are excluded, empty and hidden files included; contents are
    never read. ``filePath`` is the path below the root with a leading ``/``
    and doubles as ``fileId``.

    A task lists the folders dealt to it and up to ``folders_at_once`` below
    them. What is left is dealt out evenly in the next round, wherever in the
    tree it lies.
    """
    out, rounds = run_dir(spark, "listing"), 0
    folders, pending = spark.createDataFrame([("",)], "path string"), 1
    while pending:
        tasks = min(pending, spark.sparkContext.defaultParallelism * 4)
        path = f"{out}/round={rounds}"
        folders.repartition(tasks).mapInPandas(_list(root, folders_at_once), LISTING_SCHEMA).write.parquet(path)
        folders = spark.read.schema(LISTING_SCHEMA).parquet(path).where("pending").select("path")
        pending, rounds = folders.count(), rounds + 1
    listed = spark.read.schema(LISTING_SCHEMA).parquet(*[f"{out}/round={r}" for r in range(rounds)]).where("not pending")
    name = F.substring_index("path", "/", -1)
    return listed.select(F.col("path").alias("fileId"), name.alias("fileName"), F.col("path").alias("filePath"),
                         F.substring_index(name, ".", -1).alias("fileExtension"), F.col("size").alias("fileSize"))


def _measure(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            found = filesystem.get_file_info([base + file_id for file_id in batch["fileId"]])
            yield pd.DataFrame({"fileId": batch["fileId"], "size": [
                info.size if info.type == pafs.FileType.File else 0 for info in found]})
    return run


def _fetch(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_for(root)
        rows, held = [], 0
        for batch in batches:
            for file_id, start, length in zip(batch["fileId"], batch["start"], batch["length"]):
                try:
                    with filesystem.open_input_file(base + file_id) as file:
                        data = file.read_at(length, start)
                except FileNotFoundError:
                    continue
                rows.append((file_id, start, data))
                held += len(data)
                if held >= FETCH_BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["fileId", "start", "content"])
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["fileId", "start", "content"])
    return run


def equal_shares(parts: DataFrame, share_bytes: int, tasks: int) -> DataFrame:
    """``parts`` (fileId, start, length) in partitions of about equal cost, whatever the sizes.

    The running total of the costs, cut into equal shares, names each part's
    partition. A share is ``share_bytes`` or, with fewer than ``tasks`` of
    them, less; no part is longer, so no partition holds more than two shares.
    """
    shared_dir(parts.sparkSession)
    order = ["fileId", "start"]
    # The totals read the partitions several times, and each evaluation may split them elsewhere.
    ranged = parts.withColumn("cost", F.col("length") + OPEN_COST).repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    total = ranged.agg(F.sum("cost")).first()[0] or 0
    n = max(tasks, -(-total // share_bytes))
    share = F.expr(f"cast((until - cost) div {max(1, -(-total // n))} as int)")
    return with_running_totals(ranged, order, {"cost": "until"}).withColumn("share", share).repartitionById(
        n, "share").select("fileId", "start", "length")


def read_files(spark: SparkSession, root: str, manifest: DataFrame, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """(fileId, content, fileSize) of the manifest's files that exist and are not empty.

    ``fileId`` is the path below ``root``. Files present but not listed are
    never opened; listed files that are gone give no row. Files longer than
    ``share_bytes`` are read in parts by several tasks and then joined; one
    row holds 2 GB at most.
    """
    sizes = manifest.select("fileId").where("fileId is not null").distinct().mapInPandas(
        _measure(root), "fileId string, size long").where("size > 0")
    path = run_dir(spark, "file_sizes")
    sizes.write.parquet(path)
    sizes = spark.read.schema("fileId string, size long").parquet(path)
    tasks = spark.sparkContext.defaultParallelism
    schema = "fileId string, start long, content binary"

    whole = sizes.where(F.col("size") <= share_bytes).select("fileId", F.lit(0).cast("long").alias("start"),
                                                             F.col("size").alias("length"))
    read = equal_shares(whole, share_bytes, tasks).mapInPandas(_fetch(root), schema).select("fileId", "content")
    large = sizes.where(F.col("size") > share_bytes)
    if not large.isEmpty():
        starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(share_bytes).cast("long")))
        parts = large.withColumn("start", starts).withColumn(
            "length", F.least(F.lit(share_bytes), F.col("size") - F.col("start"))).select("fileId", "start", "length")
        parts = equal_shares(parts, share_bytes, tasks).mapInPandas(_fetch(root), schema)
        joined = F.aggregate(F.array_sort("parts"), F.lit(b""), lambda data, part: F.concat(data, part["content"]))
        read = read.unionByName(parts.groupBy("fileId").agg(F.collect_list(F.struct("start", "content")).alias(
            "parts")).select("fileId", joined.alias("content")))
    return read.where(F.length("content") > 0).select("fileId", "content", F.length("content").cast("long").alias("fileSize"))
