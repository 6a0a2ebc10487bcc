"""Message queues as streams.

A :class:`Queue` tells how many messages each of its channels holds and hands
out any range of them. :func:`read_queue` turns it into a stream whose
checkpoint records each micro-batch's ranges before they are read. A consumer
that stops in the middle reads the same messages again under the same batch
number, and the queue hears of messages only once their batch is finished.
"""

from __future__ import annotations

import gzip
import io
import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from vellum.sources.files import filesystem_for

# Sources run in Python processes of their own, to which this module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Queue(ABC):
    """A queue of messages whose positions in each channel never change.

    Positions are whole numbers that rise along a channel, such as message
    numbers or places in a log.
    """

    #: Columns of a message.
    schema: str

    #: Positions that one task reads at most.
    slice_length = 100_000

    @abstractmethod
    def ends(self) -> dict[str, int]:
        """The position after the last message of every channel."""

    @abstractmethod
    def messages(self, channel: str, start: int, end: int) -> Iterator[tuple]:
        """The messages at the positions from ``start`` up to, but not including, ``end``."""

    def finished(self, ends: dict[str, int]) -> None:
        """Hears that all messages before ``ends`` are processed and will not be asked for again."""


class _Reader(DataSourceStreamReader):
    def __init__(self, queue: Queue):
        self.queue = queue

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.queue.ends()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        step = self.queue.slice_length
        return [InputPartition((channel, at, min(at + step, last))) for channel, last in end.items()
                for at in range(start.get(channel, 0), last, step)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.queue.messages(*partition.value)

    def commit(self, end: dict) -> None:
        self.queue.finished(end)


def read_queue(spark: SparkSession, queue: Queue) -> DataFrame:
    """The queue's messages as a stream, from the first one that is still there."""
    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return label

        def schema(self) -> str:
            return queue.schema

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _Reader(queue)

    label = f"queue_{uuid.uuid4().hex}"
    spark.dataSource.register(Source)
    return spark.readStream.format(label).load()


class PublishedMessages(Queue):
    """The messages that extraction jobs published below a folder, as (job_id, message).

    Every file is a channel, and positions are bytes. A message belongs to the
    range in which it begins, so that tasks can share a large file; those of a
    compressed file, which can't be entered midway, belong to its first range.
    A file must be complete when it gets its name, as those of Spark's writers
    are.
    """

    schema = "job_id string, message string"
    slice_length = 32 << 20

    def __init__(self, root: str):
        self.root = root

    def ends(self) -> dict[str, int]:
        filesystem, base = filesystem_for(self.root)
        found = filesystem.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        return {info.path[len(base):]: info.size for info in found
                if info.type == fs.FileType.File and info.size and info.base_name.startswith("part-")
                and "/_temporary/" not in info.path}

    def messages(self, channel: str, start: int, end: int) -> Iterator[tuple]:
        filesystem, base = filesystem_for(self.root)
        job = channel.rsplit("/", 2)[-2].removeprefix("job_id=")
        if channel.endswith(".gz"):
            if start == 0:
                with filesystem.open_input_file(base + channel) as packed, gzip.open(packed) as file:
                    for line in file:
                        yield job, line.decode().rstrip("\n")
            return
        with io.BufferedReader(filesystem.open_input_file(base + channel)) as file:
            # The line that runs into this range belongs to the range before.
            file.seek(max(0, start - 1))
            at = file.tell() + (len(file.readline()) if start else 0)
            while at < end and (line := file.readline()):
                at += len(line)
                yield job, line.decode().rstrip("\n")
