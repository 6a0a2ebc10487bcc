"""Reading published messages as a queue, with consumers that stop halfway."""

from __future__ import annotations

import json

import pytest
from vellum.sources.queues import PublishedMessages


def test_ranges_of_a_file_share_its_messages(tmp_path):
    folder = tmp_path / "job_id=a"
    folder.mkdir()
    lines = ["x" * (i % 9) for i in range(50)]
    (folder / "part-0.txt").write_text("\n".join(lines) + "\n")
    queue = PublishedMessages(str(tmp_path))
    (channel, size), = queue.ends().items()
    for step in (1, 2, 7, size):
        got = [m for at in range(0, size, step) for m in queue.messages(channel, at, min(size, at + step))]
        assert got == [("a", line) for line in lines]
