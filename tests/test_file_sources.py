"""Listing a folder tree and fetching the files a manifest names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vellum.sources import files


def _tree(root):
    layout = {"top.txt": b"top", "a/one.pdf": b"%PDF", "a/b/two.docx": b"PK",
              "a/b/.hidden": b"h", "c/empty.txt": b"", "_under/x.rtf": b"{\\rtf"}
    for rel, data in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "d/e"), exist_ok=True)
    return layout


def test_list_files_walks_every_level(spark, tmp_path):
    layout = _tree(str(tmp_path))
    rows = {r["fileId"]: r for r in files.list_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {"/" + k for k in layout}
    assert rows["/a/b/two.docx"]["fileName"] == "two.docx"
    assert rows["/a/b/two.docx"]["fileExtension"] == "docx"
    assert rows["/c/empty.txt"]["fileSize"] == 0


def test_read_files_skips_missing_and_empty(spark, tmp_path):
    _tree(str(tmp_path))
    manifest = spark.createDataFrame([("/top.txt",), ("/a/one.pdf",), ("/c/empty.txt",),
                                      ("/gone.txt",), ("/top.txt",)], "fileId string")
    got = {r["fileId"]: bytes(r["content"]) for r in
           files.read_files(spark, str(tmp_path), manifest).collect()}
    assert got == {"/top.txt": b"top", "/a/one.pdf": b"%PDF"}


def test_a_wide_folder_is_dealt_out_again(spark, tmp_path):
    expected = set()
    for i in range(300):
        folder = tmp_path / "only" / f"f{i}" / "deep" / "deeper"
        folder.mkdir(parents=True)
        (folder / "x.txt").write_bytes(b"x")
        expected.add(f"/only/f{i}/deep/deeper/x.txt")
    found = files.list_files(spark, str(tmp_path), folders_at_once=5)
    assert {r.fileId for r in found.collect()} == expected
    # Every task writes its own file, so files tell how many tasks found something.
    assert len(found.inputFiles()) > 20
    assert files.list_files(spark, str(tmp_path / "gone")).collect() == []


def test_shares_are_even_and_large_files_whole(spark, tmp_path):
    contents = {"/large.bin": bytes(range(256)) * 3000} | {f"/small{i}.txt": b"ab" * i * 50 for i in range(1, 60)}
    for name, data in contents.items():
        (tmp_path / name[1:]).write_bytes(data)
    manifest = spark.createDataFrame([(name,) for name in [*contents, "/gone", None]], "fileId string")
    got = files.read_files(spark, str(tmp_path), manifest, share_bytes=100_000)
    assert {r.fileId: bytes(r.content) for r in got.collect()} == contents

    parts = spark.createDataFrame([(f"f{i}", 0, 1 << (i % 20)) for i in range(400)], "fileId string, start long, length long")
    dealt = files.equal_shares(parts, 1 << 20, 8).groupBy(F.spark_partition_id()).agg(
        F.sum(F.col("length") + files.OPEN_COST).alias("cost")).collect()
    costs = [r.cost for r in dealt]
    assert sum(costs) == sum((1 << (i % 20)) + files.OPEN_COST for i in range(400))
    assert max(costs) <= 2 * sum(costs) / len(costs)
