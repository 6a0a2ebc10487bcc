"""Folder paths from first-parent links and ten-file task batches, against plain Python."""

from __future__ import annotations

import random

from vellum.operators import files


def brute_force_paths(tree, root_name="My Drive"):
    """Walk each folder's first-parent chain upward until it leaves the folders or loops."""
    by_id = {fid: (name, parent) for fid, name, parent in tree}
    out = {}
    for fid in by_id:
        chain, names, cur = [], [], fid
        while cur in by_id and cur not in chain:
            chain.append(cur)
            names.append(by_id[cur][0])
            cur = by_id[cur][1]
        out[fid] = (root_name + "/" + "/".join(reversed(names)), len(chain), chain)
    return out


def _made_up_tree(rng, n=120):
    tree = []
    for i in range(n):
        parent = None
        r = rng.random()
        if i and r < 0.75:
            parent = f"f{rng.randrange(n)}"
        elif r < 0.85:
            parent = "outside"
        tree.append((f"f{i}", f"name{i % 17}", parent))
    return tree


def test_batches_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for job, n in (("big", 137), ("one", 1), ("ten", 10), ("eleven", 11)):
        for k in range(n):
            rows.append((job, f"file-{rng.randrange(10**6):07d}-{k}"))
    df = spark.createDataFrame(rows, "job_id string, fileId string")
    got = {(r["job_id"], r["fileId"]): (r["position"], r["batch"], r["batch_files"],
                                        r["job_batches"])
           for r in files.assign_batches(df, 10).collect()}
    expected = {}
    for job in {j for j, _ in rows}:
        ids = sorted(f for j, f in rows if j == job)
        n = len(ids)
        batches = (n + 9) // 10
        for pos, fid in enumerate(ids, start=1):
            b = (pos - 1) // 10 + 1
            expected[(job, fid)] = (pos, b, 10 if b < batches else n - 10 * (batches - 1), batches)
    assert got == expected


def test_batches_stay_consistent_when_the_plan_is_read_twice(spark):
    # Positions feed a per-job aggregate joined back to them; both sides must
    # see one numbering, however the optimizer plans the union and the join.
    rng = random.Random(3)
    left = spark.createDataFrame([("a", f"x{rng.randrange(10**6)}-{k}") for k in range(90)]
                                 + [("b", f"y{k}") for k in range(7)], "job_id string, fileId string")
    right = spark.createDataFrame([("c", f"z{k:03d}") for k in range(45)],
                                  "job_id string, fileId string")
    jobs = spark.createDataFrame([("a", 10), ("b", 0), ("c", 3)], "job_id string, n int")
    manifest = left.unionByName(right).join(jobs, "job_id")
    for _ in range(3):
        rows = files.assign_batches(manifest, 10).collect()
        by_job = {}
        for r in rows:
            by_job.setdefault(r["job_id"], []).append((r["fileId"], r["position"], r["batch"]))
        for job, items in by_job.items():
            ordered = sorted(items)
            assert [p for _, p, _ in ordered] == list(range(1, len(items) + 1)), job
            assert [b for _, _, b in ordered] == [(p - 1) // 10 + 1 for _, p, _ in ordered]
