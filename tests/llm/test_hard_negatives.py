"""Hard negatives against scoring every row for every anchor. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import hard_negatives as mined

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, score string, block long"


def plain(rows, positives=5, negatives=5, least_percent=80):
    """All results by sorting every row for every anchor; anchors have ids divisible by 10."""
    whole = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = min(whole.get(i, (label, vector)), (label, vector))
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in whole.items()}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        order = sorted((-sum(x * y for x, y in zip(vectors[a], v)), i) for i, v in vectors.items() if i != a)
        for p, i in [(-s, i) for s, i in order if whole[i][0] == whole[a][0]][:positives]:
            fits = [(-s, j) for s, j in order if whole[j][0] != whole[a][0]
                    and least_percent * p <= -100 * s <= 100 * p]
            out += [(a, i, rank, j, p, s) for rank, (s, j) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def odd_rows():
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), [round(x, 2) for x in rng.normal(size=6).tolist()]) for i in range(300)]
    rows += [(i, i % 3, [0.5, -0.25, 0.0, 1.0, 0.0, 0.0]) for i in range(300, 420)]
    rows += [(420, 1, [0.0] * 6), (421, 1, []), (430, 2, [1.0, 2.0]), (440, None, [1.0] * 6), (441, 1, None),
             (442, 1, [1.0, None]), (443, 1, [math.nan] * 6), (444, 1, [math.inf] * 6), (None, 1, [1.0] * 6),
             (450, 1, [1.0] * 6), (450, 1, [1.0] * 6), (460, 0, [1.0] * 6), (460, 2, [0.5] * 6)]
    return [(*row, 3, "own", 9) for row in rows]


@pytest.mark.parametrize("block, group", [(1 << 16, 1 << 13), (50, 7)])
def test_equal_to_sorting_all_rows(spark, monkeypatch, block, group):
    monkeypatch.setattr(mined, "BLOCK_ROWS", block)
    monkeypatch.setattr(mined, "GROUP_SEARCHES", group)
    rows = odd_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mined.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_scores_beyond_float64_and_empty_tables(spark):
    rows = [(i, i % 2, [float(2 ** 20 + i), 1.0 + i / 64], 0, "", 0) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mined.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 2, 50).collect()
    assert got and sorted(map(tuple, got)) == plain(rows, 3, 2, 50)
    assert mined.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_search_stops_before_the_end_of_the_lists():
    vectors = np.zeros((4000, 2))
    vectors[:, 0] = np.arange(4000)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple) and isinstance(key[1], slice):
                read.append(key[1].stop - key[1].start)
            return super().__getitem__(key)

    lists = mined.sorted_lists(vectors).view(Watched)
    best, = mined.first_in_windows(vectors, lists, np.arange(4000), np.array([1.0, 0.0]), [(-math.inf, math.inf)], 5)
    assert [i for i, _ in best] == [3999, 3998, 3997, 3996, 3995]
    assert max(read) < 400
