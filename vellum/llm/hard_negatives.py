"""Hard negatives for contrastive training, mined by the threshold algorithm.

The vectors lie in blocks with a sorted list of rows for every dimension. A
search for an anchor's best rows reads all lists from the end that the sign of
the anchor's component favours, scores the rows it meets, and stops once no
unread row can reach the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.tables import ship_package, stored

# Rows of a block at most; smaller tables are cut into blocks for all cores.
BLOCK_ROWS, SMALL_BLOCK = 1 << 16, 1 << 11
# Searches that meet a block together at most.
GROUP_SEARCHES = 1 << 13
# Float64 holds all integers up to here.
EXACT = 1 << 53
BLOCK_SCHEMA = "ids binary, labels binary, kind string, vectors binary"
FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x); short ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(
        column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _blocks(rows: DataFrame, n: int, scale: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding) dealt evenly into ``n`` blocks of one row each, numbered from 0."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        whole = pa.Table.from_batches(batches).combine_chunks()
        vectors = _matrix(whole["embedding"].combine_chunks(), scale)
        kind = "<i2" if np.abs(vectors).max() < 1 << 15 else "<f8"
        yield pa.record_batch([
            pa.array([whole[c].to_numpy().astype("<i8").tobytes()], pa.binary()) for c in ("vec_id", "label")
        ] + [pa.array([kind]), pa.array([vectors.astype(kind).tobytes()], pa.binary())],
            names=["ids", "labels", "kind", "vectors"])

    return rows.repartition(n).mapInArrow(packed, BLOCK_SCHEMA).withColumn("block", F.spark_partition_id())


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """For every dimension, the rows in order of their component."""
    return np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)


def first_in_windows(vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, anchor: np.ndarray,
                     windows: Sequence[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
    """For each window (lowest, highest score), its first ``k`` rows as (id, inner product with ``anchor``).

    Higher scores come first, then smaller ids. ``lists`` holds the rows that
    take part, as :func:`sorted_lists` gives them. Rows are read from the lists
    in growing steps. The sum of the anchor's components times those at the
    ends read so far bounds the score of every unread row, so a window is
    complete once that bound is strictly below its ``k``-th score, or below its
    lowest score; at equality an unread row with a smaller id could still win.
    """
    size = lists.shape[1]
    down, up = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    seen, depth = np.zeros(len(vectors), dtype=bool), 0
    rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=vectors.dtype)
    while depth < size:
        until = min(size, max(8, size >> 6, 2 * depth))
        fresh = np.zeros(len(vectors), dtype=bool)
        fresh[lists[:, size - until:size - depth][down]] = True
        fresh[lists[:, depth:until][up]] = True
        if not len(down) and not len(up):
            fresh[lists[0]], until = True, size
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        rows = np.concatenate([rows, fresh])
        scores = np.concatenate([scores, vectors[fresh] @ anchor])
        bound = (anchor[down] @ vectors[lists[down, size - until], down]
                 + anchor[up] @ vectors[lists[up, until - 1], up])
        depth = until
        for low, high in windows:
            inside = scores[(scores >= low) & (scores <= high)]
            if bound >= low and (len(inside) < k or bound >= np.partition(inside, len(inside) - k)[-k]):
                break
        else:
            break
    found = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[-k]]
        best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))][:k]
        found.append([(int(ids[rows[i]]), int(scores[i])) for i in best])
    return found


class _Block:
    """Ids, labels and vectors of a block's rows."""

    def __init__(self, ids: bytes, labels: bytes, kind: str, vectors: bytes):
        self.ids, self.labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
        self.vectors = np.frombuffer(vectors, kind).reshape(len(self.ids), -1).astype(np.float64)

    def widen(self, width: int, exact: bool) -> None:
        """Append zeros up to ``width``; ``exact`` turns to Python integers, for scores that float64 cannot hold."""
        self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
        if exact:
            self.vectors = np.frompyfunc(int, 1, 1)(self.vectors)


def _search(row: dict, same_label: bool, k: int, least_percent: int) -> pa.Table:
    """The first ``k`` rows of a block for each search of a group that meets it."""
    block = _Block(row["ids"], row["labels"], row["kind"], row["vectors"])
    asked = _Block(row["anchor_ids"], row["anchor_labels"], row["anchor_kind"], row["anchor_vectors"])
    positives = np.frombuffer(row["positives"], "<i8").reshape(len(asked.ids), -1, 2)
    width = max(block.vectors.shape[1], asked.vectors.shape[1])
    most = np.abs(block.vectors).max() * np.abs(asked.vectors).max() * width
    for part in (block, asked):
        part.widen(width, exact=most >= EXACT)
    lists = sorted_lists(block.vectors)
    out = []
    for label in np.unique(asked.labels):
        fits = (block.labels == label) == same_label
        own = lists[fits[lists]].reshape(width, -1)
        for at in np.flatnonzero(asked.labels == label):
            anchor = int(asked.ids[at])
            if same_label:
                # One more than asked for, as the anchor itself may be among them.
                pairs, windows, wanted = [(None, None)], [(-math.inf, math.inf)], k + 1
            else:
                pairs = [(int(i), int(score)) for i, score in positives[at] if i != anchor]
                windows, wanted = [(-(-least_percent * score // 100), score) for _, score in pairs], k
            found = first_in_windows(block.vectors, own, block.ids, asked.vectors[at], windows, wanted)
            out += [(anchor, *pair, *best) for pair, of_pair in zip(pairs, found) for best in of_pair
                    if best[0] != anchor]
    columns = zip(*out) if out else [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns],
                    names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _best(blocks: DataFrame, n: int, anchors: DataFrame, scale: int, same_label: bool, k: int,
          least_percent: int) -> DataFrame:
    """The first ``k`` rows of every search, over all ``blocks``.

    ``anchors`` has vec_id, label, embedding and positives, an array of
    (vec_id, score). Every group of anchors meets every block once.
    """
    groups = math.ceil(anchors.count() / GROUP_SEARCHES) or 1

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        whole = pa.Table.from_batches(batches).combine_chunks()
        vectors = _matrix(whole["embedding"].combine_chunks(), scale)
        ids = whole["vec_id"].to_numpy().astype("<i8")
        found = whole["positives"].to_pylist()
        most = max(map(len, found))
        # An anchor with fewer positives fills up with itself, which is never one.
        positives = np.array([[(p["vec_id"], p["score"]) for p in ps] + [(i, 0)] * (most - len(ps))
                              for i, ps in zip(ids.tolist(), found)], "<i8")
        yield pa.record_batch([
            pa.array([ids.tobytes()], pa.binary()),
            pa.array([whole["label"].to_numpy().astype("<i8").tobytes()], pa.binary()), pa.array(["<f8"]),
            pa.array([vectors.astype("<f8").tobytes()], pa.binary()), pa.array([positives.tobytes()], pa.binary())],
            names=["anchor_ids", "anchor_labels", "anchor_kind", "anchor_vectors", "positives"])

    asked = anchors.repartition(groups).mapInArrow(
        packed, "anchor_ids binary, anchor_labels binary, anchor_kind string, anchor_vectors binary, positives binary"
    ).withColumn("group", F.spark_partition_id())
    tasks = min(n * groups, 20_000)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    met = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = met.repartition(tasks, "block", "group").join(asked.repartition(tasks, "block", "group"),
                                                          ["block", "group"])
    found = pairs.groupBy("block", "group").applyInArrow(
        lambda pair: _search(pair.to_pylist()[0], same_label, k, least_percent), FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the different-label rows that score almost as high.

    ``rows`` has vec_id and label (integers) and embedding; ``is_anchor`` picks
    the anchors by these columns. Components count as floor(scale * x), and the
    score of two rows is their inner product. An anchor's positives are its
    first ``positives`` other rows of the same label. The negatives of a pair
    are the first ``negatives`` rows of other labels that score at most as high
    as the positive and at least ``least_percent`` % of it. Higher scores come
    first, then smaller ids.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. A pair without negatives has no row.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part. Of rows that share an id, the one with the smallest
    label and then vector counts. Of vectors of different lengths, the shorter
    ends in zeros. Scores beyond 64 bits raise an error.
    """
    ship_package(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    valid = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    valid = valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    total, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    n = max(1, math.ceil(total / BLOCK_ROWS), min(4 * cores, math.ceil(total / SMALL_BLOCK)))
    blocks = stored(_blocks(valid, n, scale), "vector_blocks")
    anchors = valid.where(is_anchor)

    none = F.array().cast("array<struct<vec_id:long,score:long>>")
    near = _best(blocks, n, anchors.withColumn("positives", none), scale, True, positives, least_percent)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    pairs = stored(anchors.join(near, "vec_id"), "positive_pairs")
    hard = _best(blocks, n, pairs, scale, False, negatives, least_percent)
    return hard.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
