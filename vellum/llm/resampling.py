"""Quality selection by importance resampling toward labelled good documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.tables import stored, table
from vellum.llm.text import (ALPHANUMERIC, WORD, lowered, mixed, raw_bytes, runs, slices,
                             span_hashes)
from vellum.operators.ranks import nth_smallest

# Hashed n-grams fall into this many buckets, which travel in this many pieces.
BUCKET_BITS, PIECES = 18, 64
# At most this many labelled documents teach the target model.
MAX_LABELLED = 500_000
# Letters and digits form words, other visible characters form runs of their own.
_KIND = np.where(ALPHANUMERIC, 1, np.where(WORD, 2, 0)).astype(np.uint8)


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each distinct hashed word and word pair of each text.

    All threefold words share one bucket, so that stuttering text looks alike
    whatever it repeats.
    """
    data, offsets = raw_bytes(text)
    data = lowered(data)
    starts, ends, first = runs(_KIND[data], offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = span_hashes(data, starts, ends)
    rows = np.repeat(np.arange(len(text), dtype=np.int64), np.diff(first))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    pairs[:-1][(words[2:] == words[1:-1]) & (words[1:-1] == words[:-2])] = 1
    inside = rows[:-1] == rows[1:]
    buckets = np.concatenate((words, pairs[inside])) >> np.uint64(64 - BUCKET_BITS)
    found = np.unique(np.concatenate((rows, rows[:-1][inside])) << BUCKET_BITS | buckets.astype(np.int64))
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


def _labelled(labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids of up to ``limit`` labelled documents, and whether each is a target."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    rows = (labels.where("doc_id is not null and quality is not null")
            .groupBy("doc_id").agg(F.min(good).alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).toPandas().sort_values("doc_id"))
    return rows["doc_id"].to_numpy(np.int64), rows["good"].to_numpy(bool)


def _ids(piece: pa.RecordBatch) -> np.ndarray:
    return piece.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()


def _lookup(ids: np.ndarray, known: np.ndarray, good: np.ndarray) -> np.ndarray:
    """1 for labelled targets, 0 for other labelled documents, -1 for the rest."""
    if not len(known):
        return np.full(len(ids), -1)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[at] == ids, good[at].astype(int), -1)


def log_ratios(docs: DataFrame, known: np.ndarray, good: np.ndarray, doubt: float = 1000.0) -> np.ndarray:
    """Log ratio of each bucket's share among target documents to its share among all.

    Counts are of documents, summed within each task before they are
    shuffled. Each ratio is multiplied by the probability that the shares
    differ at all, given the counts and odds of ``doubt`` to 1 against it, so
    it shrinks smoothly toward 0 the less the labelled documents tell.

    The first row is for documents that are no targets, the second for targets.
    Each leaves out the one document that is weighed, so that targets do not
    look better than others only because the model has seen them.
    """
    width = (1 << BUCKET_BITS) // PIECES

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, targets = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for piece in slices(batches):
            target = _lookup(_ids(piece), known, good) == 1
            rows, buckets = features(piece.column("text"))
            counts[0] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            counts[1] += np.bincount(buckets[target[rows]], minlength=1 << BUCKET_BITS)
            targets += len(target), target.sum()
        cells = [counts[:, i * width:(i + 1) * width].tobytes() for i in range(PIECES)]
        yield pa.record_batch([pa.array([*range(PIECES), -1], pa.int32()),
                               pa.array([*cells, targets.tobytes()], pa.binary())], names=["piece", "counts"])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                total[piece] = total[piece] + counts if piece in total else counts.copy()
        yield pa.record_batch([pa.array(list(total), pa.int32()),
                               pa.array([c.tobytes() for c in total.values()], pa.binary())],
                              names=["piece", "counts"])

    kind = "piece int, counts binary"
    sums = (docs.select("doc_id", "text").mapInArrow(counted, kind).repartition("piece")
            .mapInArrow(summed, kind).collect())
    ratios = np.zeros((2, 1 << BUCKET_BITS))
    by_piece = {piece: np.frombuffer(counts, dtype=np.int64).astype(float) for piece, counts in sums}
    rows, targets = by_piece.pop(-1, np.zeros(2))
    for piece, counts in by_piece.items() if targets else ():
        raw, target = counts.reshape(2, width)
        for own in (0, 1):
            good_count = np.maximum(target - own, 0)
            expected = np.maximum(raw - 1, 0) * (targets - own) / max(rows - 1, 1)
            # How much likelier the count is under its own share than under the raw one (Poisson, logarithmic).
            # One document more on both sides keeps n-grams of a single document from telling anything.
            evidence = (good_count + 1) * np.log((good_count + 1) / (expected + 1)) - (good_count - expected)
            ratios[own, piece * width:(piece + 1) * width] = (
                np.log((good_count + 0.5) / (expected + 0.5)) / (1 + doubt * np.exp(-evidence)))
    return ratios


def _weigher(ratios: np.ndarray, known: np.ndarray, good: np.ndarray, seed: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """A function giving a batch's log weights, and its draw keys: lower keys are drawn first."""
    def weighed(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        target = (_lookup(_ids(piece), known, good) == 1).astype(int)
        rows, buckets = features(piece.column("text"))
        weight = np.bincount(rows, weights=ratios[target[rows], buckets], minlength=piece.num_rows)
        draw = mixed(mixed(_ids(piece).view(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))
        uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        gumbel = -np.log(-np.log(uniform))
        return weight, np.round(-(weight + gumbel) * (1 << 32)).astype(np.int64)
    return weighed


def _selection(docs: DataFrame, labels: DataFrame, keep_targets: float, seed: int,
               max_labelled: int) -> tuple[DataFrame, Callable, int | None]:
    """Every row's weight and key, the function that gives them, and the last key drawn."""
    known, good = _labelled(labels, max_labelled)
    weigher = _weigher(log_ratios(docs, known, good), known, good, seed)

    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            weight, key = weigher(piece)
            yield pa.record_batch([piece.column("doc_id"), pa.array(weight), pa.array(key),
                                   pa.array(_lookup(_ids(piece), known, good) == 1)],
                                  names=["doc_id", "log_weight", "key", "target"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weights = stored(docs.select("doc_id", "text").mapInArrow(
        weighed, f"doc_id {kind}, log_weight double, key long, target boolean"), "weights")
    least = weights.where("target").agg(
        F.percentile_approx("log_weight", 1 - keep_targets, 100_000)).first()[0]
    size = weights.where(F.col("log_weight") >= (-math.inf if least is None else least)).count()
    return weights, weigher, nth_smallest(weights, "key", size)


def sample_weights(docs: DataFrame, labels: DataFrame, keep_targets: float = 0.995, seed: int = 1,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, log_weight) of the documents that importance resampling draws.

    Two models of hashed words and word pairs are fitted: one on labelled good
    documents (quality 1, not toxic), one on all of ``docs``. The log ratio of
    their likelihoods is a document's weight, and Gumbel noise added to it
    makes the k largest sums a sample without replacement. k is the number of
    documents that weigh at least as much as the share ``keep_targets`` of the
    good ones. At most ``max_labelled`` labelled documents are used; the raw
    model counts every document.

    Null and blank texts have weight 0, like a text that tells nothing. Without
    labels every document is drawn. Rows that share a doc_id share the noise;
    each row is judged by its own text.
    """
    weights, _, last = _selection(docs, labels, keep_targets, seed, max_labelled)
    return weights.where(F.col("key") <= F.lit(last)).select("doc_id", "log_weight")


def resampled(docs: DataFrame, labels: DataFrame, keep_targets: float = 0.995, seed: int = 1,
              max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` that :func:`sample_weights` draws, with all their columns."""
    _, weigher, last = _selection(docs, labels, keep_targets, seed, max_labelled)

    def drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield piece.filter(pa.array(weigher(piece)[1] <= last))
    return docs.mapInArrow(drawn, docs.schema) if last is not None else docs


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents drawn toward the labelled good ones, with their log weights."""
    return sample_weights(table(spark, base, "documents"), table(spark, base, "labels"))
