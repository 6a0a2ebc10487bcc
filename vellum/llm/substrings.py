"""Long passages that repeat within and across documents, removed byte by byte.

Every window of ``length`` bytes is represented by the smallest hash among the
short grams inside it, its anchor. Equal windows have equal anchors, so
windows only need comparing where an anchor occurs more than once. There,
the neighbouring windows of one anchor form a fragment of text; fragments of
one anchor are compared through their Burrows-Wheeler transform. Anchors with
more fragments than one such comparison holds are dealt out window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.tables import stored, table
from vellum.llm.text import raw_bytes, slices, span_hashes, window_hashes

GRAM = 32
PLACE = (1 << 24) - 1
SEPARATOR = b"\xff"
# Fragments whose transform is built together, in bytes; one anchor's are never parted.
BLOCK_BYTES = 1 << 20
# Other values for all bytes, for a second hash that is independent of the first.
OTHER_BYTES = np.random.default_rng(1).permutation(256).astype(np.uint8)


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first window, end of windows, anchor) of each run of windows with one anchor place."""
    lengths = np.diff(offsets)
    n = len(data) - length + 1
    if n <= 0 or not (lengths >= length).any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    gram = min(GRAM, length)
    hashes = window_hashes(data, gram)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    least = hashes & ~np.uint64(PLACE) | np.arange(len(hashes), dtype=np.uint64) & np.uint64(PLACE)
    span, width = 1, length - gram + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    start = np.arange(n)
    anchor = start + ((least.astype(np.int64) - start) & PLACE)
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    long = lengths >= length
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - length + 1, -1)
    valid = np.cumsum(edge[:n]) > 0
    change = np.ones(n, dtype=bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    row_start = offsets[:-1][long]
    change[row_start] = True
    first = np.flatnonzero(change & valid)
    last = np.ones(n, dtype=bool)
    last[:-1] = change[1:] | ~valid[1:]
    end = np.flatnonzero(last & valid) + 1
    return np.searchsorted(offsets, first, side="right") - 1, first, end, hashes[anchor[first]]


def _key() -> Column:
    """Names a row; rows equal in id and text are one document."""
    return F.xxhash64("doc_id", "text")


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(key, anchor): each row's anchors, those that it holds at several places twice."""
    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            row, _, _, anchor = fragments(*raw_bytes(piece.column("text")), length)
            order = np.lexsort((anchor, row))
            row, anchor = row[order], anchor[order]
            same = np.zeros(len(row), dtype=bool)
            same[1:] = (row[1:] == row[:-1]) & (anchor[1:] == anchor[:-1])
            third = same.copy()
            third[1:] &= same[:-1]
            yield pa.record_batch([piece.column("key").take(pa.array(row[~third])),
                                   pa.array(anchor[~third].view(np.int64))], names=["key", "anchor"])
    return docs.select(_key().alias("key"), "text").mapInArrow(anchored, "key long, anchor long")


def _fragment_texts(suspects: DataFrame, length: int) -> DataFrame:
    """Each distinct fragment of a repeated anchor, with the first place that holds it."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = raw_bytes(piece.column("text"))
            row, first, end, anchor = _wanted(piece, data, offsets, length)
            ids = piece.column("id").to_numpy()
            text, found = data.tobytes(), {}
            order = np.lexsort((first - offsets[row], ids[row]))
            for i, a, b in zip(order.tolist(), first[order].tolist(), (end[order] + length - 1).tolist()):
                found.setdefault(text[a:b], i)
            kept = np.array(list(found.values()), dtype=np.int64)
            yield pa.record_batch([
                pa.array(anchor[kept].view(np.int64)), pa.array(list(found), pa.binary()),
                pa.array(ids[row[kept]]), pa.array(first[kept] - offsets[row[kept]]),
                piece.column("key").take(pa.array(row[kept]))],
                names=["anchor", "fragment", "id", "start", "key"])

    # Dealt by anchor alone, the rows need no second shuffle when anchors are compared.
    return (suspects.mapInArrow(cut, "anchor long, fragment binary, id long, start long, key long")
            .repartition("anchor").groupBy("anchor", "fragment").agg(F.min(F.struct("id", "start", "key")).alias("at"))
            .select("anchor", "fragment", "at.*"))


def _first_windows_of_hot_anchors(suspects: DataFrame, length: int) -> DataFrame:
    """(key, low, high): like :func:`_kept_windows`, for anchors in too many fragments for one task.

    Windows are dealt by a 128-bit hash of their bytes; each task sends only
    the first of equal ones.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = raw_bytes(piece.column("text"))
            row, first, end, _ = _wanted(piece, data, offsets, length, "hot")
            sizes = end - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row = np.repeat(row, sizes)
            one, two = (span_hashes(d, at, at + length) for d in (data, OTHER_BYTES[data]))
            ids, place = piece.column("id").to_numpy()[row], at - offsets[row]
            order = np.lexsort((place, ids, two, one))
            fresh = np.ones(len(order), dtype=bool)
            fresh[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
            kept = order[fresh]
            yield pa.record_batch([
                pa.array(one[kept].view(np.int64)), pa.array(two[kept].view(np.int64)), pa.array(ids[kept]),
                pa.array(place[kept]), piece.column("key").take(pa.array(row[kept]))],
                names=["one", "two", "id", "low", "key"])

    return (suspects.where(F.size("hot") > 0).mapInArrow(cut, "one long, two long, id long, low long, key long")
            .groupBy("one", "two").agg(F.min(F.struct("id", "low", "key")).alias("at"))
            .select("at.key", "at.low", (F.col("at.low") + 1).alias("high")))


def _wanted(piece: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int,
            column: str = "anchors") -> tuple[np.ndarray, ...]:
    """The fragments of a batch of suspects whose anchor is listed in ``column``."""
    row, first, end, anchor = fragments(data, offsets, length)
    lists = piece.column(column)
    owner = np.repeat(np.arange(piece.num_rows), lists.value_lengths().to_numpy())
    known = mixed_pair(owner, lists.flatten().to_numpy().view(np.uint64))
    wanted = np.isin(mixed_pair(row, anchor), known)
    return row[wanted], first[wanted], end[wanted], anchor[wanted]


def mixed_pair(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for a row of a batch and an anchor."""
    return anchor ^ (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def prefix_order(data: np.ndarray, length: int) -> np.ndarray:
    """All suffixes in order of their first ``length`` bytes at least, by prefix doubling."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(2 * n + 1, dtype=np.int64)
    sorted_key = key[order]
    places = np.maximum.accumulate(np.where(np.concatenate(([True], sorted_key[1:] != sorted_key[:-1])),
                                            np.arange(n), 0))
    rank[order], done = places + 1, 8
    while done < length:
        own = rank[order]
        tied = np.zeros(n, dtype=bool)
        tied[1:] = own[1:] == own[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        pair = own[at] * (n + 1) + rank[np.minimum(suffix + done, n)]
        by_pair = np.argsort(pair, kind="stable")
        order[at], pair = suffix[by_pair], pair[by_pair]
        fresh = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[order[at]] = np.maximum.accumulate(np.where(fresh, at, 0)) + 1
        done *= 2
    return order


def equal_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the number of the interval of equal ``length``-byte prefixes each is in.

    The common prefix of two neighbours in the order is one longer than that
    of the suffixes that follow their first byte. So bounds between intervals
    are derived from the Burrows-Wheeler transform alone: those of common
    prefix 0 part the first bytes, and each round extends all intervals
    backwards by one byte, which finds the bounds of the next value. Bounds
    still missing after ``length`` rounds would have longer common prefixes.
    """
    order = prefix_order(data, length)
    transform = data[order - 1]
    source = np.argsort(transform, kind="stable")
    bound = np.ones(len(data), dtype=bool)
    bound[1:] = transform[source[1:]] != transform[source[:-1]]
    pending = np.flatnonzero(~bound)
    low, high = source[pending - 1], source[pending]
    for _ in range(length - 1):
        passed = np.cumsum(bound, dtype=np.int32)
        split = passed[high] != passed[low]
        if not split.any():
            break
        bound[pending[split]] = True
        pending, low, high = pending[~split], low[~split], high[~split]
    return order, np.cumsum(bound)


def first_windows(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each fragment, which of its windows appear nowhere earlier in these fragments."""
    data = np.frombuffer(SEPARATOR.join([*texts, b""]), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    order, interval = equal_prefixes(data, length)
    of_suffix = np.empty(len(data), dtype=np.int64)
    of_suffix[order] = interval
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    group, doc, place = of_suffix[begin[owner] + offset], ids[owner], starts[owner] + offset
    by = np.lexsort((place, doc, group))
    lead = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(group[by]) != 0)), np.arange(len(by)), 0))
    fresh = np.empty(len(by), dtype=bool)
    fresh[by] = (doc[by] == doc[by[lead]]) & (place[by] == place[by[lead]])
    return iter(np.split(fresh, np.cumsum(counts)[:-1]))


def _kept_windows(parts: DataFrame, length: int) -> DataFrame:
    """(key, low, high): windows of repeated anchors that are the first of their content.

    ``parts`` must hold all fragments of an anchor in one partition.
    """
    def compared(rows: pa.Table) -> pa.RecordBatch:
        anchor = rows.column("anchor").to_numpy()
        ids, starts = rows.column("id").to_numpy(), rows.column("start").to_numpy()
        sizes = np.array([len(f) for f in rows.column("fragment").to_pylist()], dtype=np.int64)
        alone = np.ones(len(anchor), dtype=bool)
        alone[1:] &= anchor[1:] != anchor[:-1]
        alone[:-1] &= anchor[1:] != anchor[:-1]
        owner, low, high = [np.flatnonzero(alone)], [starts[alone]], [(starts + sizes - length + 1)[alone]]
        shared = np.flatnonzero(~alone)
        if len(shared):
            texts = rows.column("fragment").take(pa.array(shared)).to_pylist()
            for i, fresh in zip(shared.tolist(), first_windows(texts, ids[shared], starts[shared], length)):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], fresh.view(np.int8), [0]))))
                owner.append(np.full(len(edges) // 2, i))
                low.append(starts[i] + edges[::2])
                high.append(starts[i] + edges[1::2])
        return pa.record_batch([rows.column("key").take(pa.array(np.concatenate(owner))).combine_chunks(),
                                pa.array(np.concatenate(low)), pa.array(np.concatenate(high))],
                               names=["key", "low", "high"])

    def by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in slices([batch], "fragment", BLOCK_BYTES):
                anchor = piece.column("anchor").to_numpy()
                if size >= BLOCK_BYTES:
                    rows = pa.Table.from_batches(held)
                    done = int(np.searchsorted(rows.column("anchor").to_numpy(), held[-1].column("anchor")[-1].as_py()))
                    if done:
                        yield compared(rows.slice(0, done))
                        held = rows.slice(done).to_batches()
                        size = sum(b.nbytes for b in held)
                held.append(piece)
                size += piece.nbytes
        if held:
            yield compared(pa.Table.from_batches(held))

    return parts.sortWithinPartitions("anchor").mapInArrow(by_anchor, "key long, low long, high long")


def remove_repeats(docs: DataFrame, length: int = 100, with_bytes: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row: its bytes without repeats.

    Removed is each byte of a ``length``-byte string that also starts earlier:
    in a document with a smaller doc_id, or before in the same one. Strings may
    overlap, are taken from the input, and never cross documents. ``kept`` holds
    the remaining bytes and is left out unless ``with_bytes``; n_spans counts
    the removed stretches.

    Null and empty texts have no bytes. Rows equal in doc_id and text count as
    one document and keep the same bytes; a null doc_id comes before all others.
    """
    repeated = _anchors(docs, length).groupBy("anchor").count().where("count > 1").select(
        "anchor", (F.col("count") > BLOCK_BYTES // (2 * length)).alias("is_hot"))
    lists = (_anchors(docs, length).join(repeated, "anchor").groupBy("key").agg(
        F.collect_set(F.when(~F.col("is_hot"), F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("is_hot"), F.col("anchor"))).alias("hot")))
    least = F.lit(-(1 << 63)).cast("long")
    suspects = stored(docs.select(_key().alias("key"), F.coalesce("doc_id", least).alias("id"), "text")
                      .join(lists, "key").dropDuplicates(["key"]), "suspects")
    kept = (_kept_windows(_fragment_texts(suspects, length), length)
            .union(_first_windows_of_hot_anchors(suspects, length))
            .groupBy("key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")))

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = raw_bytes(piece.column("text"))
            row, first, end, _ = _wanted(piece, data, offsets, length)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, first, 1)
            np.add.at(edge, end, -1)
            own = np.repeat(offsets[:-1], piece.column("low").fill_null([]).value_lengths().to_numpy())
            np.add.at(edge, own + piece.column("low").flatten().to_numpy(), -1)
            np.add.at(edge, own + piece.column("high").flatten().to_numpy(), 1)
            again = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, again, 1)
            np.add.at(edge, again + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            n_removed, n_spans, texts = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own_gone = gone[a:b]
                n_removed.append(int(own_gone.sum()))
                n_spans.append(int((np.diff(own_gone.astype(np.int8), prepend=0) == 1).sum()))
                texts.append(data[a:b][~own_gone].tobytes())
            yield pa.record_batch([piece.column("key"), pa.array(n_removed, pa.int64()),
                                   pa.array(n_spans, pa.int64()),
                                   pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                                   pa.array(texts if with_bytes else [None] * len(texts), pa.binary())],
                                  names=["key", "n_removed", "n_spans", "digest", "rest"])

    rest = (suspects.join(kept, "key", "left").select(
                "key", "text", F.concat("anchors", "hot").alias("anchors"),
                *(F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("low", "high")))
            .mapInArrow(removed, "key long, n_removed long, n_spans long, digest string, rest binary")
            .where("n_removed > 0"))
    zero, text = F.lit(0).cast("long"), F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", _key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole"), *([text.alias("all")] if with_bytes else []))
    return whole.join(rest, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"),
        *([F.coalesce("rest", "all").alias("kept")] if with_bytes else []))


def repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """Every document's bytes that repeat an earlier passage of 100 bytes, and a digest of the rest."""
    return remove_repeats(table(spark, base, "documents"), length=100, with_bytes=False)
