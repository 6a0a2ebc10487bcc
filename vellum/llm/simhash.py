"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vellum.llm.components import connected_components
from vellum.llm.tables import stored, table
from vellum.llm.text import slices

# Fingerprints compared at once, half of it from each of two chunks of a larger group.
CHUNK = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, each weighted by its number of places.

    Words are runs of non-blank bytes with A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle; one without words gives zero.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(joined)]))
    n = max(1, len(starts) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 15):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + (1 << 15)].tolist(), ends[at:at + (1 << 15)].tolist())],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the fingerprint of every row of ``docs``."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts = piece.column("text").cast(pa.binary())
            yield pa.record_batch([*map(piece.column, keep), pa.array(
                [fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())],
                names=[*keep, "fingerprint"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("fingerprint", LongType())])
    return docs.select(*keep, "text").mapInArrow(hashed, schema)


def _keys(max_bits: int) -> list[Column]:
    """Keys of which two fingerprints share one if they differ in at most ``max_bits``.

    Of max_bits + 1 bands at least one is equal, and so is at least one of as
    many bands of the remaining bits. Both together make a selective key.
    """
    def cut(width: int) -> list[tuple[int, int]]:
        edges = [width * i // (max_bits + 1) for i in range(max_bits + 2)]
        return list(zip(edges, edges[1:]))

    def bits(value: Column, lo: int, hi: int) -> Column:
        return F.shiftrightunsigned(value, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))

    print_, keys = F.col("fingerprint"), []
    for lo, hi in cut(64):
        low = print_.bitwiseAND(F.lit((1 << lo) - 1))
        high = F.shiftleft(F.shiftrightunsigned(print_, hi), lo) if hi < 64 else F.lit(0)
        rest = low.bitwiseOR(high)
        for lo2, hi2 in cut(64 - (hi - lo)):
            keys.append(F.xxhash64(F.lit(lo), F.lit(lo2), bits(print_, lo, hi), bits(rest, lo2, hi2)))
    return keys


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints dealt into groups that share a key, none larger than two chunks.

    A larger group is cut into chunks, and each pair of chunks becomes a group,
    so that one common key is compared by many tasks and no pair is left out.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*_keys(max_bits))).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    dealt = (keyed.join(sizes, "key")
             .withColumn("chunks", chunks)
             .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    return dealt.select(F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other"))
                        .alias("cell"), "fingerprint")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes [bit, block]: bit i of a plane's word belongs to the block's i-th fingerprint."""
    blocks = -(-len(prints) // 64)
    rows = np.zeros((blocks * 64, 8), dtype=np.uint8)
    rows[:len(prints)] = prints.view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(blocks, 64, 64)
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def _below(n: np.ndarray) -> np.ndarray:
    """Words with the lowest ``n`` bits set, n from 0 to 64."""
    n = np.clip(n, 0, 64).astype(np.uint64)
    return np.where(n == 64, ALL, (np.uint64(1) << (n % np.uint64(64))) - np.uint64(1))


def close_rows(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers of one group whose fingerprints differ in at most ``max_bits``.

    ``ends`` holds, for each row, the end of its group; groups are contiguous.
    Every row is held against blocks of 64 later rows. The bit planes of a
    block are added one by one to 64 counters kept as a few words (carry-save);
    a counter that passes the radius stays marked, and a block leaves the
    comparison once all its counters are.
    """
    planes, width = _planes(prints), max(1, max_bits.bit_length())
    spare = (1 << width) - 1 - max_bits
    first, last = np.arange(len(prints)) // 64, (ends - 1) // 64
    upto = np.cumsum(last - first + 1)
    for lo in range(0, int(upto[-1]) if len(upto) else 0, 1 << 15):
        at = np.arange(lo, min(lo + (1 << 15), int(upto[-1])))
        row = np.searchsorted(upto, at, side="right")
        block = last[row] - (upto[row] - 1 - at)
        over = ~(_below(ends[row] - 64 * block) & ~_below(row + 1 - 64 * block))
        counters = [np.full(len(at), ALL if spare >> i & 1 else 0, dtype=np.uint64) for i in range(width)]
        own = prints[row]
        for bit in range(64):
            if bit % 8 == 0:
                live = over != ALL
                if not live.all():
                    row, block, own, over = row[live], block[live], own[live], over[live]
                    counters = [c[live] for c in counters]
            carry = planes[bit][block] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
        hit, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1,
                                             bitorder="little"))
        if len(hit):
            yield row[hit], 64 * block[hit] + lane


def _local_links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For rows sorted by cell: each fingerprint with the first one of its component in the cell."""
    def linked(cell: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        ends = np.searchsorted(cell, cell, side="right")
        root = np.arange(len(prints))
        for a, b in close_rows(prints, ends, max_bits):
            while True:
                x, y = root[a], root[b]
                apart = x != y
                if not apart.any():
                    break
                np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                while (root[root] != root).any():
                    root = root[root]
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(prints[moved].view(np.int64)),
                                pa.array(prints[root[moved]].view(np.int64))], names=["a", "b"])

    cell, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        cell = np.concatenate((cell, batch.column("cell").to_numpy()))
        prints = np.concatenate((prints, batch.column("fingerprint").to_numpy().view(np.uint64)))
        if len(cell):
            done = int(np.searchsorted(cell, cell[-1]))
            yield linked(cell[:done], prints[:done])
            cell, prints = cell[done:], prints[done:]
    yield linked(cell, prints)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """:func:`fingerprints` with each row's component: a fingerprint that names it, and its smallest doc_id."""
    prints = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    cells = _cells(nodes, max_bits).repartition("cell").sortWithinPartitions("cell")
    links = cells.mapInArrow(lambda batches: _local_links(batches, max_bits), "a long, b long")
    roots = connected_components(links)
    members = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first", F.coalesce("low", "fingerprint").alias("root")))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links lead to. Equal fingerprints
    are compared once, however many documents carry them. Null and blank texts
    have fingerprint zero and are linked like any other. Rows that share a
    doc_id each get a result row; a null doc_id is never a component_id unless
    its whole component has none. Other columns of ``docs`` are not read.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each component stays.

    It is the row with the smallest doc_id; rows without one come last. Rows
    are told apart by id and text, so of rows that share a doc_id only the
    copies go.
    """
    row = "_id_and_text"
    named = docs.withColumn(row, F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))))
    kept = (_grouped(named, shingle_words, max_bits, ("doc_id", row)).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("least")).select(f"least.{row}"))
    copy = "_copy_of_row"
    return (named.join(kept, row, "left_semi")
            .withColumn(copy, F.row_number().over(Window.partitionBy(row).orderBy("text")))
            .where(f"{copy} = 1").select(docs.columns))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash in hexadecimal and the smallest doc_id of its near copies."""
    found = near_duplicates(table(spark, base, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
