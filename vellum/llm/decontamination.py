"""Benchmark passages in training documents, found with spaced seeds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.tables import table
from vellum.llm.text import ALPHANUMERIC, mixed, raw_bytes, runs, slices, span_hashes

# Word positions that each mask reads. Whichever fifth of the words is replaced in
# a stretch of 13 words or more, at least one mask still fits between them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7), (0, 1, 2, 3, 5, 6), (0, 1, 5, 8, 9, 10))
MIN_WORDS = 13
# The same for whole passages of 5 to 12 words.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
# Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20


def masks_of(n_words: int) -> tuple[tuple[int, ...], ...]:
    """The masks for an item; one of up to four words leaves no room for a replaced one."""
    return MASKS if n_words >= MIN_WORDS else SHORT_MASKS if n_words > 4 else (tuple(range(n_words)),) * (n_words > 0)


def words_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (letters and digits in lower case), and each row's first word."""
    data, offsets = raw_bytes(pc.utf8_lower(text))
    starts, ends, first = runs(ALPHANUMERIC[data], offsets)
    return span_hashes(data, starts, ends), first


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash for each place where ``mask`` fits, rows not considered."""
    n = max(0, len(words) - mask[-1])
    total = np.full(n, sum(1 << i for i in mask), dtype=np.uint64)
    for i in mask:
        total = (total ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(total)


class Passages:
    """Benchmark items with the hashes of their seeds."""

    def __init__(self, items: list[int], texts: list[str]):
        self.items = items
        words, first = words_of(pa.array(texts, pa.string()))
        self.words = [words[a:b] for a, b in zip(first, first[1:])]
        keys, self.places = defaultdict(list), []
        for item, own in enumerate(self.words):
            for mask in masks_of(len(own)):
                for at, seed in enumerate(seeds(own, mask).tolist()):
                    keys[mask, seed].append((item, at))
        self.keys, self.filters = {}, {}
        for mask in {mask for mask, _ in keys}:
            own = {seed: places for (m, seed), places in keys.items() if m == mask}
            # A table of seed prefixes turns nearly all other text away at one look-up.
            bits = min(26, max(16, (16 * len(own)).bit_length()))
            known = np.zeros(1 << bits, dtype=bool)
            known[np.array(list(own), dtype=np.uint64) >> np.uint64(64 - bits)] = True
            self.keys[mask], self.filters[mask] = own, (known, np.uint64(64 - bits))

    def overlap(self, item: int, words: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int]:
        """The longest stretch of ``words`` that follows an item's words: start, length, equal words.

        ``shift`` is where the item's first word falls. At least the share
        ``similarity`` of the stretch's words are equal.
        """
        own = self.words[item]
        lo, hi = max(0, shift), min(len(words), shift + len(own))
        equal = np.concatenate(([0], np.cumsum(words[lo:hi] == own[lo - shift:hi - shift])))
        # A stretch has enough equal words if this surplus is no lower at its end than at its start.
        surplus = equal - similarity * np.arange(len(equal))
        starts = np.searchsorted(-np.minimum.accumulate(surplus), -surplus - 1e-9)
        end = int(np.argmax(np.arange(len(equal)) - starts))
        start = int(starts[end])
        return lo + start, end - start, int(equal[end] - equal[start])

    def search(self, text: pa.Array, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first word, words, equal words): the longest overlap of each row and item."""
        words, first = words_of(text)
        found: dict[tuple[int, int], set[int]] = defaultdict(set)
        for mask, (known, shift) in self.filters.items():
            places = self.keys[mask]
            own = seeds(words, mask)
            hits = np.flatnonzero(known[own >> shift])
            rows = np.searchsorted(first, hits, side="right") - 1
            whole = hits + mask[-1] < first[rows + 1]
            for row, hit, seed in zip(rows[whole].tolist(), hits[whole].tolist(), own[hits[whole]].tolist()):
                for item, at in places.get(seed, ()):
                    # The first place of a very short item is as good as all others.
                    if len(self.words[item]) > 4 or (row, item) not in found:
                        found[row, item].add(hit - int(first[row]) - at)
        for (row, item), shifts in found.items():
            own = words[first[row]:first[row + 1]]
            best = max((self.overlap(item, own, shift, similarity) for shift in sorted(shifts)),
                       key=lambda x: (x[1], -x[0]))
            if best[1] >= min(MIN_WORDS, len(self.words[item])):
                yield row, item, *best


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each brought to the driver by itself."""
    texts = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Passages([r[0] for r in rows], [r[1] for r in rows])


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal): documents that hold benchmark text.

    Words are compared without case and punctuation. An overlap counts from 13
    words on, or from a whole shorter item, if at least ``similarity`` of its
    words are equal; the longest one of each document row and item is given.
    None is missed for a ``similarity`` of 0.8 or more.
    Items of up to four words must be held as they are; they may be common
    phrases, so leave those out of ``benchmark`` that prove nothing. Null and
    empty texts hold nothing, and items without words are found nowhere. The benchmark is compared in
    blocks of bounded size, each in one pass over ``docs`` without a shuffle.
    """
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, n_equal long"
    result = docs.sparkSession.createDataFrame([], schema)

    for passages in _blocks(benchmark):
        def searched(batches: Iterable[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                rows = list(zip(*passages.search(piece.column("text"), similarity)))
                if rows:
                    row, item, *rest = rows
                    yield pa.record_batch(
                        [piece.column("doc_id").take(pa.array(row)),
                         pa.array([passages.items[i] for i in item]), *(pa.array(x, pa.int64()) for x in rest)],
                        names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
        result = result.union(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all columns, in which :func:`find_contamination` finds nothing."""
    for passages in _blocks(benchmark):
        def clean(batches: Iterable[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                keep = np.ones(piece.num_rows, dtype=bool)
                keep[[row for row, *_ in passages.search(piece.column("text"), similarity)]] = False
                yield piece.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and the extent of the overlap."""
    return find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
