"""Quality rules on text that repeats itself, by suffix arrays over its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vellum.llm.tables import table
from vellum.llm.text import WORD, byte_class, raw_bytes, row_sums, runs, slices, word_ids

SYMBOLS = byte_class(b"#*$%&|<>")


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from it that occurs again in its row.

    ``words`` are integers and ``first`` the bounds of the rows. Suffixes are
    sorted by prefix doubling, and only those still tied take the next round.
    The ranks of all rounds then give the common prefix of each neighbouring
    pair of suffixes, the larger power of two first. The longest repeat that
    starts at a word is its suffix's deepest common-prefix interval, which its
    two neighbours bound.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][row]
    by_word = np.lexsort((words, row))
    change = (np.diff(words[by_word]) != 0) | (np.diff(row[by_word]) != 0)
    start = np.concatenate(([0], np.where(change, np.arange(1, n), 0)))
    rank = np.empty(n, dtype=np.int64)
    rank[by_word] = np.maximum.accumulate(start)
    ranks, order, tied, length = [rank], by_word, None, 1
    while True:
        # Places in the order that share a rank with a neighbour.
        own = rank[order]
        same = own[1:] == own[:-1]
        tied = np.zeros(n, dtype=bool)
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            break
        suffix = order[places]
        ahead = suffix + length
        inside = ahead < end[suffix]
        next_rank = np.zeros(len(suffix), dtype=np.int64)
        next_rank[inside] = rank[ahead[inside]] + 1
        key = own[places] * (n + 1) + next_rank
        by_key = np.argsort(key, kind="stable")
        order = order.copy()
        order[places] = suffix[by_key]
        key = key[by_key]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        rank = rank.copy()
        rank[order[places]] = np.maximum.accumulate(np.where(fresh, places, 0))
        ranks.append(rank)
        length *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    near = np.flatnonzero(row[a] == row[b])
    a, b = a[near], b[near]
    common, limit = np.zeros(len(near), dtype=np.int64), end[b]
    for level in range(len(ranks) - 1, -1, -1):
        both = (a < limit) & (b < limit)
        equal = np.zeros(len(a), dtype=bool)
        equal[both] = ranks[level][a[both]] == ranks[level][b[both]]
        step = equal * (1 << level)
        common, a, b = common + step, a + step, b + step
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, order[:-1][near], common)
    np.maximum.at(longest, order[1:][near], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated run of ``least`` words or more."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = (text or "").split("\n")
    if len(set(lines)) == len(lines):
        return 0
    worded = [line for line in lines if line.strip(" \t\n\x0b\x0c\r")]
    return len(worded) - len(set(worded))


def repetition_rules(docs: DataFrame, phrase_words: int = 8, max_covered: float = 0.3,
                     max_repeat: int = 200, min_words: int = 50) -> DataFrame:
    """Counts of every row of ``docs`` and whether the rules keep it.

    Words are runs of non-blank characters. Columns: doc_id, n_words,
    word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in three-word
    windows that occur again), base_failed (fewer than ``min_words`` words, or
    more than half of them in such windows), n_covered (words in repeated runs
    of ``phrase_words`` or more), longest_repeat, and kept: not base_failed,
    at most the share ``max_covered`` of the words covered, and no repeat of
    more than ``max_repeat`` words.

    Null, empty and blank texts have no words and are not kept. Rows that
    share a doc_id are judged one by one.
    """
    def ruled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            text = piece.column("text")
            data, offsets = raw_bytes(text)
            starts, ends, first = runs(WORD[data], offsets)
            longest = longest_repeats(word_ids(data, starts, ends), first)
            n_words = np.diff(first)
            repeats = row_sums(covered(longest, 3), first)
            phrases = row_sums(covered(longest, phrase_words), first)
            most = np.zeros(piece.num_rows, dtype=np.int64)
            np.maximum.at(most, np.repeat(np.arange(piece.num_rows), n_words), longest)
            failed = (n_words < min_words) | (100 * repeats > 50 * n_words)
            kept = ~failed & (phrases <= max_covered * n_words) & (most <= max_repeat)
            yield pa.record_batch([
                piece.column("doc_id"), pa.array(n_words),
                pa.array(row_sums(WORD[data] & ((data & 0xC0) != 0x80), offsets)),
                pa.array(row_sums(SYMBOLS[data], offsets)),
                pa.array([_repeated_lines(t) for t in text.to_pylist()], pa.int64()),
                pa.array(repeats), pa.array(failed), pa.array(phrases), pa.array(most), pa.array(kept)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "n_covered", "longest_repeat", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        ruled, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, n_covered long, longest_repeat long, kept boolean")


def self_repetition(spark: SparkSession, base: str) -> DataFrame:
    """Every document's repetition counts and the verdict of the rules."""
    return repetition_rules(table(spark, base, "documents"))
