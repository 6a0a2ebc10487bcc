"""Licence notices in texts, found by exact set-similarity join with templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vellum.llm.tables import table
from vellum.llm.text import ALPHANUMERIC, lowered, raw_bytes, runs, slices, span_hashes

# Phrases that mark a licence wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that licensors ask to be placed in a work, with the licence they name.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the mit license": "mit",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "licensed under the gnu lesser general public license version 3": "lgpl-3.0",
    "licensed under the gnu affero general public license version 3": "agpl-3.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is dedicated to the public domain": "public-domain",
}
# Words that tell one licence from another, as all numbers do; none of a template's may be missing.
TELLING = {"lesser", "affero", "sa", "nc"}
LINE_END = ord("\n")


def _hashes(text: str) -> list[int]:
    data, offsets = raw_bytes(pa.array([text]))
    starts, ends, _ = runs(ALPHANUMERIC[data], offsets)
    return span_hashes(data, starts, ends).tolist()


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts, word hashes, and the bounds of rows in bytes and in words."""
    data, offsets = raw_bytes(text)
    data = lowered(data)
    starts, ends, first = runs(ALPHANUMERIC[data], offsets)
    return data, starts, span_hashes(data, starts, ends), offsets, first


def word_counts(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> dict[int, int]:
    """How often each template word occurs in all of ``docs``, by word hash."""
    wanted = np.unique([h for t in templates for h in _hashes(t)]).astype(np.uint64)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for piece in slices(batches):
            words = _words(piece.column("text"))[2]
            at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == words], minlength=len(wanted))
        yield pa.record_batch([pa.array(wanted.view(np.int64)), pa.array(total)], names=["word", "n"])

    sums = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").sum("n").collect()
    return {word & (1 << 64) - 1: n for word, n in sums}


class NoticeIndex:
    """Templates as word sets in order of rarity, indexed by the words of their prefixes."""

    def __init__(self, templates: dict[str, str], counts: dict[int, int], containment: float):
        def order(words: Iterable[int]) -> list[int]:
            return sorted(set(words), key=lambda w: (counts.get(w, 0), w))

        self.order, self.prefixes, self.containment = order, {}, containment
        for template, label in templates.items():
            words = order(_hashes(template))
            need = math.ceil(containment * len(words) - 1e-9)
            # A block that shares ``need`` words must share one of these.
            for place, word in enumerate(words[:len(words) - need + 1]):
                self.prefixes.setdefault(word, []).append((place, words, need, label))
        self.rare = np.array(sorted(self.prefixes), dtype=np.uint64)
        self.lengths = {frozenset(_hashes(t)): len(_hashes(t)) for t in templates}
        self.telling = {frozenset(_hashes(t)): frozenset(
            h for w in t.split() if w in TELLING or w.isdigit() for h in _hashes(w)) for t in templates}
        self.reach = math.ceil(max(self.lengths.values(), default=0) / containment)

    def matches(self, block: list[int]) -> list[tuple[float, str, frozenset[int]]]:
        """(containment, label, words) of each template that the block's words contain well enough."""
        words = self.order(block)
        seen, found = set(), []
        for place, word in enumerate(words):
            for other, template, need, label in self.prefixes.get(word, ()):
                if id(template) in seen:
                    continue
                seen.add(id(template))
                # Length, then position: words before the first common one can't be shared.
                if len(words) < need or min(len(words) - place, len(template) - other) < need:
                    continue
                own = frozenset(template)
                shared = own.intersection(words)
                if len(shared) >= need and self.telling[own] <= shared:
                    found.append((len(shared) / len(own), label, own))
        return found

    def around(self, words: list[int], at: int) -> Iterator[tuple[int, int, float, str, frozenset[int]]]:
        """(start, end, containment, label, words) of templates in windows that hold the word ``at``.

        ``at`` is the place of a prefix word. A window is as long as the
        template and as many foreign words as the containment lets be missing.
        """
        for _, template, need, label in self.prefixes[words[at]]:
            own = frozenset(template)
            reach = math.ceil(self.lengths[own] / self.containment - 1e-9)
            lo, hi = max(0, at - reach + 1), min(len(words), at + reach)
            if len(own.intersection(words[lo:hi])) < need:
                continue
            held, start, best = Counter(), lo, None
            for end in range(lo, hi):
                held[words[end]] += 1
                # Words that add nothing leave the window early, so that it ends up tight.
                while end - start >= reach or words[start] not in own or held[words[start]] > 1:
                    held[words[start]] -= 1
                    start += 1
                    if start > end:
                        break
                if start <= at <= end:
                    shared = sum(held[w] > 0 for w in own)
                    if shared >= need and all(held[w] > 0 for w in self.telling[own]):
                        best = max(best or (0,), (shared, start - end, start))
            if best:
                shared, size, start = best
                yield start, start - size + 1, shared / len(own), label, own


def outermost(matches: Iterable[tuple[int, int, float, str, frozenset[int]]]) -> Iterator[tuple[float, str]]:
    """(containment, label) of the matches that no wider template covers.

    A template gives way to one that has all its words and more, matches at
    the same place, and is contained there at least as fully.
    """
    places: dict[frozenset[int], list[tuple[int, int, float, str]]] = {}
    for start, end, share, label, own in sorted(matches, key=lambda m: m[:4]):
        places.setdefault(own, []).append((start, end, share, label))
    for own, at in places.items():
        for least in {share for *_, share, _ in at}:
            fuller = [[p for p in other if p[2] >= least] for words, other in places.items() if own < words]
            # Ends rise with starts but for lines, so the furthest end so far is kept.
            wider = [(np.array([p[0] for p in other]), np.maximum.accumulate([p[1] for p in other]))
                     for other in fuller if other]
            for start, end, share, label in at:
                before = [(ends, int(np.searchsorted(starts, end))) for starts, ends in wider]
                if share == least and not any(n and ends[n - 1] > start for ends, n in before):
                    yield share, label


def find_licences(docs: DataFrame, containment: float = 0.9, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence marks of every row of ``docs``.

    Words are letters and digits with A-Z in lower case. Columns: doc_id,
    n_words, n_base (places of the marking phrases), first_word and last_word
    (the first and last such place, null without any), base_labels, labels
    (also those of all templates of whose words some line, or some passage of
    about the template's length, holds the share ``containment`` or more), and
    score: the best containment, 1 for a phrase, 0 for nothing. Passages run
    across line ends, as notices wrap. Numbers and the words in ``TELLING``
    must all be there, so that a version or a variant of a licence is never
    taken for another. A template whose words all belong to another one found
    at the same place, as fully or more so, is left out. Template words are
    ranked by their count in all of ``docs``.

    Null and empty texts have no words and no labels. Rows that share a doc_id
    are searched one by one.
    """
    counts = word_counts(docs, templates)
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(templates, counts, containment)
        for piece in slices(batches):
            data, starts, words, offsets, first = _words(piece.column("text"))
            n = piece.num_rows
            base, labels, places, score = [set() for _ in range(n)], [set() for _ in range(n)], {}, np.zeros(n)
            for phrase, label in phrases:
                at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
                for i, word in enumerate(phrase):
                    at = at[words[at + i] == np.uint64(word)]
                rows = np.searchsorted(first, at, side="right") - 1
                whole = at + len(phrase) <= first[rows + 1]
                for row, place in zip(rows[whole].tolist(), (at - first[rows])[whole].tolist()):
                    base[row].add(label)
                    places.setdefault(row, []).append(place)
                    score[row] = 1.0
            # Lines with a word of some template's prefix are the candidates, and the words around it.
            near = np.minimum(np.searchsorted(index.rare, words), len(index.rare) - 1)
            rare = np.flatnonzero(index.rare[near] == words)
            breaks = np.union1d(np.flatnonzero(data == LINE_END), offsets)
            bounds = np.searchsorted(starts, breaks)
            found: dict[int, set[tuple[int, int, float, str, frozenset[int]]]] = {}
            for line in np.unique(np.searchsorted(bounds, rare, side="right") - 1).tolist():
                lo, hi = int(bounds[line]), int(bounds[line + 1])
                row = int(np.searchsorted(first, lo, side="right")) - 1
                for match in index.matches(words[lo:hi].tolist()):
                    found.setdefault(row, set()).add((lo, hi, *match))
            of_row = np.searchsorted(first, rare, side="right") - 1
            for at, row in zip(rare.tolist(), of_row.tolist()):
                lo = max(int(first[row]), at - index.reach)
                hi = min(int(first[row + 1]), at + index.reach + 1)
                for start, end, *match in index.around(words[lo:hi].tolist(), at - lo):
                    found.setdefault(row, set()).add((lo + start, lo + end, *match))
            for row, matches in found.items():
                for share, label in outermost(matches):
                    labels[row].add(label)
                    score[row] = max(score[row], share)
            yield pa.record_batch([
                piece.column("doc_id"), pa.array(np.diff(first)),
                pa.array([len(places.get(i, ())) for i in range(n)], pa.int64()),
                pa.array([min(places[i]) if i in places else None for i in range(n)], pa.int64()),
                pa.array([max(places[i]) if i in places else None for i in range(n)], pa.int64()),
                pa.array([",".join(sorted(x)) for x in base]),
                pa.array([",".join(sorted(x | y)) for x, y in zip(base, labels)]), pa.array(score)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every document's licence marks and labels."""
    return find_licences(table(spark, base, "documents"))
