"""Languages of texts, mixed ones included, by Viterbi decoding over words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.tables import table
from vellum.llm.text import WORD, byte_class, lowered, raw_bytes, runs, slices

BUCKET_BITS = 16
UNKNOWN = "und"
ASCII_LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyz")
# First code points of ranges that writing systems occupy, in order; a letter
# belongs to the last range that starts at or before it.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "devanagari", 0x0980: "other indic", 0x0E00: "thai", 0x0E80: "other",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3040: "japanese", 0x3100: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other",
}
_STARTS, _NAMES = np.array(list(SCRIPTS)), sorted(set(SCRIPTS.values()))
_SCRIPT_OF_RANGE = np.array([_NAMES.index(name) for name in SCRIPTS.values()])


def _units(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Three-byte features of all words, word bounds, letters and script of each word, rows' bounds.

    Every byte of a word gives one feature: itself and the two before it, with
    a blank before the word. Only ASCII letters and characters beyond ASCII
    take part; words without any have no letters.
    """
    data, offsets = raw_bytes(text)
    data = lowered(data)
    starts, ends, first = runs(WORD[data], offsets)
    member = ASCII_LETTERS[data] | (data >= 128)
    code = np.where(member, data, 32).astype(np.uint32)
    one, two = np.concatenate(([32], code))[:len(code)], np.concatenate(([32, 32], code))[:len(code)]
    one[starts], two[starts] = 32, 32
    second = starts[ends - starts > 1] + 1
    two[second] = 32
    feature = (code | one.astype(np.uint32) << 8 | two.astype(np.uint32) << 16) * np.uint32(0x9E3779B1)
    feature >>= np.uint32(32 - BUCKET_BITS)
    letters = np.concatenate(([0], np.cumsum(member & ((data & 0xC0) != 0x80))))
    count = letters[ends] - letters[starts]
    # The script of a word is that of its first character beyond ASCII, if any.
    script = np.full(len(starts), _NAMES.index("latin"))
    lead = np.flatnonzero(data >= 0xC0)
    owner = np.searchsorted(starts, lead, side="right") - 1
    owner, at = np.unique(owner, return_index=True)
    lead = lead[at]
    width = np.where(data[lead] >= 0xF0, 4, np.where(data[lead] >= 0xE0, 3, 2))
    point = data[lead].astype(np.int64) & (0x7F >> width)
    for i in range(1, 4):
        more = width > i
        point[more] = point[more] << 6 | (data[lead[more] + i] & 0x3F)
    script[owner] = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, point, side="right") - 1]
    return feature.astype(np.int64), starts, ends, count, script, first


class Model:
    """Log probabilities of word features by language, and the scripts each language is written in."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.names = sorted({name for name, _, _ in counts})
        table_ = np.zeros((1 << BUCKET_BITS, len(self.names)), dtype=np.float64)
        scripts = np.zeros((len(_NAMES), len(self.names)))
        for name, bucket, n in counts:
            if bucket >= 0:
                table_[bucket, self.names.index(name)] = n
            else:
                scripts[-1 - bucket, self.names.index(name)] = n
        self.scores = np.log((table_ + 0.1) / (table_ + 0.1).sum(axis=0)).astype(np.float32)
        # A language is a candidate for words in scripts that hold a thousandth of its words.
        self.fits = scripts >= 0.001 * scripts.sum(axis=0)
        self.fits[~self.fits.any(axis=1)] = True


def learn(docs: DataFrame) -> Model:
    """A model of the languages in column ``lang``, from every row with text and lang.

    Counts are summed within each task first; a language has at most as many
    as there are feature buckets and scripts, so the model's size is bounded
    by the number of languages.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for piece in slices(batches):
            langs = piece.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()
            feature, starts, ends, letters, script, first = _units(piece.column("text"))
            row = np.repeat(np.arange(piece.num_rows), np.diff(first))[letters > 0]
            starts, ends, script = starts[letters > 0], ends[letters > 0], script[letters > 0]
            word = np.zeros(len(feature) + 1, dtype=np.int32)
            word[starts] += 1
            word[ends] -= 1
            inside = np.cumsum(word[:-1]) > 0
            of_byte = np.repeat(code[row], ends - starts)
            for i, name in enumerate(langs.dictionary.to_pylist()):
                counts = total.setdefault(name, np.zeros((1 << BUCKET_BITS) + len(_NAMES), dtype=np.int64))
                counts[:1 << BUCKET_BITS] += np.bincount(feature[inside][of_byte == i], minlength=1 << BUCKET_BITS)
                counts[1 << BUCKET_BITS:] += np.bincount(script[code[row] == i], minlength=len(_NAMES))
        for name, counts in total.items():
            found = np.flatnonzero(counts)
            yield pa.record_batch([
                pa.array([name] * len(found), pa.string()),
                pa.array(np.where(found < 1 << BUCKET_BITS, found, (1 << BUCKET_BITS) - 1 - found)),
                pa.array(counts[found])], names=["lang", "bucket", "n"])

    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").sum("n"))
    return Model([tuple(r) for r in rows.collect()])


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every change of language costs ``penalty``."""
    best, total = np.argmax(scores.sum(axis=0)), np.zeros((len(scores) + 1, scores.shape[1]))
    # No stretch gains more than a change costs: one language throughout is best.
    np.cumsum(scores - scores[:, best:best + 1], axis=0, out=total[1:])
    if (total - np.minimum.accumulate(total, axis=0)).max() <= penalty:
        return np.full(len(scores), best)
    n = scores.shape[1]
    state, back = [0.0] * n, []
    for word in scores.tolist():
        top = max(state)
        leader = state.index(top)
        switched = top - penalty
        back.append([i if state[i] >= switched else leader for i in range(n)])
        state = [max(old, switched) + own for old, own in zip(state, word)]
    path = np.empty(len(scores), dtype=np.int64)
    at = state.index(max(state))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = back[i][at]
    return path


def label_words(text: pa.Array, model: Model, penalty: float) -> Iterator[tuple[np.ndarray, ...]]:
    """For each row, the language of each word with letters, the number of its letters, its start and end.

    Places count the row's characters.
    """
    feature, starts, ends, letters, script, first = _units(text)
    total = np.zeros((len(feature) + 1, len(model.names)))
    np.cumsum(model.scores[feature], axis=0, out=total[1:])
    scores = total[ends] - total[starts]
    scores[~model.fits[script]] -= 50.0
    data, offsets = raw_bytes(text)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    for lo, hi, begin in zip(first, first[1:], before[offsets]):
        own = np.flatnonzero(letters[lo:hi]) + lo
        yield (viterbi(scores[own], penalty) if len(own) else own), letters[own], before[starts[own]] - begin, before[ends[own]] - begin


def identify(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row of ``docs``.

    Each word's script leaves the languages written in it; Viterbi decoding
    then labels the words, where a change of language costs ``penalty`` nats.
    lang_pred is the language with the most letters, score its share of all
    letters, spans the stretches in one language: (start, end, lang) in
    characters, from a first word to the end of a last one. Null texts, texts
    without letters and all texts under an empty model are ``und`` with score 0
    and no spans.
    """
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            text, found = piece.column("text"), []
            for i, (path, letters, starts, ends) in enumerate(label_words(text, model, penalty) if model.names else ()):
                # Characters beyond ASCII may be symbols only.
                if not len(path) or not any(unicodedata.category(c)[0] == "L" for c in text[i].as_py()):
                    found.append((UNKNOWN, 0.0, []))
                    continue
                share = np.bincount(path, weights=letters)
                cuts = np.flatnonzero(path[1:] != path[:-1]) + 1
                bounds = [0, *cuts.tolist(), len(path)]
                found.append((model.names[share.argmax()], float(share.max() / share.sum()), [
                    {"start": int(starts[a]), "end": int(ends[b - 1]), "lang": model.names[path[a]]}
                    for a, b in zip(bounds, bounds[1:])]))
            names, scores, spans = zip(*found or [(UNKNOWN, 0.0, [])] * piece.num_rows)
            yield pa.record_batch([piece.column("doc_id"), pa.array(names), pa.array(scores),
                                   pa.array(spans, span_type)], names=["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        labelled, f"doc_id {kind}, lang_pred string, score double, "
                  "spans array<struct<start:long,end:long,lang:string>>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model, so that predictions can be judged on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter takes no part in learning."""
    docs = table(spark, base, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                        "lang_pred", "score", F.size("spans").cast("long").alias("spans"))
