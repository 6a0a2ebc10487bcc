"""Byte-level byte-pair encoding with a given rank file, and its decoding."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from vellum.llm.tables import table
from vellum.llm.text import slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The published split pattern of the rank files: text parts that merges never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded parts that a task remembers, in characters; beyond it the memory starts afresh.
REMEMBERED = 4_000_000
# Bytes whose parts are merged side by side; their trees stay in a processor's cache.
BATCH_BYTES = 1 << 16
NONE = np.int64(1) << 62


def read_ranks(path: str) -> bytes:
    """The rank file's content: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Splits text into parts and merges each part's bytes by rank."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes_to_id = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes | None] = {}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined bytes, NONE where they are no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def _merge(self, parts: list[bytes]) -> list[bytes]:
        """The token ids of parts whose lengths round up to the same power of two.

        Each part has a segment tree over its byte positions. A leaf holds the
        rank of the pair that starts there, with the position in the low bits,
        so the root names the lowest rank and among equals the leftmost. A
        merge changes three leaves and the nodes above them. All parts of the
        batch take their next merge together.
        """
        n, size = len(parts), 1 << max(1, (max(map(len, parts)) - 1).bit_length())
        lengths = np.array([len(p) for p in parts])
        symbols = np.full((n, size + 1), -1, dtype=np.int64)
        filled = np.arange(size + 1) < lengths[:, None]
        symbols[filled] = self.bytes_to_id[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        following = np.where(filled, np.minimum(np.arange(1, size + 2), lengths[:, None]), size)
        before = np.tile(np.arange(-1, size), (n, 1))
        shift = size.bit_length()
        place = np.arange(size)
        tree = np.full((n, 2 * size), NONE, dtype=np.int64)
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, size:] = np.where(rank < NONE, rank << shift | place, NONE)
        for level in range(size.bit_length() - 2, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + size
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            best = tree[row, 1]
            at = best & ((1 << shift) - 1)
            gone = following[row, at]
            after = following[row, gone]
            symbols[row, at] = best >> shift
            symbols[row, gone] = -1
            following[row, at] = after
            inside = after < lengths[row]
            before[row[inside], after[inside]] = at[inside]
            put(row, gone, np.full(len(row), NONE))
            rank = self._rank(symbols[row, at], np.where(inside, symbols[row, after], -1))
            put(row, at, np.where(rank < NONE, rank << shift | at, NONE))
            linked = before[row, at] >= 0
            if linked.any():
                r, left = row[linked], before[row, at][linked]
                rank = self._rank(symbols[r, left], symbols[r, at[linked]])
                put(r, left, np.where(rank < NONE, rank << shift | left, NONE))
            row = row[tree[row, 1] < NONE]
        kept = symbols >= 0
        ids, ends = symbols[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``, as little-endian 32-bit integers."""
        by_size: dict[int, tuple[list[str], list[bytes]]] = {}
        for part in parts:
            data = part.encode()
            whole = self.ranks.get(data)
            if whole is None:
                names, group = by_size.setdefault((len(data) - 1).bit_length(), ([], []))
                names.append(part)
                group.append(data)
            else:
                self.known[part] = whole.to_bytes(4, "little")
        for bits, (names, group) in by_size.items():
            step = max(1, BATCH_BYTES >> bits)
            for lo in range(0, len(group), step):
                self.known.update(zip(names[lo:lo + step], self._merge(group[lo:lo + step])))

    def _parts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, by its parts."""
        split = [self.split.findall(text) for text in texts]
        fresh = set().union(*split).difference(self.known)
        self.held += sum(map(len, fresh))
        self._learn(fresh)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's token ids as little-endian 32-bit integers.

        A single space between two visible characters always begins a part, so
        texts are looked up by their space-separated pieces first. A piece that
        is empty or has white space at an edge breaks that rule; texts that
        hold one are split as a whole.
        """
        if self.held > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
            self.held = 0
        split = [text.split(" ") for text in texts]
        fresh = list(set().union(*(pieces[1:] for pieces in split)).difference(self.pieces))
        plain = [p for p in fresh if p and not p[0].isspace() and not p[-1].isspace()]
        self.held += sum(map(len, fresh))
        self.pieces.update(dict.fromkeys(fresh))
        self.pieces.update(zip(plain, self._parts([" " + p for p in plain])))
        heads = self._parts([pieces[0] for pieces in split])
        for text, pieces, head in zip(texts, split, heads):
            rest = list(map(self.pieces.__getitem__, pieces[1:]))
            if rest and (not pieces[0] or pieces[0][-1].isspace() or None in rest):
                yield self._parts([text])[0]
            else:
                yield head + b"".join(rest)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for; an id that the rank file lacks raises KeyError."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, tokens): each row's text as a list of token ids.

    ``rank_file`` is read once, where the job is started. A null text counts as
    empty and has no tokens. Special tokens are ordinary text.
    """
    content = read_ranks(rank_file)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for piece in slices(batches):
            ids = list(encoder.encode([t or "" for t in piece.column("text").to_pylist()]))
            ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.record_batch([piece.column("doc_id"), pa.ListArray.from_arrays(ends, values)],
                                  names=["doc_id", "tokens"])

    schema = StructType([docs.schema["doc_id"], StructField("tokens", ArrayType(IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, tokens) with a column ``decoded``: the bytes that the ids stand for."""
    content = read_ranks(rank_file)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for batch in batches:
            tokens = batch.column("tokens")
            texts = [encoder.decode(ids.values.to_numpy().astype("<u4").tobytes()) for ids in tokens]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())],
                                  names=[*batch.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "tokens")
    return encoded.mapInArrow(decoded, StructType([*encoded.schema.fields,
                                                   StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of the ids and of the text decoded from them.

    Encoding and decoding meet in one task, so token lists never leave it.
    """
    content = read_ranks(rank_file)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for piece in slices(batches):
            ids = list(encoder.encode([t or "" for t in piece.column("text").to_pylist()]))
            yield pa.record_batch([
                piece.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of its decoded text."""
    return token_digests(table(spark, base, "documents"), rank_path())
