"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Operators that need Python see a few megabytes of text at a time, however
large Spark's Arrow batches are, so memory depends on the longest document
only. Words are found as runs of bytes; UTF-8 keeps ASCII bytes out of
multi-byte characters, so byte classes split text exactly as character classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers of the polynomial word hash and of its final mixing.
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def byte_class(members: bytes, beyond_ascii: bool = False) -> np.ndarray:
    """A 256-entry lookup table that is true for ``members``."""
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    out[128:] = beyond_ascii
    return out


WORD = ~byte_class(SPACES)
WORD[128:] = True
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz", beyond_ascii=True)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` text bytes, whole rows each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(piece)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for lo, hi in zip(bounds, bounds[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def raw_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows; null counts as empty."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[
        text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal non-zero bytes, and each row's first run.

    ``kind`` gives every byte its class, false or 0 for bytes between runs. No
    run crosses the end of a row.
    """
    kind = kind.view(np.uint8)
    starts, ends = kind != 0, kind != 0
    same = kind[1:] == kind[:-1]
    cut = offsets[1:-1]
    same[cut[(cut > 0) & (cut < len(kind))] - 1] = False
    starts[1:] &= ~same
    ends[:-1] &= ~same
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if n > SLICE_BYTES << 2:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all input bits spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans have equal hashes everywhere."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A small integer for each span, equal exactly where the bytes are equal."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    body = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place that has as many."""
    starts = np.arange(max(0, len(data) - length + 1))
    return span_hashes(data, starts, starts + length)
