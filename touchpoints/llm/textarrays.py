"""Word hashes of whole Arrow text columns, computed with numpy inside Spark tasks.

A column's UTF-8 bytes are cut into runs of one character class; each run is
hashed with a polynomial over its bytes, so no Python object is made per word.
Long texts are handled in segments cut between runs: memory follows the
number of words, not the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _class_table(symbols_apart: bool) -> np.ndarray:
    """Class per byte: 0 white space, 1 word, 2 ASCII symbols where those stand apart."""
    table = np.ones(256, np.uint8)
    if symbols_apart:
        table[:128] = [1 if chr(i).isalnum() else 2 for i in range(128)]
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


#: Words are runs of anything but ASCII white space, case kept.
WORDS = (_class_table(False), np.arange(256, dtype=np.uint8))
#: Lower-cased letter runs and symbol runs are tokens of their own.
TOKENS = (_class_table(True), np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)], np.uint8))


@dataclass
class Runs:
    """Runs of a text column: hash, text row and byte range of each, in order."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def row_bounds(self, n_rows: int) -> np.ndarray:
        """Index of each row's first run, and the total at the end."""
        return np.searchsorted(self.rows, np.arange(n_rows + 1))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset where each row begins; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `limit` text bytes (or one row), to bound memory."""
    _, offsets = column_bytes(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)])) for b in (_BASE, _INVERSE))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(column: pa.Array, tables: tuple[np.ndarray, np.ndarray] = WORDS) -> Runs:
    """All runs of the column's texts."""
    classes, fold = tables
    data, offsets = column_bytes(column)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data):  # cut at white space, however far it is
            gap = np.flatnonzero(classes[data[end : end + SEGMENT]] == 0)
            end = end + int(gap[0]) if len(gap) else min(end + SEGMENT, len(data))
            if len(gap):
                break
        parts.append(_segment(data[at:end], at, offsets, classes, fold))
        at = end
    if not parts:
        return Runs(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Runs(hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends)


def _segment(data: np.ndarray, at: int, offsets: np.ndarray, classes: np.ndarray, fold: np.ndarray):
    kind = classes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[0] = cut[-1] = True
    cut[1:-1] = kind[1:] != kind[:-1]
    own = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(data), "right")] - at
    cut[own] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts + at, ends + at


def windows(found: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of `size` consecutive runs of one row, and the index of its first run."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hashes[k : k + n]
    whole = np.flatnonzero(found.rows[:n] == found.rows[size - 1 :])
    return mix(total[whole]), whole
