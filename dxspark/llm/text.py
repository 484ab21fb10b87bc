"""Words and hashes of many texts at once, as NumPy arrays over one UTF-8 buffer.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled per step, which bounds the memory of the temporary arrays.
BLOCK = 1 << 21

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)


class Words(NamedTuple):
    """Word i is ``data[start[i]:end[i]]``; text d holds words ``first[d]`` to ``first[d + 1] - 1``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(texts: pa.Array, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes, or of one longer text."""
    _, at = utf8(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, j
        i = j


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Find the words; ``lower`` lower-cases A to Z and nothing else."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    blank = BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= blank[:-1]
    after[:-1] |= blank[1:]
    start = np.flatnonzero(before & ~blank)
    end = np.flatnonzero(after & ~blank) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_TABLES: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        size = max(n, BLOCK + 1)
        for name, factor in (("up", _STEP), ("down", _UNSTEP)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _TABLES[name] = np.multiply.accumulate(table)
    return _TABLES["up"], _TABLES["down"]


def _prefix(data: np.ndarray) -> np.ndarray:
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, spread: bool = True) -> np.ndarray:
    """64-bit hashes of ``data[start[i]:end[i]]``; spans ascend and do not overlap.

    Without ``spread`` they are those of `hash_parts` and `raw_windows`.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        base = start[i]
        sums = _prefix(data[base : end[j - 1]])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * _powers(0)[1][a] + (b - a).astype(np.uint64)
        i = j
    return mix(out) if spread else out


def hash_parts(rows: np.ndarray, i: int, j: int, sums: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unspread hashes of bytes i to j - 1 of each row, and sums to pass on for other parts of the same rows."""
    up, down = _powers(rows.shape[1] + 1)
    if sums is None:
        sums = np.zeros((rows.shape[1] + 1, len(rows)), np.uint64)
        np.cumsum((_CODES[rows] * up[: rows.shape[1]]).T, axis=0, out=sums[1:])
    return (sums[j] - sums[i]) * down[i] + np.uint64(j - i), sums


def raw_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Unspread hashes of every ``width`` successive bytes, for data of a few blocks at most."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    sums = _prefix(data)
    n = len(sums) - width
    return (sums[width:] - sums[:n]) * _powers(0)[1][:n] + np.uint64(width)


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every ``width`` successive bytes (of all bytes if there are fewer)."""
    if len(data) <= width:
        return hash_spans(data, np.array([0]), np.array([len(data)])) if len(data) else np.zeros(0, np.uint64)
    parts = []
    for i in range(0, len(data) - width + 1, BLOCK):
        sums = _prefix(data[i : i + BLOCK + width - 1])
        n = len(sums) - width
        parts.append((sums[width:] - sums[:n]) * _powers(0)[1][:n] + np.uint64(width))
    return mix(parts[0] if len(parts) == 1 else np.concatenate(parts))


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``width`` words per text, ascending, and where each text's begin.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    h = hash_spans(found.data, found.start, found.end)
    counts = np.diff(found.first)
    runs = np.zeros(len(h), np.uint64)
    for j in range(width):
        runs[: len(h) - j if j else None] += h[j:] * np.uint64(pow(_STEP, j + 1, 2**64))
    runs = mix(runs)
    sets, at = [], np.zeros(len(counts) + 1, np.int64)
    for d, n in enumerate(counts):
        a = found.first[d]
        if n >= width:
            one = np.unique(runs[a : a + n - width + 1])
        elif n:
            with np.errstate(over="ignore"):
                one = mix(np.array([sum(int(h[a + j]) * pow(_STEP, j + 11, 2**64) for j in range(n)) % 2**64], np.uint64))
        else:
            one = h[:0]
        sets.append(one)
        at[d + 1] = at[d] + len(one)
    return (np.concatenate(sets) if sets else h[:0]), at
