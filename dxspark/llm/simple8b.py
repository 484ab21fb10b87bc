"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values share its other sixty bits.
Values that need more than sixty bits follow an escape word as they are.
Values are packed in blocks of fixed length, and the word at which each block
begins is stored, so any block can be decoded alone and all of them at once.

Layout, little-endian: ``S8B1``, block length (u32), values (u64), blocks
(u64), first word of each block (u64 each), words (u64 each).
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"S8B1"
#: Values in a word by selector, from narrow to wide; the bits of each are 60 // count.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS)
_HEAD = struct.Struct("<4sIQQ")


def pack(values: np.ndarray, block: int = 512) -> bytes:
    """Encode a one-dimensional array of unsigned integers."""
    values = np.ascontiguousarray(values).astype(np.uint64)
    n, blocks = len(values), -(-len(values) // block)
    table = np.zeros((blocks, block + 60), np.uint64)
    table[:, :block].reshape(-1)[:] = 0
    padded = np.zeros(blocks * block, np.uint64)
    padded[:n] = values
    table[:, :block] = padded.reshape(blocks, block)
    need = np.zeros(table.shape, np.uint8)  # the first selector wide enough
    for width in WIDTHS:
        need += table >> np.uint64(width) != 0
    best = np.full((blocks, block), ESCAPE, np.uint8)
    widest, reach = need.copy(), 1  # the widest of the next `reach` values
    for selector in range(len(COUNTS) - 1, -1, -1):
        for j in range(reach, COUNTS[selector]):
            np.maximum(widest[:, : -j or None], need[:, j:], out=widest[:, : -j or None])
        reach = COUNTS[selector]
        best[widest[:, :block] <= selector] = selector
    lengths = np.full(blocks, block)
    if blocks:
        lengths[-1] = n - (blocks - 1) * block
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    taken = np.append(COUNTS, 1)
    rows, places, chosen = [], [], []
    while len(row):
        selector = best[row, at[row]]
        rows.append(row), places.append(at[row]), chosen.append(selector)
        at[row] += taken[selector]
        row = row[at[row] < lengths[row]]
    if not rows:
        return _HEAD.pack(MAGIC, block, 0, 0)
    rows, places, chosen = np.concatenate(rows), np.concatenate(places), np.concatenate(chosen)
    order = np.lexsort((places, rows))
    rows, places, chosen = rows[order], places[order], chosen[order]
    spans = 1 + (chosen == ESCAPE)
    begin = np.cumsum(spans) - spans
    out = np.zeros(int(spans.sum()), np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(chosen == selector)
        if len(mine):
            word = np.full(len(mine), selector << 60, np.uint64)
            for j in range(count):
                word |= table[rows[mine], places[mine] + j] << np.uint64(j * width)
            out[begin[mine]] = word
    mine = np.flatnonzero(chosen == ESCAPE)
    out[begin[mine]] = np.uint64(ESCAPE << 60)
    out[begin[mine] + 1] = table[rows[mine], places[mine]]
    first = begin[np.searchsorted(rows, np.arange(blocks))]
    return _HEAD.pack(MAGIC, block, n, blocks) + first.astype("<u8").tobytes() + out.astype("<u8").tobytes()


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode values ``start`` to ``stop - 1`` as uint64, reading only the blocks that hold them."""
    magic, block, n, blocks = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not Simple-8b data")
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint64)
    first = np.frombuffer(data, "<u8", blocks, _HEAD.size).astype(np.int64)
    words = np.frombuffer(data, "<u8", offset=_HEAD.size + 8 * blocks)
    a, b = start // block, -(-stop // block)
    words = words[first[a] : first[b] if b < blocks else None]
    first = first[a:b] - first[a]
    selector = (words >> np.uint64(60)).astype(np.int64)
    escapes = np.flatnonzero(selector == ESCAPE)
    if len(escapes):  # a raw word can look like an escape, so walk the runs of them
        raw, last = np.zeros(len(words), bool), -1
        for i in escapes:
            if i != last:
                last = i + 1
                raw[last] = True
        selector[raw] = -1
    counts = np.append(COUNTS, [0, 1])[selector]  # an escape gives its value through the raw word
    counts[selector == ESCAPE] = 0
    upto = np.cumsum(counts) - counts
    owner = np.searchsorted(first, np.arange(len(words)), "right") - 1
    place = upto - upto[first][owner] + owner * block
    out = np.zeros((b - a) * block + 60, np.uint64)
    limit = (owner + 1) * block
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(selector == s)
        for j in range(count if len(mine) else 0):
            keep = mine[place[mine] + j < limit[mine]] if count > 1 else mine
            out[place[keep] + j] = (words[keep] >> np.uint64(j * width)) & np.uint64((1 << int(width)) - 1)
    raw = np.flatnonzero(selector == -1)
    out[place[raw]] = words[raw]
    return out[start - a * block : stop - a * block]
