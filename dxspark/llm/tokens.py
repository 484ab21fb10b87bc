"""Token ids of whole texts, tokenising each distinct word once per worker.

Byte-level BPE never joins characters across the place where white space
follows a word, so a text's ids are those of its words (each with the white
space before it) in a row.  A worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from dxspark.llm import text as tx

#: White space outside ASCII, as UTF-8; a cut right after one could change ids.
WIDE_BLANKS = ["\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]


def _after_wide_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the positions directly follow white space outside ASCII."""
    found = np.zeros(len(at), bool)
    high = np.flatnonzero(data[at - 1] >= 0x80)
    if len(high):
        p = at[high]
        last3 = (np.where(p > 2, data[p - 3], 0).astype(np.int64) << 16) | (np.where(p > 1, data[p - 2], 0).astype(np.int64) << 8) | data[p - 1]
        codes = [int.from_bytes(c.encode(), "big") for c in WIDE_BLANKS]
        found[high] = np.isin(last3, [c for c in codes if c > 0xFFFF]) | np.isin(last3 & 0xFFFF, [c for c in codes if c <= 0xFFFF])
    return found


class Encoder:
    """Encodes Arrow arrays of texts with a ``tokenizers`` file.

    ``capacity`` bounds the number of words remembered.
    """

    _loaded: dict[str, Encoder] = {}

    def __init__(self, path: str, capacity: int = 3_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.capacity = capacity
        self._forget()

    @classmethod
    def shared(cls, path: str) -> Encoder:
        """The worker's own encoder for this file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((x for one in ids for x in one), np.uint32, int(size.sum()))])
        keys, at, size = np.concatenate([self.keys, keys]), np.concatenate([self.at, at]), np.concatenate([self.size, size])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.size = keys[order], at[order], size[order]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row as uint32, and where each text's begin; ``end_id`` closes each text."""
        found = tx.words(texts, lower=False)
        data, offsets = found.data, found.offsets
        cut = np.zeros(len(data) + 1, bool)
        if len(found.end):
            cut[found.end[~_after_wide_blank(data, found.end)]] = True
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        start, end = bounds[:-1], bounds[1:]
        keys, where, which = np.unique(tx.hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > self.capacity:
            self._forget()
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            self._learn(keys[new], [data[start[i] : end[i]].tobytes().decode(errors="replace") for i in where[new]])
            place = np.searchsorted(self.keys, keys)
        size, at = self.size[place][which], self.at[place][which]
        stop = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=stop[1:])
        ids = self.ids[np.repeat(at - stop[:-1], size) + np.arange(stop[-1])]
        first = stop[np.searchsorted(start, offsets)] if len(start) else np.zeros(len(offsets), np.int64)
        if end_id is not None:
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            first = first + np.arange(len(first))
        return ids, first
