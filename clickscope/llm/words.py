"""Words of many texts at once: spans and 64-bit hashes from prefix sums over the bytes.

A word's hash is the sum of a random value per byte times a power of its place,
taken from running sums, so hashing costs the same for short and long words.
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_ODD = 0x9E3779B97F4A7C15
_PIECE = 1 << 17  # bytes summed at a time; small enough for the processor's cache
_LETTERS = np.arange(256)
_FOLDED = np.where((_LETTERS >= 65) & (_LETTERS <= 90), _LETTERS + 32, _LETTERS)
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)[_FOLDED]

#: True for the bytes of words that end at white space.
NOT_SPACE = ~np.isin(_LETTERS, list(WHITE_SPACE))
#: True for the bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_FOLDED >= 97) & (_FOLDED <= 122) | (_LETTERS >= 48) & (_LETTERS <= 57) | (_LETTERS >= 128)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose low and high bits all depend on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(1 << bits, _ODD, np.uint64)
    down = np.full(1 << bits, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of ``texts`` (bytes): ``first[i]`` to ``first[i + 1]`` are those of text i."""

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray):
        self.buffer = b"\n".join([*texts, b""])
        codes = np.frombuffer(self.buffer, np.uint8)
        inside = np.zeros(len(codes) + 1, np.int8)
        inside[1:] = word_bytes[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, offsets)
        self._codes = codes

    def hashes(self) -> np.ndarray:
        starts, ends, codes = self.starts, self.ends, self._codes
        out = np.empty(len(starts), np.uint64)
        low = 0
        while low < len(starts):
            base = starts[low]
            high = max(low + 1, int(np.searchsorted(ends, base + _PIECE, "right")))
            piece = codes[base : ends[high - 1]]
            up, down = _powers(max(17, int(len(piece)).bit_length()))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_VALUE[piece] * up[: len(piece)], out=sums[1:])
            s = starts[low:high] - base
            out[low:high] = (sums[ends[low:high] - base] - sums[s]) * down[s]
            low = high
        return mixed(out)

    def word(self, i: int) -> bytes:
        return self.buffer[self.starts[i] : self.ends[i]].lower()


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes (null: empty), about ``limit`` bytes a slice and one row at least."""
    for batch in batches:
        whole = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.binary_length(whole).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start), [t or b"" for t in whole.slice(start, end - start).to_pylist()]
            start = end


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with columns replaced, or added at its end."""
    kept = {name: batch.column(name) for name in batch.schema.names}
    return pa.RecordBatch.from_pydict(kept | columns)
