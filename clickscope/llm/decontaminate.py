"""Search for benchmark passages in documents with many patterns at once.

Patterns are runs of words.  A table of word pairs tells how far a search
position can move on before any pattern can end there; where it can't move,
the hash of the last two words selects the patterns to test, and their words
are compared one by one.  Positions all over a block of documents move in step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.storage import stored
from clickscope.llm.words import ALPHANUMERIC, Words, mixed, text_blocks, with_columns

_TABLE_BITS = 20
_LANE = 256  # words between two positions that start searching
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A key for each word and the one before it."""
    keys = hashes.copy()
    keys[1:] += hashes[:-1] * _MULTIPLIER
    return mixed(keys)


class PatternSearch:
    """Search tables for patterns that all have ``length`` words: (item, hashes of the words, the words)."""

    def __init__(self, length: int, patterns: list[tuple[int, np.ndarray, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        farthest = length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, farthest, np.int64)
        hashes = np.stack([h for _, h, _ in patterns])
        for end in range(self.block - 1, length):
            slots = self._slots(self._keys(hashes, end))
            np.minimum.at(self.shift, slots, length - 1 - end)
        suffixes = self._keys(hashes, length - 1)
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.hashes = suffixes[order], hashes[order]
        self.patterns = [(patterns[i][0], patterns[i][2]) for i in order]

    def _keys(self, hashes: np.ndarray, end: int) -> np.ndarray:
        if self.block == 1:
            return mixed(hashes[:, end])
        return mixed(hashes[:, end] + hashes[:, end - 1] * _MULTIPLIER)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def occurrences(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first word, item) for each occurrence; it may not cross from one text to the next."""
        if len(hashes) < self.length:
            return
        keys = _pair_keys(hashes) if self.block == 2 else mixed(hashes)
        shifts = self.shift[self._slots(keys)]
        at = np.arange(self.length - 1, len(hashes), _LANE)
        stop = np.minimum(at + _LANE, len(hashes))
        ends = []
        while len(at):
            move = shifts[at]
            ends.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(ends)
        low = np.searchsorted(self.suffixes, keys[ends], "left")
        size = np.searchsorted(self.suffixes, keys[ends], "right") - low
        tested = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        starts = np.repeat(ends, size) - self.length + 1
        same = np.ones(len(starts), bool)
        for k in range(self.length):
            same[same] = hashes[starts[same] + k] == self.hashes[tested[same], k]
        starts, tested = starts[same], tested[same]
        text = np.searchsorted(words.first, starts, "right")
        inside = starts + self.length <= words.first[text]
        for start, pattern in zip(starts[inside].tolist(), tested[inside].tolist(), strict=True):
            item, spelled = self.patterns[pattern]
            if all(words.word(start + k) == w for k, w in enumerate(spelled)):
                yield start, item


def build_searches(texts: list[str | None], window: int) -> list[PatternSearch]:
    """Searches for every window of ``window`` words of each text, or for all its words if they are fewer."""
    words = Words([(t or "").encode() for t in texts], ALPHANUMERIC)
    hashes, by_length = words.hashes(), defaultdict(dict)
    for item in range(len(texts)):
        first, last = int(words.first[item]), int(words.first[item + 1])
        length = min(window, last - first)
        for start in range(first, last - length + 1) if length else ():
            spelled = tuple(words.word(i) for i in range(start, start + length))
            by_length[length].setdefault((item, spelled), (item, hashes[start : start + length], list(spelled)))
    return [PatternSearch(length, list(found.values())) for length, found in by_length.items()]


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """(ids, texts) of the benchmark, in blocks of about ``limit`` characters."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if texts and size + len(row[1] or "") > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if texts:
        yield ids, texts


def mark_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (spans of words inside benchmark passages) and ``items`` (ids found, sorted).

    A passage is any ``window`` consecutive words of a benchmark text, or all of
    them if the text has fewer; case and punctuation don't count.  ``hits`` holds
    (start, end) pairs of word numbers, end excluded, merged where they touch.
    Null or wordless texts have no words and no hits; an item with a null id
    marks words but isn't listed.  A benchmark beyond ``block_chars`` characters
    is searched for block by block, so what each task holds stays bounded.
    """
    spans = T.ArrayType(T.ArrayType(T.LongType()))
    added = {"n_words": T.LongType(), "hits": spans, "items": T.ArrayType(T.StringType())}
    out = docs.drop(*added).withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})
    blocks = _item_blocks(benchmark, item_col, item_text_col, block_chars)
    for block, (ids, texts) in enumerate(blocks if benchmark.head(1) else [([], [])]):
        if block:
            out = stored(out, "marked")  # so that a task never holds the tables of two blocks
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))
        out = out.mapInArrow(_marker(shared, text_col, window), out.schema)
    return out


def _marker(shared, text_col: str, window: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        searches = build_searches(texts, window)
        for batch, docs in text_blocks(batches, text_col):
            words = Words(docs, ALPHANUMERIC)
            hashes = words.hashes()
            hits = [[tuple(s) for s in old or ()] for old in batch.column("hits").to_pylist()]
            items = [set(old or ()) for old in batch.column("items").to_pylist()]
            for search in searches:
                for start, item in search.occurrences(words, hashes):
                    doc = int(np.searchsorted(words.first, start, "right")) - 1
                    first = int(words.first[doc])
                    hits[doc].append((start - first, start - first + search.length))
                    if ids[item] is not None:
                        items[doc].add(ids[item])
            yield with_columns(
                batch,
                n_words=pa.array(np.diff(words.first), pa.int64()),
                hits=pa.array([_merged(own) for own in hits], pa.list_(pa.list_(pa.int64()))),
                items=pa.array([sorted(own) for own in items], pa.list_(pa.string())),
            )

    return mark


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out
