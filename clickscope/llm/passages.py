"""Removal of byte passages that an earlier document already holds.

Comparing all suffixes of all documents is split up by anchors: of every 50
bytes, the 20 with the smallest hash.  Equal passages have equal anchors, so they
meet in one bucket.  Anchors whose whole surroundings recur are settled by hash.
Others can only lie in a passage that recurs if the anchor recurs with half of
the other bytes on one side of it.  The surroundings of those that do, lined up
at the anchor, are sorted as in the column-wise construction of a Burrows-Wheeler
transform for many documents: from the last column to the first, one byte per
document is put before its suffix and the order of the suffixes brought up to
date.  Equal passages are then neighbours, told from others by a running hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.storage import stored, stored_by
from clickscope.llm.words import mixed, text_blocks

LENGTH = 50  # bytes in a passage
_GRAM = 20  # bytes in an anchor
_STARTS = LENGTH - _GRAM + 1  # passages that may hold an anchor, by where they start
_AROUND = LENGTH + _STARTS - 1  # bytes around an anchor in which they all lie
_SIDE = (LENGTH - _GRAM) // 2  # every passage has so many bytes before its anchor, or so many after it
_PAD = b"\xff" * LENGTH  # between texts; no UTF-8 text has this byte
_VALUE = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64)
_R = 0x9E3779B97F4A7C15
_CHUNK = 1 << 18


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_R, n, 1 << 64))


def _doubled(single: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` (a power of two) neighbours."""
    width = 1
    while width < size:
        single = single[:-width] * _power(width) + single[width:]
        width *= 2
    return single


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


class Anchors:
    """Anchors of padded texts: ``at`` (position), ``gram`` (hash), ``around`` (hash of the surroundings), ``owner``."""

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(_PAD + b"".join(part for t in texts for part in (t, _PAD)), np.uint8)
        self.first = LENGTH + np.cumsum([0, *(len(t) + LENGTH for t in texts)])
        found = [self._chunk(low) for low in range(0, len(self.buffer), _CHUNK)]
        self.at, self.gram, self.around = (np.concatenate([f[i] for f in found]) for i in range(3))
        self.owner = np.searchsorted(self.first, self.at, "right") - 1

    def _chunk(self, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        base = max(0, low - _STARTS)
        part = self.buffer[base : low + _CHUNK + _AROUND + _GRAM]
        none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if len(part) < _AROUND:
            return none
        four = _doubled(_VALUE[part], 4)
        sixteen = four[:-12] * _power(12) + four[4:-8] * _power(8) + four[8:-4] * _power(4) + four[12:]
        grams = mixed(sixteen[:-4] * _power(4) + four[16:]) | np.uint64(1)
        least = _slide(grams, _STARTS, np.minimum)  # by the start of the passage
        pads = np.concatenate([[0], np.cumsum(part == 255)])
        least = np.where(pads[LENGTH : LENGTH + len(least)] == pads[: len(least)], least, np.uint64(0))
        reach = _slide(np.concatenate([np.zeros(_STARTS - 1, np.uint64), least]), _STARTS, np.maximum)
        at = np.flatnonzero(reach == grams[: len(reach)])
        at = at[(at + base >= low) & (at + base < low + _CHUNK)]
        gram = grams[at]
        start = at + base - (_STARTS - 1)
        around = np.zeros(len(at), np.uint64)
        for k in range(0, _AROUND, 16):
            around = mixed(around * _power(3) + self._sixteen(start + k))
        return at + base, gram, around

    def _sixteen(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the 16 bytes at each start, read as two numbers."""
        eight = np.lib.stride_tricks.sliding_window_view(self.buffer, 16)[starts]
        halves = np.ascontiguousarray(eight).view(np.uint64)
        return mixed(mixed(halves[:, 0] + np.uint64(_R)) + halves[:, 1])

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each anchor with the ``_SIDE`` bytes before it, and with those after it."""
        # The 16 bytes hashed at a time hold one byte of the anchor, too.
        before, after = self._sixteen(self.at - _SIDE), self._sixteen(self.at + _GRAM - 1)
        return tuple((mixed(side + self.gram * np.uint64(_R)) >> np.uint64(32)).astype(np.uint32) for side in (before, after))

    def pieces(self, which: np.ndarray) -> np.ndarray:
        """(anchors, _AROUND) bytes around the anchors numbered ``which``."""
        return np.lib.stride_tricks.sliding_window_view(self.buffer, _AROUND)[self.at[which] - (_STARTS - 1)]


def recurring_starts(pieces: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each piece, a bit for each start of a passage that a smaller document has at the same place."""
    columns = np.ascontiguousarray(pieces.T)
    order = np.argsort(columns[-1], kind="stable")
    # No passage starts in the last columns, so these are put before the suffixes in twos.
    for column in range(_AROUND - 3, _STARTS - 1, -2):
        symbols = columns[column].astype(np.uint16) << 8 | columns[column + 1]
        order = order[np.argsort(symbols[order], kind="stable")]
    passage = np.zeros(len(docs), np.uint64)  # hash of the passage from the current column on
    for column in range(_AROUND - 1, _STARTS - 1, -1):
        passage = passage * np.uint64(_R) + _VALUE[columns[column]]
    out = np.zeros(len(docs), np.int64)
    for column in range(_STARTS - 1, -1, -1):
        order = order[np.argsort(columns[column][order], kind="stable")]
        passage = passage * np.uint64(_R) + _VALUE[columns[column]]
        if column + LENGTH < _AROUND:
            passage -= _VALUE[columns[column + LENGTH]] * _power(LENGTH)
        own, doc = passage[order], docs[order]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        least = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(own)))) if len(own) else doc
        out[order[doc > least]] |= 1 << column
    return out


def _deal(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for low, high in zip(starts, [*starts[1:], len(order)], strict=False):
        yield int(bucket[order[low]]), order[low:high]


def anchor_rows(texts: list[bytes], ids: np.ndarray, buckets: int) -> pa.RecordBatch:
    """(bucket, before, after, around, docs): the anchors of the texts by bucket, with the hashes of what is beside and around them."""
    found = Anchors(texts)
    values = (*found.sides(), found.around, ids[found.owner])
    out = [(b, *(x[i].tobytes() for x in values)) for b, i in _deal(found.gram, buckets)]
    return pa.RecordBatch.from_pydict({name: pa.array([row[k] for row in out], pa.binary() if k else pa.int64()) for k, name in enumerate(["bucket", "before", "after", "around", "docs"])})


def _recurs(keys: np.ndarray) -> np.ndarray:
    """Whether each key is there more than once."""
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    out = np.zeros(len(keys), bool)
    out[order[same]] = out[order[same + 1]] = True
    return out


def settle_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Per document, the surroundings that a smaller one has, and those to compare by their bytes."""
    around = np.frombuffer(b"".join(rows["around"]), np.uint64)
    before, after = (np.frombuffer(b"".join(rows[side]), np.uint32) for side in ("before", "after"))
    docs = np.frombuffer(b"".join(rows["docs"]), np.int64)
    order = np.lexsort((docs, around))
    around, docs = around[order], docs[order]
    new = np.append(True, around[1:] != around[:-1])
    kind = np.cumsum(new) - 1
    settled = docs > docs[new][kind]
    open_ = ~settled & (_recurs(before[order[new]]) | _recurs(after[order[new]]))[kind]
    of_doc = np.lexsort((around, docs))
    of_doc = of_doc[(settled | open_)[of_doc]]
    docs, around, settled = docs[of_doc], around[of_doc], settled[of_doc]
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    spans = list(zip(starts, [*starts[1:], len(docs)], strict=False))
    return pd.DataFrame(
        {
            "doc": docs[starts],
            "settled": [around[a:b][settled[a:b]].tobytes() for a, b in spans],
            "open": [around[a:b][~settled[a:b]].tobytes() for a, b in spans],
        }
    )


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Per document, (anchor position, bits) of passages that recur."""
    n = rows["at"].map(len).to_numpy() // 8
    docs = np.repeat(rows["doc"].to_numpy(np.int64), n)
    at = np.frombuffer(b"".join(rows["at"]), np.int64)
    pieces = np.frombuffer(b"".join(rows["pieces"]), np.uint8).reshape(-1, _AROUND)
    bits = recurring_starts(pieces, docs)
    found = np.flatnonzero(bits)
    found = found[np.argsort(docs[found], kind="stable")]
    own, pairs = docs[found], np.stack([at[found], bits[found]], 1)
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
    return pd.DataFrame({"doc": own[starts], "found": [pairs[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(own)], strict=False)]})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    A byte goes if it lies in any ``LENGTH`` bytes that also occur in a document
    with a smaller id; overlaps count, and all is judged on the texts as they
    came.  ``kept`` holds the other bytes and may cut characters in two.  A null
    text is empty.  Ids are integers and don't repeat; rows with a null id are
    left out.
    """
    spark = docs.sparkSession
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = stored_by(rows, "texts", "doc")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size) // 30_000_000 + 12

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in text_blocks(batches, "text"):
            yield anchor_rows(own, batch.column("doc").to_numpy(), buckets)

    judged = texts.mapInArrow(anchors, "bucket bigint, before binary, after binary, around binary, docs binary")
    judged = stored(judged.groupBy("bucket").applyInPandas(settle_anchors, "doc bigint, settled binary, open binary"), "anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in text_blocks(batches, "text"):
            found, ids, out = Anchors(own), batch.column("doc").to_pylist(), []
            wanted = _listed(found, batch.column("open").to_pylist())
            for b, i in _deal(found.gram[wanted], buckets):
                i = wanted[i]
                i = i[np.argsort(found.owner[i], kind="stable")]
                ends = np.flatnonzero(np.append(np.diff(found.owner[i]) != 0, True)) + 1
                for low, high in zip([0, *ends[:-1]], ends, strict=True):
                    one, doc = i[low:high], found.owner[i[low]]
                    out.append((b, ids[doc], (found.at[one] - found.first[doc]).tobytes(), found.pieces(one).tobytes()))
            yield pa.RecordBatch.from_pydict({name: pa.array([row[k] for row in out], kind) for k, (name, kind) in enumerate([("bucket", pa.int64()), ("doc", pa.int64()), ("at", pa.binary()), ("pieces", pa.binary())])})

    unsettled = judged.filter("octet_length(open) > 0").groupBy("doc").agg(F.collect_list("open").alias("open"))
    pieces = texts.join(unsettled, "doc").mapInArrow(cut, "bucket bigint, doc bigint, at binary, pieces binary")
    compared = stored(pieces.groupBy("bucket").applyInPandas(_compare, "doc bigint, found binary"), "compared")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in text_blocks(batches, "text"):
            settled, found = batch.column("settled").to_pylist(), batch.column("found").to_pylist()
            covered = _covered(own, settled, found)
            spans = [int(np.count_nonzero(np.diff(c.astype(np.int8), prepend=0) == 1)) for c in covered]
            kept = [t if not n else np.frombuffer(t, np.uint8)[~c].tobytes() for t, c, n in zip(own, covered, spans, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "n_bytes": pa.array([len(t) for t in own], pa.int64()),
                    "n_removed": pa.array([len(t) - len(k) for t, k in zip(own, kept, strict=True)], pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    settled = judged.filter("octet_length(settled) > 0").groupBy("doc").agg(F.collect_list("settled").alias("settled"))
    compared = compared.groupBy("doc").agg(F.collect_list("found").alias("found"))
    marked = texts.join(settled, "doc", "left").join(compared, "doc", "left")
    return marked.mapInArrow(remove, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _listed(found: Anchors, lists: list[list[bytes] | None]) -> np.ndarray:
    """Numbers of the anchors whose surroundings are in their document's list."""
    limits = np.searchsorted(found.owner, np.arange(len(lists) + 1))
    out = [low + np.flatnonzero(np.isin(found.around[low:high], np.frombuffer(b"".join(own), np.uint64))) for own, low, high in zip(lists, limits, limits[1:], strict=False) if own]
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _covered(texts: list[bytes], settled: list[list[bytes] | None], found: list[list[bytes] | None]) -> list[np.ndarray]:
    """For each text, which bytes lie in a passage that recurs."""
    marked = [i for i, own in enumerate(settled) if own]
    anchors = Anchors([texts[i] for i in marked])
    listed = _listed(anchors, [settled[i] for i in marked])
    limits = np.searchsorted(anchors.owner[listed], np.arange(len(marked) + 1))
    out = []
    for i, text in enumerate(texts):
        starts = [np.zeros(0, np.int64)]
        if settled[i]:
            k = int(np.searchsorted(marked, i))
            at = anchors.at[listed[limits[k] : limits[k + 1]]] - anchors.first[k]
            starts.append((at[:, None] - np.arange(_STARTS)).ravel())
        if found[i]:
            at, bits = np.frombuffer(b"".join(found[i]), np.int64).reshape(-1, 2).T
            piece, column = np.nonzero(bits[:, None] >> np.arange(_STARTS) & 1)
            starts.append(at[piece] - (_STARTS - 1) + column)
        starts = np.concatenate(starts)
        starts = starts[(starts >= 0) & (starts <= len(text) - LENGTH)]
        change = np.bincount(starts, minlength=len(text) + 1)[: len(text) + 1] - np.bincount(starts + LENGTH, minlength=len(text) + 1)[: len(text) + 1]
        out.append(np.cumsum(change[:-1]) > 0)
    return out
