"""Fingerprints of documents by context-triggered piecewise hashing.

A hash of the last eight bytes rolls over the text; where it falls below a
threshold, a chunk ends.  The threshold halves with each block size, so the chunks of
one size are cut further at the next smaller one.  A chunk leaves one character, and a
fingerprint is the block size with the characters of all chunks at that size and at
the next: ``size:characters:characters``.  An edit changes the characters of the
chunks it touches and no others, so texts are compared by the edit distance of their
characters at a block size that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.words import mixed, text_blocks

MOST_CHUNKS = 64
_FEW_CHUNKS = 12
_LEAST_LEVEL = 2  # chunks of 4 bytes on average
_WINDOW = 8
_VALUE = np.random.default_rng(8).integers(1 << 16, 1 << 32, 256, np.uint64).astype(np.uint32)
_FACTOR = 0x9E3779B1
#: One character for six bits: A-Z, a-z, 0-9, + and /.
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def rolling_hashes(codes: np.ndarray) -> np.ndarray:
    """For each byte, a hash of it and the seven before it."""
    out = _VALUE[codes]
    for back in (1, 2, 4):
        out[back:] = out[back:] + out[:-back] * np.uint32(pow(_FACTOR, back, 1 << 32))
    return out


def fingerprints(texts: list[bytes]) -> list[str]:
    """One fingerprint per text; the empty text has no chunks."""
    if not texts:
        return []
    gap = b"\0" * (_WINDOW - 1)  # no window reaches into the text before
    hashes = rolling_hashes(np.frombuffer(gap + gap.join([*texts, b""]), np.uint8))
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + len(gap)) - sizes
    # Possible ends of chunks, with the largest block size at which each still counts.
    ends = np.flatnonzero(hashes < np.uint32(1 << (32 - _LEAST_LEVEL)))
    owner = np.searchsorted(starts, ends, "right") - 1
    inside = (owner >= 0) & (ends < (starts + sizes)[owner] - 1)  # a text's last byte ends a chunk in any case
    ends, owner = ends[inside], owner[inside]
    level = 32 - np.frexp(hashes[ends].astype(np.float64))[1]
    counts = np.bincount(owner * 33 + level, minlength=33 * len(texts)).reshape(len(texts), 33)[:, ::-1].cumsum(1)[:, ::-1]
    # By length, a text has 24 to 48 chunks; where repetition leaves it far fewer, smaller blocks are taken.
    size = np.clip(np.ceil(np.log2(np.maximum(sizes, 1) / 48)).astype(np.int64), _LEAST_LEVEL, 31)
    while (few := (size > _LEAST_LEVEL) & (counts[np.arange(len(texts)), size] < _FEW_CHUNKS)).any():
        size -= few
    hashes[(starts + sizes)[:, None] + np.arange(len(gap))] = 0  # gaps belong to no chunk
    fine, coarse = (_signatures(hashes, starts, sizes, ends, owner, level >= least[owner]) for least in (size, size + 1))
    return [f"{s}:{a}:{b}" for s, a, b in zip(size.tolist(), fine, coarse, strict=True)]


def _signatures(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray, owner: np.ndarray, kept: np.ndarray) -> list[str]:
    """A character per chunk of each text; the last of ``MOST_CHUNKS`` takes all that is left."""
    ends, owner = ends[kept], owner[kept]
    first = np.searchsorted(owner, owner)
    early = np.arange(len(owner)) - first < MOST_CHUNKS - 1
    filled = np.flatnonzero(sizes)
    at, owner = np.concatenate([starts[filled], ends[early] + 1]), np.concatenate([filled, owner[early]])
    order = np.argsort(at)
    characters = _characters(np.add.reduceat(hashes, at[order], dtype=np.uint64)) if len(at) else ""
    limits = np.searchsorted(owner[order], np.arange(len(starts) + 1))
    return [characters[a:b] for a, b in zip(limits, limits[1:], strict=False)]


def _characters(sums: np.ndarray) -> str:
    return ALPHABET[(mixed(sums) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def edit_distances(a: list[str], b: list[str]) -> np.ndarray:
    """Levenshtein distances of pairs of texts of up to 64 characters, all pairs at once.

    The bits of a number say where a column of the distance table rises or falls, so one step works out a column.
    """
    one, n = np.uint64(1), len(a)
    size_a, size_b = (np.array([len(t) for t in side]) for side in (a, b))
    codes_a, codes_b = (np.frombuffer("".join(t.ljust(MOST_CHUNKS, "\0") for t in side).encode(), np.uint8).reshape(n, MOST_CHUNKS) for side in (a, b))
    places = np.zeros((n, 128), np.uint64)
    for i in range(int(size_a.max(initial=0))):
        places[np.arange(n), codes_a[:, i]] |= np.where(i < size_a, one << np.uint64(i), np.uint64(0))
    last = np.maximum(size_a - 1, 0).astype(np.uint64)
    rises, falls = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    distance = size_a.copy()
    for j in range(int(size_b.max(initial=0))):
        same = places[np.arange(n), codes_b[:, j]]
        across = same | falls
        same = (((same & rises) + rises) ^ rises) | same
        up, down = falls | ~(same | rises), rises & same
        active = j < size_b
        distance += np.where(active, (up >> last & one).astype(np.int64) - (down >> last & one).astype(np.int64), 0)
        up, down = up << one | one, down << one
        rises, falls = down | ~(across | up), up & across
    return np.where(size_a > 0, distance, size_b)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """From 0 to 1 for each pair of fingerprints; 0 where their block sizes differ by more than one step."""
    out = np.zeros(len(a))
    left, right, pairs = [], [], []
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        size_x, *of_x = x.split(":")
        size_y, *of_y = y.split(":")
        step = int(size_x) - int(size_y)
        if x == y:
            out[i] = 1
        elif abs(step) <= 1:
            left.append(of_x[max(-step, 0)])
            right.append(of_y[max(step, 0)])
            pairs.append(i)
    if pairs:
        longest = np.array([max(len(x), len(y), 1) for x, y in zip(left, right, strict=True)])
        alike = 1 - edit_distances(left, right) / longest
        out[pairs] = np.where([bool(x) and bool(y) for x, y in zip(left, right, strict=True)], alike, 0)
    return out


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column of ``texts`` in its place, under the name given for it.

    Whole texts count; a null one is empty.  Equal texts have equal fingerprints.  Other columns and repeated rows stay.
    """
    kept = [c for c in docs.columns if c not in texts]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c) for c in kept}
            for column, name in texts.items():
                found = [f for _, block in text_blocks(iter([batch]), column, 1 << 20) for f in fingerprints(block)]
                columns[name] = pa.array(found, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = docs.select(*kept).schema
    for name in texts.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(describe, schema)


def alike(a: str, b: str) -> Column:
    """How alike the fingerprints in two columns are, from 0 to 1."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(likeness(x.tolist(), y.tolist()))

    return compare(a, b)


def with_following(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, text, following): each document with the text of the next one by descending id, the last with the first one's.

    Ids are cut into ranges, and the first document of a range also goes to the
    range before, so no task sees more than one range.  A null text is empty and
    rows with a null id are left out.  Rows that share an id follow each other in the order of their texts.
    """
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc").repartitionByRange(ranges, F.desc("doc"))
    heads = sorted((r.head for r in ids.groupBy(F.spark_partition_id()).agg(F.max("doc").alias("head")).collect()), reverse=True)
    if not heads:
        return docs.withColumn("following", F.lit(""))
    before = F.size(F.filter(F.lit(heads), lambda head: head >= F.col("doc"))) - 1
    own = F.struct(before.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(before - 1, F.lit(len(heads))).alias("range"), F.lit(True).alias("guest"))
    placed = docs.withColumn("place", F.explode(F.when(F.array_contains(F.lit(heads), F.col("doc")), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc("doc"), "text")
    return placed.withColumn("following", F.lead("text").over(order)).filter("NOT place.guest").select("doc", "text", "following")
