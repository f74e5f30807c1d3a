"""Exact Jaccard join of documents on their word shingles.

Two sets with similarity t differ in at most H = (1 - t) / (1 + t) * (sum of
their sizes) members.  The universe of shingles is cut by hash into segments,
as many as suit a band of set sizes.  At most H segments of two similar sets
differ, so of any H + 1 filled segments of one set, the other has one too.  Each
set is indexed by its H + 1 cheapest segments: those that hold the rarest
shingles, by counts over all documents.  Both sets rank segments alike, so the
cheapest they share is among those of both.  The smallest sets, where H is at
most 1, are indexed whole and with each one member left out.  Sets that meet in
a segment are compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.components import components
from clickscope.llm.storage import stored, stored_by
from clickscope.llm.words import NOT_SPACE, Words, mixed, text_blocks

_COUNT_BITS, _COUNT_ROWS = 18, 64
_SMALL = 6  # sets up to this size differ in one member at most
_WIDTH = 4  # a band's largest size over its smallest
_TURNS, _CENTRES = 2, 4  # comparisons with central sets
_RARE = 8  # sets that may have a rare member
_BRIEF = 8  # numbers of 64 bits in a sketch of fixed length
_FEW = 16  # sets of a segment that are paired in full
_BLOCK = 1 << 20  # bytes of text cut into sets at a time, which takes some forty times as much memory
_PLACE = [pow(0x9E3779B97F4A7C15, k + 2, 1 << 64) for k in range(64)]


class Shingles:
    """The distinct shingles of each text, sorted: ``first[i]`` to ``first[i + 1]`` are those of text i."""

    def __init__(self, texts: list[bytes], size: int):
        words = Words(texts, NOT_SPACE)
        hashes, n = words.hashes(), np.diff(words.first)
        padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
        end = np.repeat(words.first[1:], n)
        at = np.arange(len(hashes))
        sums = np.zeros(len(hashes), np.uint64)
        for k in range(size):
            sums += np.where(at + k < end, padded[k : k + len(hashes)] * np.uint64(_PLACE[k]), np.uint64(0))
        whole = (at + size <= end) | (at == np.repeat(words.first[:-1], n))
        found = mixed(sums[whole])
        first = np.concatenate([[0], np.cumsum(whole)])[words.first]
        for low, high in zip(first, first[1:], strict=False):
            found[low:high].sort()
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        new[first[:-1][first[:-1] < len(found)]] = True
        self.hashes = found[new]
        self.first = np.concatenate([[0], np.cumsum(new)])[first]
        self.sizes = np.diff(self.first)

    def set_ids(self) -> np.ndarray:
        """A 64-bit name for each set; equal sets have equal names."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.hashes))])[self.first]
        return mixed(sums[1:] - sums[:-1] + self.sizes.astype(np.uint64)).view(np.int64)


def _bands(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, largest size) of each size's band."""
    band = np.where(size <= _SMALL, 0, 1 + np.floor(np.log(np.maximum(size, _SMALL + 1) / (_SMALL + 1)) / np.log(_WIDTH) + 1e-9)).astype(np.int64)
    return band, (_SMALL + 1) * _WIDTH**band - 1


@dataclass
class Segments:
    """The filled segments of sets: owner, sum of members, and first position."""

    owner: np.ndarray
    key: np.ndarray
    at: np.ndarray


def segments(sets: Shingles, which: np.ndarray, cuts: np.ndarray) -> Segments:
    """Cut the sets numbered ``which`` into ``cuts`` segments each; a segment is a range of hashes."""
    n = sets.sizes[which]
    member = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(sets.first[which], n)
    hashes, owner = sets.hashes[member], np.repeat(np.arange(len(which)), n)
    segment = (hashes >> np.uint64(32)) * cuts.astype(np.uint64)[owner] >> np.uint64(32)
    new = np.ones(len(hashes), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    sums = np.add.reduceat(mixed(hashes), at) if len(at) else np.zeros(0, np.uint64)
    return Segments(owner[at], sums, np.append(at, len(hashes))), hashes


class Joiner:
    """How sets are indexed for a similarity of at least ``percent`` in a hundred."""

    def __init__(self, percent: int):
        self.percent = percent

    def _roles(self, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(sets, band, largest size, members that may differ) for a set's own band, then for the next if a partner may lie there."""
        band, top = _bands(sizes)
        partner = sizes * 100 // self.percent
        for band_, top_, which in ((band, top, sizes > 0), (band + 1, (top + 1) * _WIDTH - 1, (sizes > 0) & (partner > top))):
            at = np.flatnonzero(which)
            differ = (100 - self.percent) * (sizes + np.minimum(partner, top_)) // (100 + self.percent)
            yield at, band_[at], top_[at], differ[at]

    def levels(self, sets: Shingles) -> dict[int, int]:
        """For each band, how often its segments must be cut in four so that every set fills more than may differ."""
        need: dict[int, int] = {}
        for at, band, top, differ in self._roles(sets.sizes):
            level = 0
            large = band > 0
            at, band, top, differ = at[large], band[large], top[large], differ[large]
            while len(at):
                found, _ = segments(sets, at, _cuts(top, level))
                short = np.bincount(found.owner, minlength=len(at)) <= differ
                for b in np.unique(band):
                    need[int(b)] = max(need.get(int(b), 0), level)
                at, band, top, differ, level = at[short], band[short], top[short], differ[short], level + 1
        return need

    def signatures(self, sets: Shingles, counts: np.ndarray, levels: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(key, set number, commonness) of the segments by which each set is indexed."""
        keys, owners, costs = [], [], []
        for at, band, top, differ in self._roles(sets.sizes):
            small = at[band == 0]
            if len(small):
                found, hashes = segments(sets, small, np.ones(len(small), np.int64))
                n = np.diff(found.at)
                keys += [mixed(found.key), mixed(np.repeat(found.key, n) - mixed(hashes))]
                owners += [small, np.repeat(small, n)]
                costs += [np.zeros(len(small), np.int64), np.zeros(len(hashes), np.int64)]
            large = band > 0
            at, band, top, differ = at[large], band[large], top[large], differ[large]
            if not len(at):
                continue
            level = np.array([levels.get(int(b), 0) for b in band])
            found, hashes = segments(sets, at, _cuts(top, level))
            cost = np.minimum.reduceat(counts[hashes >> np.uint64(64 - _COUNT_BITS)], found.at[:-1]).astype(np.uint64)
            key = mixed(found.key + band[found.owner].astype(np.uint64) * np.uint64(_PLACE[0]))
            rank = np.minimum(cost, np.uint64((1 << 24) - 1)) << np.uint64(40) | key >> np.uint64(24)
            ends = np.searchsorted(found.owner, np.arange(len(at) + 1))
            chosen = []
            for low, high, most in zip(ends, ends[1:], differ, strict=False):
                chosen.append(low + (np.argpartition(rank[low:high], most)[: most + 1] if most + 1 < high - low else np.arange(high - low)))
            chosen = np.concatenate(chosen)
            keys.append(key[chosen])
            owners.append(at[found.owner[chosen]])
            costs.append(cost[chosen].astype(np.int64))
        if not keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(keys), np.concatenate(owners), np.concatenate(costs)


def _cuts(top: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return np.minimum(top * 4**level, (1 << 32) - 1)


def _meetings(keys: np.ndarray, ids: np.ndarray, least: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(key, id), each once, for the keys that at least so many ids have."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
    keys, ids = keys[new[: len(keys)]], ids[new[: len(ids)]]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    size = np.diff(np.append(starts, len(keys)))
    shared = np.repeat(size >= least, size)
    return keys[shared], ids[shared]


_SETS = "doc {kind}, set_id bigint, n bigint, part int, counts binary, levels map<int,int>"


def _describe(docs: DataFrame, shingle: int, joiner: Joiner) -> DataFrame:
    """A row per document with its set's name and size; then, per task, counts of shingles by hash and the levels needed."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return describe_sets(batches, shingle, joiner)

    return docs.mapInArrow(describe, _SETS.format(kind=docs.schema["doc"].dataType.simpleString()))


def describe_sets(batches: Iterator[pa.RecordBatch], shingle: int, joiner: Joiner) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`_describe` for one task's (doc, text)."""
    counts, levels, kind = np.zeros(1 << _COUNT_BITS, np.int32), {}, None
    for batch, texts in text_blocks(batches, "text", _BLOCK):
        sets, kind = Shingles(texts, shingle), batch.schema.field("doc").type
        np.add.at(counts, sets.hashes >> np.uint64(64 - _COUNT_BITS), 1)
        for band, level in joiner.levels(sets).items():
            levels[band] = max(level, levels.get(band, 0))
        yield _set_rows(batch.column("doc"), sets.set_ids(), sets.sizes)
    if kind is not None:
        rows = np.split(counts, _COUNT_ROWS)
        none = pa.nulls(_COUNT_ROWS, pa.int64())
        yield _set_rows(pa.nulls(_COUNT_ROWS, kind), none, none, range(_COUNT_ROWS), [r.tobytes() for r in rows], [levels.items()] * _COUNT_ROWS)


def _set_rows(doc, set_id, n, part=None, counts=None, levels=None) -> pa.RecordBatch:
    none = [None] * len(doc)
    return pa.RecordBatch.from_pydict(
        {
            "doc": doc,
            "set_id": pa.array(set_id, pa.int64()),
            "n": pa.array(n, pa.int64()),
            "part": pa.array(part or none, pa.int32()),
            "counts": pa.array(counts or none, pa.binary()),
            "levels": pa.array([list(x) for x in levels] if levels else none, pa.map_(pa.int32(), pa.int32())),
        }
    )


def _totals(described: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Shingle counts summed over the tasks, and the highest level of each band."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "counts": [total.tobytes()]})

    rows = described.filter("part IS NOT NULL")
    found = sorted(rows.select("part", "counts").groupBy("part").applyInPandas(add, "part int, counts binary").collect())
    levels = rows.filter("part = 0").select(F.explode("levels")).groupBy("key").agg(F.max("value").alias("value")).collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in found]) if found else np.zeros(1 << _COUNT_BITS, np.int64)
    return counts, {r.key: r.value for r in levels}


def _candidates(docs: DataFrame, shingle: int, joiner: Joiner, counts: np.ndarray, levels: dict[int, int], buckets: int, crowd: int) -> DataFrame:
    """(key, set_id), each once: the sets of each segment that several share, and of those whose members are in over ``crowd`` documents."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, levels))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, levels = shared.value
        for _, texts in text_blocks(batches, "text", _BLOCK):
            sets = Shingles(texts, shingle)
            keys, owner, cost = joiner.signatures(sets, counts, levels)
            ids = sets.set_ids()[owner]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            # The sets of a very common segment are spread over more buckets, copies of one set in one bucket.
            crowded = cost > crowd
            bucket[crowded] = buckets + (mixed(keys[crowded] ^ ids[crowded].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, keys, ids = bucket[order], keys[order], ids[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
            ends = [*starts[1:], len(bucket)]
            spans = list(zip(starts, ends, strict=False))
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([int(bucket[s]) for s, _ in spans], pa.int64()),
                    "keys": pa.array([keys[s:e].tobytes() for s, e in spans], pa.binary()),
                    "ids": pa.array([ids[s:e].tobytes() for s, e in spans], pa.binary()),
                }
            )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        spread = rows["bucket"].iloc[0] >= buckets
        keys, ids = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("keys", "ids"))
        keys, ids = _meetings(keys, ids, 1 if spread else 2)  # other buckets hold more sets of spread segments
        return pd.DataFrame({"key": keys, "set_id": ids})

    rows = docs.select("text").mapInArrow(index, "bucket bigint, keys binary, ids binary")
    return stored(rows.groupBy("bucket").applyInPandas(meet, "key bigint, set_id bigint"), "meetings")


def _spelled(texts: DataFrame, shingle: int, sketched: bool) -> DataFrame:
    """(set_id, n, members, brief) of the sets of (set_id, text): their shingles, or else a few bits for each and a sketch of fixed length."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in text_blocks(batches, "text", _BLOCK):
            found = Shingles(own, shingle)
            members = [found.hashes[s:e] for s, e in zip(found.first, found.first[1:], strict=False)]
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": batch.column("set_id"),
                    "n": pa.array(found.sizes, pa.int64()),
                    "members": pa.array([(_sketch(m) if sketched else m).tobytes() for m in members], pa.binary()),
                    "brief": pa.array([_flips(m, _BRIEF * 64).view(np.int64) if sketched else None for m in members], pa.list_(pa.int64())),
                }
            )

    return texts.select("set_id", "text").mapInArrow(spell, "set_id bigint, n bigint, members binary, brief array<bigint>")


def _sketch(members: np.ndarray) -> np.ndarray:
    """Flipped bits, at least 4 a member: a power of two in all."""
    return _flips(members, 1 << max(6, int(4 * len(members) - 1).bit_length()))


def _flips(members: np.ndarray, bits: int) -> np.ndarray:
    """So many bits that each flip for every member with their place; ``bits`` is a power of two."""
    return np.packbits(np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").view(np.uint64)


def _least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """Two sets differ in at least as many members as their sketches differ in bits."""
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _similar(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose sets are similar enough: by size, by sketch, then shingle by shingle."""

    def may_be(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            apart = [_least_difference(*(np.frombuffer(m.as_buffer(), np.uint64) for m in both)) for both in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * np.array(apart, np.int64) <= (100 - percent) * sizes))

    def are(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(m.as_buffer(), np.uint64) for m in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sketches = sketches.drop("brief")
    sketched = pairs.join(sketches.toDF("a", "n_a", "x"), "a").join(sketches.toDF("b", "n_b", "y"), "b")
    likely = stored(sketched.select("a", "b", "n_a", "n_b", "x", "y").mapInArrow(may_be, "a bigint, b bigint"), "likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id").select("doc")
    spelled = stored(_spelled(texts.join(wanted, "doc"), shingle, False).select("set_id", "members"), "members")
    spelled = likely.join(spelled.toDF("a", "x"), "a").join(spelled.toDF("b", "y"), "b")
    return stored(spelled.select("a", "b", "x", "y").mapInArrow(are, "a bigint, b bigint"), "links")


def _apart(met: DataFrame, grouped: DataFrame | None) -> DataFrame:
    """(key, set_id, n, component, shared) of the segments whose sets are in several components; at first each is its own.

    ``shared`` counts the segments in which a set meets others.
    """
    if grouped is None:
        shared = F.count("*").over(Window.partitionBy("set_id"))
        return stored(met.select("key", "set_id", "n", F.col("set_id").alias("component"), shared.alias("shared")), "apart")
    named = met.drop("component").join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("key", "set_id", "n", F.coalesce("component", "set_id").alias("component"), "shared")
    split = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key")
    return stored(named.join(split, "key").select("key", "set_id", "n", "component", "shared"), "apart")


def _sizes_allow(percent: int) -> str:
    """Whether sets of ``n_a`` and ``n_b`` members can be similar at all."""
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"


def _central_pairs(met: DataFrame, turn: int, percent: int) -> DataFrame:
    """The pairs (a, b) of each segment's sets with a few central ones.

    Edited copies of one text resemble that text more than each other.  It meets
    others in more segments than they do, as edits make segments of their own.
    """
    by_hash = [F.xxhash64(F.lit(turn * _CENTRES + k), "set_id") for k in range(_CENTRES)]
    central = F.array(F.max_by("set_id", F.struct("shared", by_hash[0])), *(F.min_by("set_id", h) for h in by_hash[1:]))
    other = met.groupBy("key").agg(F.array_distinct(central).alias("b")).select("key", F.explode("b").alias("b"))
    met = met.drop("shared")
    other = other.join(met.toDF("key", "b", "n_b", "c_b"), ["key", "b"])
    return met.toDF("key", "a", "n_a", "c_a").join(other, "key").filter(f"c_a != c_b AND {_sizes_allow(percent)}").select("a", "b")


def _rare_overlaps(texts: DataFrame, shingle: int, buckets: int) -> DataFrame:
    """(a, b, n): how many rare members two sets of (set_id, text) share; a row with a = b says how many a set has.

    A member is rare if ``_RARE`` of these sets have it at most, so the rows grow with the sets and not with their pairs.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in text_blocks(batches, "text"):
            found = Shingles(own, shingle)
            ids = np.repeat(batch.column("set_id").to_numpy(), found.sizes)
            order = np.argsort(found.hashes, kind="stable")
            hashes = found.hashes[order]
            # One set more than makes a member rare is enough to show that it is common.
            few = np.ones(len(order), bool)
            few[_RARE + 1 :] = hashes[_RARE + 1 :] != hashes[: -_RARE - 1]
            few = np.sort(order[few])
            hashes, ids = found.hashes[few], ids[few]
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            dealt = [(b, np.flatnonzero(bucket == b)) for b in np.unique(bucket).tolist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([b for b, _ in dealt], pa.int64()),
                    "members": pa.array([(hashes[i] >> np.uint64(32)).astype(np.uint32).tobytes() for _, i in dealt], pa.binary()),
                    "ids": pa.array([ids[i].tobytes() for _, i in dealt], pa.binary()),
                }
            )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        members, ids = np.frombuffer(b"".join(rows["members"]), np.uint32), np.frombuffer(b"".join(rows["ids"]), np.int64)
        order = np.argsort(members, kind="stable")
        members, ids = members[order], ids[order]
        starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
        size = np.diff(np.append(starts, len(members)))
        rare = np.repeat(size <= _RARE, size)
        members, ids = members[rare], ids[rare]
        pairs = [(ids, ids)]
        for apart in range(1, _RARE):
            same = (members[apart:] == members[:-apart]) & (ids[apart:] != ids[:-apart])
            x, y = ids[apart:][same], ids[:-apart][same]
            pairs.append((np.minimum(x, y), np.maximum(x, y)))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return pd.DataFrame({"a": a, "b": b}).groupby(["a", "b"]).size().reset_index(name="n")

    dealt = texts.select("set_id", "text").mapInArrow(deal, "bucket bigint, members binary, ids binary")
    counted = dealt.groupBy("bucket").applyInPandas(count, "a bigint, b bigint, n bigint")
    return stored(counted.groupBy("a", "b").agg(F.sum("n").alias("n")), "rare")


def _remaining_pairs(met: DataFrame, sets: DataFrame, sketches: DataFrame, texts: DataFrame, shingle: int, percent: int, buckets: int) -> DataFrame:
    """The pairs (a, b) of sets from different components that meet and may be similar.

    Two sets differ in all the rare members that either has, but for those they
    share.  Pairs that share some are listed with their number.  Any others need
    room for all of them: ``room`` is what a set adds to the difference allowed
    less its rare members, and the rooms of two sets may not add up to less than 0.
    Segments of up to ``_FEW`` sets are paired in full; in larger ones, sets meet
    only those of their own size class and its neighbours, and short sketches part
    most of them.  Of segments with the same sets, as a shared passage makes them,
    one is enough.
    """
    similar_sizes = _sizes_allow(percent)
    segment = met.groupBy("key").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("all"))
    segment = segment.groupBy("sets", "all").agg(F.min("key").alias("key"))
    sized = stored(met.join(segment, "key").select("key", "set_id", "n", "component", "sets"), "sized")
    few = sized.filter(f"sets <= {_FEW}").drop("sets")
    direct = few.toDF("key", "a", "n_a", "c_a").join(few.toDF("key", "b", "n_b", "c_b"), "key")
    direct = direct.filter(f"c_a < c_b AND {similar_sizes}").select("a", "b")
    met = sized.filter(f"sets > {_FEW}")
    left = met.select("set_id", "n", "component").distinct()
    rare = _rare_overlaps(texts.join(left.join(sets, "set_id").select("doc"), "doc"), shingle, buckets)
    own = rare.filter("a = b").select(F.col("a").alias("set_id"), F.col("n").alias("rare"))
    room = F.expr(f"{100 - percent} * n - {100 + percent} * coalesce(rare, 0L)").alias("room")
    left = stored(left.join(own, "set_id", "left").select("set_id", "n", "component", room), "room")

    sharing = rare.filter("a != b").join(left.toDF("a", "n_a", "c_a", "room_a"), "a").join(left.toDF("b", "n_b", "c_b", "room_b"), "b")
    sharing = sharing.filter(f"c_a != c_b AND room_a + room_b + {2 * (100 + percent)} * n >= 0 AND {similar_sizes}").select("a", "b")
    # A class is a little wider than similar sets can differ, so they are in one class or in two that adjoin.
    size_class = F.expr(f"cast(floor(ln(n) / {math.log(100 / percent) + 0.01}) AS int)")
    roomy = met.select("key", "set_id").join(left.join(sketches.select("set_id", "brief"), "set_id").withColumn("class", size_class), "set_id")
    roomy = roomy.select("key", "class", "set_id", "n", "component", "room", "brief")
    other = roomy.filter("room >= 0").withColumn("class", F.explode(F.expr("sequence(class - 1, class + 1)")))
    meeting = roomy.toDF("key", "class", "a", "n_a", "c_a", "room_a", "x").join(other.toDF("key", "class", "b", "n_b", "c_b", "room_b", "y"), ["key", "class"])
    apart = " + ".join(f"bit_count(x[{i}] ^ y[{i}])" for i in range(_BRIEF))
    meeting = meeting.filter(f"c_a != c_b AND room_a + room_b >= 0 AND {similar_sizes} AND {100 + percent} * ({apart}) <= {100 - percent} * (n_a + n_b)")
    return direct.unionByName(sharing).unionByName(meeting.select("a", "b"))


def group_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 75,
    crowd: int = 1_000_000,
) -> DataFrame:
    """(doc, n_shingles, component): documents linked by similar texts, directly or through others.

    A document's set holds its distinct runs of ``shingle`` lower-cased words, or
    all its words as one run if they are fewer.  Sets link when their
    intersection is at least ``percent`` hundredths of their union.  A component
    is named by its least document.  Null and wordless texts have empty sets and
    link with nothing.  Rows with a null id are left out; ids must not repeat.
    """
    joiner = Joiner(percent)
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    described = stored(_describe(docs, shingle, joiner), "sets")
    counts, levels = _totals(described)
    of_doc = described.filter("part IS NULL").select("doc", "set_id", "n")
    sets = stored(of_doc.filter("n > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.first("n").alias("n")), "distinct-sets")

    buckets = int(counts.sum()) // 4_000_000 + 12
    met = _candidates(docs, shingle, joiner, counts, levels, buckets, crowd).join(sets.select("set_id", "n"), "set_id")

    texts = docs.join(met.select("set_id").distinct().join(sets, "set_id").select("set_id", "doc"), "doc")
    texts = stored_by(texts, "texts", "doc", dealt=True)
    sketches = stored(_spelled(texts, shingle, True), "sketches")

    # A few sets of each segment, the same ones in many segments, are compared with all others there; then again, among
    # the components found.  Most sets are in their component by then, and the others are paired by their rare members.
    links, grouped = None, None
    for turn in range(_TURNS + 1):
        met = _apart(met, grouped)
        pairs = _central_pairs(met, turn, percent) if turn < _TURNS else _remaining_pairs(met, sets, sketches, texts, shingle, percent, 4 * buckets)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = _similar(pairs, sets, sketches, texts, shingle, percent)
        links = links.unionByName(found) if links else found
        grouped = components(links)

    # Components so far are named by sets; their least documents name them from here on.
    named = sets.select("set_id", "doc").join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc").alias("least"))
    named = named.join(least, "component").select("set_id", "least")
    return of_doc.join(named, "set_id", "left").select("doc", F.col("n").alias("n_shingles"), F.coalesce("least", "doc").alias("component"))
