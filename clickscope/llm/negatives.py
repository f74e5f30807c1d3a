"""Hard negatives of anchor vectors, by exact integer scores.

Every vector is stored with its angles to a few reference directions.  By the
triangle inequality, the angle between two vectors lies between the difference
and the sum of their angles to any one reference, so the stored angles give an
interval for their cosine and, times both norms, for their score.  Vectors are
stored in the order of their nearest reference and the angle to it, which makes
neighbours in the table neighbours in space: a block of them has one interval with
each anchor, and only blocks whose interval overlaps what the anchor still seeks
are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.storage import new_folder, stored

_EXACT = 2.0**53  # products of norms below this are exact in floating point
_SLACK = 1e-6  # radians; far above the rounding of an angle
_ENTRIES = 1 << 21  # scores worked out at a time
_NO_SCORE = np.iinfo(np.int64).min


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The lists of ``column`` as rows, filled up with zeros, or cut, to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt((rows * rows).sum(1))
    return rows / np.where(norms > 0, norms, 1)[:, None], norms


def far_apart(rows: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` directions among ``rows``, each as far as possible from those before it."""
    units, norms = _directions(rows[np.any(rows != 0, 1)])
    if not len(norms):
        return np.eye(1, rows.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(most, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """(id, label, anchor, codes) with ``norm``, ``angles`` to the references, and the nearest of them as ``near`` and ``angle``."""
    shared = rows.sparkSession.sparkContext.broadcast(references)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            codes = _matrix(batch.column("codes")).astype(np.float64)
            width = max(codes.shape[1], known.shape[1])
            units, norms = _directions(np.pad(codes, ((0, 0), (0, width - codes.shape[1]))))
            angles = np.arccos(np.clip(units @ np.pad(known, ((0, 0), (0, width - known.shape[1]))).T, -1, 1))
            near = angles.argmin(1)
            yield pa.RecordBatch.from_pydict(
                {name: batch.column(name) for name in ("id", "label", "anchor", "codes")}
                | {
                    "norm": norms,
                    "angles": pa.FixedSizeListArray.from_arrays(angles.ravel(), angles.shape[1]).cast(pa.list_(pa.float64())),
                    "near": near.astype(np.int32),
                    "angle": angles[np.arange(len(near)), near],
                }
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(measure, f"{kinds}, norm double, angles array<double>, near int, angle double")


@dataclass
class Anchors:
    """A bounded number of anchors, and the scores that each of their ``seeks`` still looks for."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    low: np.ndarray  # (anchors, seeks)
    high: np.ndarray

    @classmethod
    def read(cls, rows: DataFrame) -> Anchors:
        table = rows.select("id", "label", "codes", "norm", "angles").toArrow().combine_chunks()
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        n = len(table)
        return cls(
            column["id"].to_numpy(zero_copy_only=False),
            column["label"].to_numpy(zero_copy_only=False),
            _matrix(column["codes"]),
            column["norm"].to_numpy(),
            _matrix(column["angles"]),
            np.full((n, 1), _NO_SCORE),
            np.full((n, 1), np.iinfo(np.int64).max),
        )

    def score_bounds(self, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(least, greatest) score that each anchor can have with any vector of a block."""
        low, high = angles.min(0), angles.max(0)
        nearest = np.maximum(np.maximum(self.angles - high, low - self.angles).max(1) - _SLACK, 0)
        farthest = np.minimum(np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(1) + _SLACK, np.pi)
        least, greatest = np.cos(farthest), np.cos(nearest)
        room = 1 + 1e-9 * self.norms * norms.max()
        least = self.norms * least * np.where(least < 0, norms.max(), norms.min()) - room
        greatest = self.norms * greatest * np.where(greatest > 0, norms.max(), norms.min()) + room
        return least, greatest


class Best:
    """The first ``most`` (score, id) of each seek, by score descending, then by id."""

    def __init__(self, most: int):
        self.most, self.parts, self.size = most, [], 0

    def add(self, seek: np.ndarray, score: np.ndarray, ids: np.ndarray) -> bool:
        """Whether so many were added that the worst ones went."""
        self.parts.append((seek, score, ids))
        self.size += len(seek)
        if self.size < _ENTRIES:
            return False
        self.settle()
        return True

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        seek, score, ids = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.lexsort((ids, -score, seek))
        seek, score, ids = seek[order], score[order], ids[order]
        place = np.arange(len(seek)) - np.searchsorted(seek, seek)
        keep = place < self.most
        self.parts = [(seek[keep], score[keep], ids[keep])]
        self.size = int(keep.sum())
        return self.parts[0]

    def worst(self, seeks: int) -> np.ndarray:
        """The last score of each seek that has all it may have."""
        seek, score, _ = self.settle()
        out = np.full(seeks, _NO_SCORE)
        last = np.flatnonzero(np.append(seek[1:] != seek[:-1], True)[: len(seek)])
        full = last[np.bincount(seek, minlength=seeks)[seek[last]] == self.most]
        out[seek[full]] = score[full]
        return out


def _scores(a: np.ndarray, b: np.ndarray, greatest: float) -> np.ndarray:
    if greatest < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search(rows: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """(seek, score, id, rank): for each seek of each anchor, the first ``most`` rows whose score it looks for.

    Seek s of anchor a has the number a * seeks + s.  Each task keeps the best of its own rows; these are then ranked together.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    seeks = anchors.low.shape[1]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        found, low, looked = Best(most), own.low.copy(), 0
        step = max(16, min(1024, _ENTRIES // max(1, len(own.ids))))
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            norms, angles = batch.column("norm").to_numpy(), _matrix(batch.column("angles"))
            codes = _matrix(batch.column("codes"), own.codes.shape[1])
            for start in range(0, len(ids), step):
                at = slice(start, start + step)
                least, greatest = own.score_bounds(norms[at], angles[at])
                near = np.flatnonzero(((greatest[:, None] >= low) & (least[:, None] <= own.high)).any(1))
                if not len(near):
                    continue
                score = _scores(own.codes[near], codes[at], own.norms[near].max() * norms[at].max())
                fits = (own.labels[near][:, None] == labels[at]) == same_label
                fits &= own.ids[near][:, None] != ids[at]
                for s in range(seeks):
                    a, b = np.nonzero(fits & (score >= low[near, s][:, None]) & (score <= own.high[near, s][:, None]))
                    found.add(near[a] * seeks + s, score[a, b], ids[at][b])
                looked += 1
                if looked & (looked - 1) == 0 or looked % 32 == 0:
                    low = np.maximum(own.low, found.worst(low.size).reshape(low.shape))
        seek, score, ids = found.settle()
        for i in range(0, len(seek), 1 << 16):
            at = slice(i, i + (1 << 16))
            yield pa.RecordBatch.from_pydict({"seek": seek[at], "score": score[at], "id": ids[at]})

    kind = rows.schema["id"].dataType.simpleString()
    columns = rows.select("id", "label", "codes", "norm", "angles")
    best = columns.mapInArrow(look, f"seek bigint, score bigint, id {kind}")
    return best.selectExpr("*", "row_number() OVER (PARTITION BY seek ORDER BY score DESC, id) AS rank").filter(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    references: int = 16,
    anchors_at_once: int = 20_000,
) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score) for the rows that ``anchors`` selects.

    A component x counts as ``floor(scale * x)`` and a score is the inner product
    of two vectors; a shorter one counts as filled up with zeros.  Higher scores
    come first, ties by id.  An anchor's positives are its first rows of the same
    label.  Its negatives for a positive are the first rows of another label that
    score from ``least_percent`` to ``most_percent`` hundredths of the positive.

    Ids are whole numbers.  Rows with a null id or label, a null vector, a component
    that is null or not finite, or components so large that scores exceed a long take
    no part.  Repeated rows count each, but rows that share an id are never each
    other's positive or negative.

    All rows are compared with blocks of ``anchors_at_once`` anchors; only such a block travels to the tasks.
    """
    spark = vectors.sparkSession
    codes = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float(2**55 // scale)))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), codes.alias("codes"))
    length = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.filter(length < float(2**62))

    sample = rows.select("codes").orderBy(F.xxhash64("id"), "id").limit(1024).toArrow().column("codes").combine_chunks()
    directions = far_apart(_matrix(sample).astype(np.float64), references)
    placed = with_angles(rows, directions)
    placed = stored(placed.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id").drop("near", "angle"), "vectors")

    chosen = placed.filter("anchor")
    blocks = -(-chosen.count() // anchors_at_once)
    folder = new_folder(spark, "negatives")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"anchor {kind}, positive {kind}, rank int, negative {kind}, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        own = Anchors.read(chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        first = search(placed, own, True, positives).toArrow()
        seek, rank = first["seek"].to_numpy(), first["rank"].to_numpy() - 1
        score = np.zeros((len(own.ids), positives), np.int64)
        score[seek, rank] = first["score"].to_numpy()
        # Scores are whole numbers: the least and the greatest one within the two shares of the positive's.
        own.low, own.high = -(-least_percent * score // 100), most_percent * score // 100
        missing = np.ones(score.shape, bool)
        missing[seek, rank] = False
        own.low[missing], own.high[missing] = 0, -1
        pairs = pa.table({"seek": seek * positives + rank, "anchor": pa.array(own.ids[seek]), "positive": first["id"], "positive_score": first["score"]})
        mined = search(placed, own, False, negatives).withColumnRenamed("id", "negative").withColumnRenamed("score", "negative_score")
        mined = mined.join(F.broadcast(spark.createDataFrame(pairs)), "seek")
        mined.select("anchor", "positive", "rank", "negative", "positive_score", "negative_score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
