"""Text quality by a vote of the most similar labelled documents.

Documents are vectors of term weights, brought to few dimensions by a singular
value decomposition of labelled ones.  Terms are runs of four kinds of character
(so that style counts, not the language) and repeats of recent words.  Every
document is compared with every labelled vector, block by block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.words import NOT_SPACE, Words, text_blocks, with_columns

_BITS = 11
_RECENT = 4
TERMS = (1 << _BITS) + _RECENT
_BYTES = np.arange(256)
#: Kinds of character: lower-case and non-ASCII letters, upper case, digits, blanks, line ends, and each other sign by itself.
_KIND = np.where(_BYTES < 128, _BYTES + 8, 1)
_KIND[(_BYTES >= 97) & (_BYTES <= 122)] = 1
_KIND[(_BYTES >= 65) & (_BYTES <= 90)] = 2
_KIND[(_BYTES >= 48) & (_BYTES <= 57)] = 3
_KIND[[9, 32]] = 4
_KIND[[10, 13]] = 5
_KIND = _KIND.astype(np.uint32)


def term_counts(texts: list[bytes]) -> np.ndarray:
    """(texts, TERMS): how often each term occurs."""
    out = np.zeros((len(texts), TERMS), np.float32)
    words = Words(texts, NOT_SPACE)
    hashes = words.hashes()
    kinds = _KIND[np.frombuffer(words.buffer, np.uint8)]
    # A letter after a letter of its kind says little: runs of a kind count as one.
    keep = np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1]))
    runs = kinds[keep]
    key = runs[3:] + runs[2:-1] * np.uint32(0x9E3779B1) + runs[1:-2] * np.uint32(0x85EBCA77) + runs[:-3] * np.uint32(0xC2B2AE3D)
    term = (key * np.uint32(0x27D4EB2F)) >> np.uint32(32 - _BITS)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    of_text = np.searchsorted(keep[: len(term)], offsets)
    for i in range(len(texts)):
        out[i, : 1 << _BITS] = np.bincount(term[of_text[i] : of_text[i + 1]], minlength=1 << _BITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    for back in range(1, _RECENT + 1):
        same = (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
        out[:, (1 << _BITS) + back - 1] = np.bincount(owner[back:][same], minlength=len(texts))
    return out


class NeighbourVote:
    """Labelled vectors in the space of their strongest ``dimensions``."""

    def __init__(self, ids: list, texts: list[bytes], labels: list[int], dimensions: int, neighbours: int):
        self.labels, self.neighbours = np.array(labels, np.float64), min(neighbours, len(texts))
        self.rows: dict = {}
        for row, id_ in enumerate(ids):
            self.rows.setdefault(id_, []).append(row)
        counts = term_counts(texts)
        self.weight = (np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
        weighted = self._weighted(counts)
        values, axes = np.linalg.eigh(weighted.T.astype(np.float64) @ weighted)
        self.axes = axes[:, np.argsort(-values)[:dimensions]].astype(np.float32)
        self.vectors = self._unit(weighted @ self.axes)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return self._unit(np.log1p(counts) * self.weight)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def scores(self, ids: list, texts: list[bytes], block: int = 256) -> np.ndarray:
        """The share of label 1 among each text's neighbours, weighted by similarity; of all labels where none is similar.

        A labelled document has no vote on itself.
        """
        out = np.empty(len(texts))
        for i in range(0, len(texts), block):
            products = self._unit(self._weighted(term_counts(texts[i : i + block])) @ self.axes) @ self.vectors.T
            rest = np.full(len(products), self.labels.mean())
            for text, id_ in enumerate(ids[i : i + block]):
                if own := self.rows.get(id_):
                    products[text, own] = -1
                    others = len(self.labels) - len(own)
                    rest[text] = (self.labels.sum() - self.labels[own].sum()) / others if others else 0.5
            nearest = np.argpartition(-products, self.neighbours - 1, 1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(products, nearest, 1), 0).astype(np.float64) ** 4
            total = weight.sum(1)
            vote = (weight * self.labels[nearest]).sum(1) / np.maximum(total, 1e-12)
            out[i : i + block] = np.where(total > 1e-9, vote, rest)
        return np.clip(out, 0, 1)


def score_quality(
    docs: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_labelled: int = 3000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> DataFrame:
    """``docs`` with ``score``: how likely label 1 is, from 0 to 1, for each whole text.

    ``labels`` holds a 0 or 1 in ``label_col`` for some ids of ``texts``.  The
    first ``max_labelled`` by a hash of the id are learned from; null labels and
    ids without a text are passed over.  Texts that resemble nothing, such as null and empty ones,
    get the mean label; without any labels all get 0.5.  A document's own label
    never enters its score.  A column ``score`` is replaced.
    """
    first = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    first = first.orderBy(F.xxhash64("_id"), "_id", "label").limit(max_labelled)
    labelled = texts.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(first), "_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_id", "text", "label"])
        vote = NeighbourVote(rows["_id"].tolist(), [t.encode() for t in rows["text"]], rows["label"].tolist(), dimensions, neighbours)
        return pd.DataFrame({"model": [pickle.dumps(vote)]})

    # One task learns from the bounded sample; only the small vectors reach the driver.
    found = labelled.groupBy().applyInPandas(learn, "model binary").collect()
    shared = docs.sparkSession.sparkContext.broadcast(bytes(found[0].model) if found else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value) if shared.value else None
        for batch, texts in text_blocks(batches, text_col):
            yield with_columns(batch, score=pa.array(model.scores(batch.column(id_col).to_pylist(), texts) if model else np.full(len(texts), 0.5)))

    docs = docs.drop("score").withColumn("score", F.lit(None).cast("double"))
    return docs.mapInArrow(score, docs.schema)
