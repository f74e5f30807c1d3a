"""Removal of lines that many documents share.

Line hashes live in sorted runs arranged in levels.  Documents arrive in
batches, newest first.  A batch's lines are merge-joined with the runs: those
that no run holds form a new run, the others only add to a table of repeats.
When a level is full, its runs are merged into one run of the next level, so a
batch meets few runs however many came before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.storage import stored
from clickscope.llm.words import WHITE_SPACE, text_blocks, with_columns

_KEY = ["high", "low"]


def _line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 16-byte digest per line; None for lines too short to count."""
    out: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        key = line.strip(WHITE_SPACE)
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(doc, high, low): each document's distinct long lines as 128-bit hashes."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            found = [{d for d in _line_digests(t, min_chars) if d} for t in texts]
            halves = np.frombuffer(b"".join(d for own in found for d in own), np.int64).reshape(-1, 2)
            owner = np.repeat(np.arange(len(found)), [len(own) for own in found])
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc").take(pa.array(owner)), "high": halves[:, 0].copy(), "low": halves[:, 1].copy()})

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(keys, f"doc {rows.schema['doc'].dataType.simpleString()}, high bigint, low bigint")


class LineRuns:
    """Sorted runs of (high, low, newest, n_docs), one row per line, bucketed by hash so that joins need not move them."""

    def __init__(self, spark, buckets: int, runs_per_level: int = 3):
        self.spark, self.buckets, self.runs_per_level = spark, buckets, runs_per_level
        self.prefix = f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []
        self.made = 0

    def _write(self, rows: DataFrame) -> str:
        name = f"{self.prefix}_{self.made}"
        self.made += 1
        sorted_rows = rows.repartition(self.buckets, *_KEY).sortWithinPartitions(*_KEY)
        sorted_rows.write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY).format("parquet").saveAsTable(name)
        return name

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        for name in self.names():
            lines = lines.hint("merge").join(self.spark.table(name).select(*_KEY), _KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Store lines that no run holds yet; full levels are merged into the next."""
        carried, level = self._write(lines), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(carried)
            if len(self.levels[level]) < self.runs_per_level:
                return
            merged = self.levels[level]
            carried = self._write(self.rows(merged))
            self.levels[level] = []
            self._drop(merged)
            level += 1

    def rows(self, names: list[str] | None = None) -> DataFrame:
        names = names or self.names()
        out = self.spark.table(names[0])
        for name in names[1:]:
            out = out.unionByName(self.spark.table(name))
        return out

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._drop(self.names())
        self.levels = []


def shared_lines(keys: DataFrame, min_docs: int, batches: int, runs_per_level: int = 3) -> DataFrame:
    """(high, low, newest) of the lines in at least ``min_docs`` documents, from stored ``line_keys``."""
    spark = keys.sparkSession
    # Where batches end is only a matter of their sizes, so some lines are enough to choose it.
    some = sorted(r.doc for r in keys.orderBy(F.xxhash64("doc", *_KEY)).limit(1000).collect())
    bounds = [None, *sorted({some[len(some) * i // batches] for i in range(1, batches) if some}), None]
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), runs_per_level)
    repeats = []
    for low, high in reversed(list(zip(bounds, bounds[1:], strict=False))):
        batch = keys
        if low is not None:
            batch = batch.filter(F.col("doc") > low)
        if high is not None:
            batch = batch.filter(F.col("doc") <= high)
        lines = stored(batch.groupBy(*_KEY).agg(F.max("doc").alias("newest"), F.count("*").alias("n_docs")), "lines")
        known = runs.names()
        if known:
            repeats.append(lines.join(runs.rows().select(*_KEY), _KEY, "left_semi").select(*_KEY, F.col("n_docs").alias("more")))
            repeats[-1] = stored(repeats[-1], "repeats")
        runs.add(runs.unseen(lines))
    found = runs.rows()
    if repeats:
        again = repeats[0]
        for more in repeats[1:]:
            again = again.unionByName(more)
        again = again.groupBy(*_KEY).agg(F.sum("more").alias("more"))
        found = found.join(again, _KEY, "left").withColumn("n_docs", F.col("n_docs") + F.coalesce("more", F.lit(0)))
    shared = stored(found.filter(F.col("n_docs") >= min_docs).select(*_KEY, "newest"), "shared")
    runs.close()
    return shared


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
    batches: int = 4,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for the newest (largest id) of those.

    Lines are compared without outer white space and with A-Z lower-cased; lines
    of fewer than ``min_chars`` code points always stay.  A null text is one
    empty line and becomes an empty text.  A document with a null id keeps all
    its lines and counts for no other.  Rows that repeat an id count once.  The
    columns ``n_lines`` (before) and ``n_dropped`` are added, in place of any of
    these names.
    """
    docs = docs.drop("n_lines", "n_dropped", "_drops")
    keys = stored(line_keys(docs, id_col, text_col, min_chars).distinct(), "line-keys")
    shared = shared_lines(keys, min_docs, batches)
    drops = keys.join(shared, _KEY).filter(F.col("doc") < F.col("newest"))
    drops = drops.groupBy(F.col("doc").alias(id_col)).agg(F.collect_list(F.struct(*_KEY)).alias("_drops"))
    marked = docs.join(drops, id_col, "left").select(*docs.columns, "_drops")

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text_col):
            kept, n_lines, n_dropped = [], [], []
            for text, drops in zip(texts, batch.column("_drops").to_pylist(), strict=True):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if drops:
                    gone = {np.array([d["high"], d["low"]], np.int64).tobytes() for d in drops}
                    lines = [x for x, d in zip(lines, _line_digests(text, min_chars), strict=True) if d not in gone]
                    text = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(text)
            out = with_columns(batch, **{text_col: pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})
            yield out.select([n for n in out.schema.names if n != "_drops"])

    schema = T.StructType([*docs.schema.fields]).add("n_lines", "long").add("n_dropped", "long")
    return marked.mapInArrow(without, schema)
