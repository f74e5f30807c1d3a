"""Exact deduplication of a stream of documents.

Structured Streaming keeps one state row per content digest on the executors'
disks, without expiry: the smallest document id, the file that holds it and the
number of documents.  A digest met again is a hit, and the full texts of hits
are compared before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.storage import new_folder, stored

#: State lies on disk, and many small states don't reserve space ahead.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def one_space(text: Column) -> Column:
    """``text`` with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remember_digests(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    batch_bytes: int = 1 << 36,
) -> DataFrame:
    """(digest, first, first_file, n): the state after every Parquet file at ``path`` has streamed in.

    Call it again with the same ``checkpoint`` to take in files added since; a batch holds about ``batch_bytes``.
    ``path`` may name a folder or one file.
    """
    schema = spark.read.parquet(path).schema
    files = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")
    rows = files.select(F.col(id_col).alias("id"), digest(one_space(F.col(text_col))).alias("digest"), F.col("_metadata.file_path").alias("file"))
    state = rows.groupBy("digest").agg(F.min(F.struct("id", "file")).alias("first"), F.count("*").alias("n"))
    with _state_on_disk(spark):
        query = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        found = spark.read.format("statestore").load(checkpoint)
        found = found.select("key.digest", F.col("value.min.id").alias("first"), F.col("value.min.file").alias("first_file"), F.col("value.count").alias("n"))
        return stored(found, "digests")


def find_copies(
    spark: SparkSession,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    checkpoint: str | None = None,
) -> DataFrame:
    """(id, digest, keep, n, keep_file): for each document, the smallest id with an equal text and how many have it.

    Texts are equal when they differ in white space only; a null text equals an
    empty one.  ``keep_file`` is the file in which the document ``keep`` lies.
    Ids must be unique and not null.
    """
    state = remember_digests(spark, path, checkpoint or new_folder(spark, "copies"), id_col, text_col, digest)
    texts = spark.read.parquet(path).select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("text"))
    linked = texts.select("id", digest(F.col("text")).alias("digest")).join(state, "digest")
    linked = stored(linked.select("id", "digest", F.col("first").alias("keep"), "n", F.col("first_file").alias("keep_file")), "linked")

    hits = linked.filter("n > 1").select("id", "digest", "keep").join(texts, "id")
    firsts = hits.filter("id = keep").select("keep", F.col("text").alias("first_text"))
    differing = stored(hits.join(firsts, "keep").filter("text != first_text").select("id", "digest", "keep", "text"), "differing")
    if differing.isEmpty():
        return linked

    # Different texts with one digest: they leave the group and form their own.
    same = Window.partitionBy("digest", "text")
    own = differing.select("id", F.min("id").over(same).alias("own"), F.count("*").over(same).alias("own_n"))
    left = differing.groupBy("keep").agg(F.count("*").alias("gone"))
    split = linked.join(own, "id", "left").join(left, "keep", "left")
    split = split.select(
        "id",
        "digest",
        F.coalesce("own", "keep").alias("keep"),
        F.coalesce("own_n", F.col("n") - F.coalesce("gone", F.lit(0))).alias("n"),
    )
    files = spark.read.parquet(path).select(F.col(id_col).alias("keep"), F.col("_metadata.file_path").alias("keep_file"))
    return split.join(files, "keep").select("id", "digest", "keep", "n", "keep_file")
