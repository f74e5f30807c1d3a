"""Token counts with a cache of what has been counted before.

The cache is a Parquet table of (content, n_tokens) per tokenizer version, where
``content`` is a digest of the text and the version a digest of the tokenizer
file.  Only distinct texts that the cache lacks are encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.storage import new_folder, stored
from clickscope.llm.words import text_blocks

_CACHE = "content binary, n_tokens bigint"


def load_counter(name: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function counting the tokens of texts, for the file called ``name`` with the bytes ``model``."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _cached(spark: SparkSession, folder: str) -> DataFrame:
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(folder)
    return spark.read.schema(_CACHE).parquet(folder).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", cache_dir: str | None = None) -> DataFrame:
    """(doc, n_bytes, n_tokens) for each row of ``docs``, whole texts, without added special tokens.

    ``tokenizer`` is the path of a .json or .model file that the driver can
    read.  ``cache_dir`` is a shared folder to keep counts in between runs;
    without it each run starts with an empty cache.  A null text counts as
    empty, with 0 tokens.  Rows with a null id are left out; rows may repeat.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = file.read()
    folder = f"{(cache_dir or new_folder(spark, 'token-counts')).rstrip('/')}/{hashlib.sha256(model).hexdigest()}"
    shared = spark.sparkContext.broadcast((os.path.basename(tokenizer), model))

    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    content = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    keyed = stored(docs.select("doc", content.alias("content"), F.octet_length("text").cast("long").alias("n_bytes")), "contents")
    misses = keyed.join(_cached(spark, folder), "content", "left_anti").groupBy("content").agg(F.min("doc").alias("doc"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(*shared.value)
        for batch, _ in text_blocks(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_pydict({"content": batch.column("content"), "n_tokens": pa.array(count(batch.column("text").to_pylist()), pa.int64())})

    # Where an id repeats with different texts, only the one that was missed has its digest.
    docs.withColumn("content", content).join(misses, ["doc", "content"]).select("content", "text").mapInArrow(encode, _CACHE).write.mode("append").parquet(folder)
    return keyed.join(_cached(spark, folder), "content").select("doc", "n_bytes", "n_tokens")
