"""Prepares a training corpus from the ``documents`` table in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.decontaminate import mark_benchmark_words
from clickscope.llm.lines import drop_shared_lines
from clickscope.llm.mixing import mix_sources
from clickscope.llm.near_copies import group_near_copies
from clickscope.llm.quality import score_quality
from clickscope.llm.queries import GOOD_QUALITY, quality_labels, table
from clickscope.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    texts = table(spark, data_dir, "documents")
    return score_quality(docs, texts, quality_labels(spark, data_dir)).filter(F.col("score") >= GOOD_QUALITY).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that stay in a newer one."""
    cleaned = drop_shared_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    kept = group_near_copies(docs).filter("doc = component").select("doc")
    return docs.join(kept, docs["doc_id"] == kept["doc"], "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return mark_benchmark_words(docs, table(spark, data_dir, "benchmark")).filter(F.size("hits") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture of sources, a row per copy taken, with its output ``shard``."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("shared_lines", remove_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", keep_uncontaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus that all stages make of ``documents``; each stage's result is stored before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
