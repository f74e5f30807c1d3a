"""Corpus reports over the ``documents`` table of a folder, with production parameters.

Each function takes (spark, data_dir) and covers every row and whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.alignment import align_tokens, rate_links
from clickscope.llm.copies import find_copies
from clickscope.llm.decontaminate import mark_benchmark_words
from clickscope.llm.fingerprints import alike, with_fingerprints, with_following
from clickscope.llm.language import identify_language
from clickscope.llm.lines import drop_shared_lines
from clickscope.llm.mixing import plan_mixture
from clickscope.llm.near_copies import group_near_copies
from clickscope.llm.negatives import mine_hard_negatives
from clickscope.llm.passages import drop_repeated_passages
from clickscope.llm.quality import score_quality
from clickscope.llm.scoring import score_texts
from clickscope.llm.storage import stored
from clickscope.llm.tokens import count_tokens

TOKEN_LIMIT = 1024
GOOD_QUALITY = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, quality) of the labelled documents outside the held-out fold."""
    return table(spark, data_dir, "labels").select("doc_id", "quality").filter(fold(4) != 2)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left in each document after those that at least 3 documents share stay in the newest only."""
    cleaned = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of the sources takes from each document."""
    plan = plan_mixture(table(spark, data_dir, "documents"))
    return plan.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the first one with the same text but for white space."""
    found = find_copies(spark, f"{data_dir}/documents.parquet")
    return found.select(F.col("id").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"), (F.col("id") == F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    marked = mark_benchmark_words(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    marked = marked.withColumn("n_hit", n_hit)
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on runs of five words."""
    found = group_near_copies(table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    counted = count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(F.col("doc").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    predicted = identify_language(docs.select("doc_id", "text"), docs.filter(fold(4) != 2))
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, docs, quality_labels(spark, data_dir))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left in each document without the 50-byte passages that an earlier document holds."""
    cleaned = drop_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document under a context model and under word frequencies."""
    docs = table(spark, data_dir, "documents")
    scored = score_texts(docs, fold(5) != 1).withColumnRenamed("doc", "doc_id")
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited version and to that of the next document.

    The edited version ends in the beginning of the next document instead of its own last third.
    """
    docs = with_following(table(spark, data_dir, "documents"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.left("text", F.length("text") - third), F.left("following", third))
    docs = docs.select("doc", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "following")
    docs = docs.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    found = with_fingerprints(docs, {"text": "fingerprint", "edited": "edited_fingerprint", "following": "next_fingerprint"})
    near = [alike("fingerprint", "edited_fingerprint").alias("near_edited"), alike("fingerprint", "next_fingerprint").alias("near_next")]
    return found.select(F.col("doc").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *near)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where every seventh has a wrong label."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    mined = mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
    ids = [F.col(c).alias(f"{c}_id") for c in ("anchor", "positive")]
    return mined.select(*ids, "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up over each document, and how common their links are in all documents."""
    models = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(table(spark, data_dir, "documents"), *models)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rated = rate_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return rated.select(F.col("doc").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
