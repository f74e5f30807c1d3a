"""Corpus operators on clashing columns, repeated and textual ids, shared openings and empty tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickscope.llm import copies, decontaminate, language, lines, mixing, near_copies, passages, quality, tokens

LINE = "a line that several documents share"


def test_columns_with_the_names_of_helpers_stay(spark):
    names = ["_doc", "_order", "_copy", "_source", "_block", "doc", "number", "key", "high", "content"]
    docs = spark.range(8).selectExpr("id AS doc_id", f"concat('{LINE}\\n', id) AS text", "'s' AS source", *[f"'own' AS {n}" for n in names])
    for result in (lines.drop_shared_lines(docs), mixing.mix_sources(docs)):
        rows = result.collect()
        assert result.columns[: len(docs.columns)] == docs.columns and len(rows) >= 8
        assert all(r[n] == "own" for r in rows for n in names)


def test_shared_lines_with_textual_ids(spark):
    docs = spark.createDataFrame([(f"d{i}", f"{LINE}\n{i}") for i in range(9)] + [("d8", f"{LINE}\n8")], "doc_id string, text string")
    found = {r.doc_id: r.text for r in lines.drop_shared_lines(docs).collect()}
    assert found == {f"d{i}": f"{LINE}\n8" if i == 8 else str(i) for i in range(9)}


def test_mixture_takes_what_each_source_is_due(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('word ', CAST(id % 7 + 1 AS INT)) AS text", "IF(id % 10 = 0, 'small', IF(id % 2 = 0, 'even', NULL)) AS source")
    plan = mixing.plan_mixture(docs).groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.size("draws")).alias("taken"))
    rows = plan.collect()
    assert len(rows) == 3 and all(abs(r.taken - r.target) <= 0.02 * r.target for r in rows)


def test_token_counts_where_an_id_has_several_texts(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one", "one two three", "one two three", "", None]
    cache = os.path.join(scratch, "repeated-ids")
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    assert sorted(r.n_tokens for r in tokens.count_tokens(docs, path, cache_dir=cache).collect()) == [0, 0, 1, 3, 3]
    later = spark.createDataFrame([(2, "one"), (3, "one two three")], "doc_id long, text string")
    assert {r.doc: r.n_tokens for r in tokens.count_tokens(later, path, cache_dir=cache).collect()} == {2: 1, 3: 3}


def test_language_where_all_documents_begin_alike(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).filter("lang IS NOT NULL")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    opening = "this notice stands at the beginning of every document and says nothing of it " * 7
    learned = table.filter(~held).withColumn("text", F.concat(F.lit(opening), "text"))
    found = language.identify_language(table.filter(held), learned)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_a_label_does_not_judge_its_own_document(spark):
    texts = [(i, f"{'Good prose, well put. ' if i % 2 else 'SPAM!! $$ '}{i}" * 5) for i in range(40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = []
    for own in (0, 1):
        labels = spark.createDataFrame([(i, own if i == 3 else i % 2) for i in range(41)], "doc_id long, quality int")
        scores.append({r.doc_id: r.score for r in quality.score_quality(docs, docs, labels).collect()})
    assert scores[0][3] == scores[1][3] and scores[0][5] != scores[1][5]
    assert set(scores[0]) == set(range(42)) and all(0 <= s <= 1 for s in scores[0].values())


def test_operators_on_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    path = os.path.join(scratch, "no-documents.parquet")
    none.write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert copies.find_copies(spark, path).count() == 0
    assert decontaminate.mark_benchmark_words(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert tokens.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert quality.score_quality(none, none, labels).count() == 0
    some = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [r.score for r in quality.score_quality(some, some, labels).collect()] == [0.5]
    assert near_copies.group_near_copies(none).count() == passages.drop_repeated_passages(none).count() == 0


def test_scores_of_odd_texts(spark):
    """Textual ids, clashing columns, null, empty and one very long text; with and without anything learned."""
    from clickscope.llm.scoring import score_texts

    rows = [("a", None, 1, 2), ("b", "", 1, 2), ("c", " x  y\tX ", 1, 2), ("d", "x " * 300_000, 1, 2), (None, "x", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, doc int, score int")
    for training in (F.lit(True), F.lit(None).cast("boolean")):
        got = {r.doc: r.score for r in score_texts(docs, training).collect()}
        assert got.keys() == {"a", "b", "c", "d"} and got["a"] == got["b"] and max(got.values()) <= 0
