"""Each stage of the corpus pipeline, on what the one before it keeps of the sample documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickscope.llm.storage import stored


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The documents and the result of every stage."""
    folder = os.path.join(data_root, "sf0.01")
    found = {"documents": spark.read.parquet(os.path.join(folder, "documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        found[name] = stored(stage(spark, list(found.values())[-1], folder), name)
    return found


def test_all_but_the_last_return_documents(stages):
    columns = stages["documents"].columns
    assert all(frame.columns == columns for name, frame in stages.items() if name != "mixture")
    assert stages["mixture"].columns == [*columns, "shard"]


def test_quality_drops_documents_labelled_bad(spark, stages, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).select("doc_id", "quality")
    kept = stages["documents"].join(labels, "doc_id").join(stages["quality"].select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    right = kept.agg(F.avg(((F.coalesce("kept", F.lit(0)) == F.col("quality"))).cast("int"))).first()[0]
    assert right > 0.9


def test_shared_lines_change_texts_only(stages):
    before, after = stages["quality"], stages["shared_lines"]
    assert before.select("doc_id", "lang", "source").exceptAll(after.select("doc_id", "lang", "source")).isEmpty()
    shorter = before.join(after.select("doc_id", F.col("text").alias("new"), F.col("n_chars").alias("n")), "doc_id")
    assert shorter.filter("length(new) > length(text) OR n != length(new)").isEmpty()
    assert not shorter.filter("length(new) < length(text)").isEmpty()


def test_one_of_each_group_of_near_copies_stays(stages):
    kept = {r.doc_id: r.text for r in stages["near_copies"].collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in kept.items() if (w := (t or "").lower().split())}
    holders: dict[tuple, list[int]] = {}
    for i, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    meeting = {(a, b) for own in holders.values() if len(own) < 50 for a in own for b in own if a < b}
    assert not [1 for a, b in meeting if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert 0 < len(kept) < stages["shared_lines"].count()


def test_benchmark_passages_are_gone_and_the_rest_is_kept(stages):
    dropped = stages["near_copies"].count() - stages["benchmark"].count()
    assert 0 <= dropped < 0.2 * stages["near_copies"].count()
    assert stages["benchmark"].exceptAll(stages["near_copies"]).isEmpty()


def test_mixture_repeats_whole_documents(stages):
    mixed = stages["mixture"]
    assert mixed.drop("shard").distinct().exceptAll(stages["benchmark"]).isEmpty()
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
