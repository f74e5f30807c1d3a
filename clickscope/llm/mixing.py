"""Mixtures of sources in target proportions, dealt over output shards.

Each source is cut into blocks by a hash of the document ids.  A source's quota
is a number of block draws: whole passes over its blocks, then the first blocks
of a last pass, in a permuted order.  The draws of all sources are split over
the shards by a binary tree: each node gives its left half a multivariate
hypergeometric share, so every quota is met exactly and each shard looks like a
random sample of the mixture.  Inside a shard, rows are put in random order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Target size per source: ``share`` of all sizes by weight, none above ``most`` times its source's size.

    Sources take the weights in turn, ordered by code point with null last.
    What a source can't take is shared out again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), list(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def split_draws(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Draws per shard and source: rows of a (shards, sources) table whose columns sum to ``quotas``."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        low, high, have = nodes.pop()
        if high - low == 1:
            out[low] = have
            continue
        middle = (low + high) // 2
        take = int(have.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, take, method="marginals")
        nodes += [(low, middle, left), (middle, high, have - left)]
    return out


def _hash(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def plan_mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    blocks: int = 1024,
    shards: int = 64,
    seed: int = 7,
) -> DataFrame:
    """(doc, source, size, source_size, target, draws): ``draws`` lists the shards that get a copy of the document.

    Size counts words.  A document is drawn at most ``ceil(most)`` times, and a
    source's draws come as near its target as whole blocks allow (a block is
    about a 1/``blocks`` part of its source).  Reruns give the same plan.  Null
    and wordless texts have size 0 and are drawn like others.  A source without
    words gets no draws.  Per source, the driver holds one row and one number
    for each shard.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stored(rows.withColumn("block", F.pmod(_hash(seed, "doc"), F.lit(blocks)).cast("int")), "sizes")
    by_block = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn("place", _hash(seed + 1, "source", "block"))
    totals = {r.source: r.words for r in by_block.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(totals, weights, share, most)
    per_source = spark.createDataFrame([(s, totals[s], float(targets[s])) for s in totals], "source string, source_size long, target double")

    # Draws in order: all blocks of pass 0, then those of pass 1, ... as far as the target reaches.
    # One block more may follow, the one that brings the source closest to its target.
    of_source = Window.partitionBy("source")
    in_order = of_source.orderBy("pass", "place", "block")
    draws = by_block.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1)))).withColumn("reach", F.sum("words").over(in_order))
    draws = draws.join(F.broadcast(per_source), draws["source"].eqNullSafe(per_source["source"])).drop(per_source["source"])
    draws = draws.filter("source_size > 0").withColumn("within", F.col("reach") <= F.col("target"))
    gap = F.col("target") - F.coalesce(F.max(F.when(F.col("within"), F.col("reach"))).over(of_source), F.lit(0))
    draws = draws.withColumn("gap", gap).withColumn("miss", F.when(~F.col("within"), F.abs(F.col("gap") - F.col("words"))))
    last = F.min(F.struct("miss", "pass", "place", "block")).over(Window.partitionBy("source", "within"))
    draws = draws.withColumn("last", last).filter("within OR miss < gap AND last = struct(miss, pass, place, block)")
    draws = stored(draws.withColumn("draw", F.row_number().over(in_order) - 1), "draws")

    quotas = draws.groupBy("source").count().collect()
    counts = split_draws(np.array([r["count"] for r in quotas], np.int64), shards, seed) if quotas else np.zeros((shards, 0), np.int64)
    ends = spark.createDataFrame([(r["source"], np.cumsum(counts[:, i]).tolist()) for i, r in enumerate(quotas)], "source string, ends array<long>")
    dealt = draws.join(F.broadcast(ends), draws["source"].eqNullSafe(ends["source"])).drop(ends["source"])
    dealt = dealt.withColumn("shard", F.expr("size(filter(ends, e -> e <= draw))"))
    taken = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("draws"))
    taken = taken.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "draws")

    planned = rows.join(F.broadcast(per_source), rows["source"].eqNullSafe(per_source["source"])).drop(per_source["source"])
    planned = planned.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
    return planned.select("doc", "source", "size", "source_size", "target", F.coalesce("draws", F.array().cast("array<int>")).alias("draws"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mixture itself: each drawn copy of a document as a row with its ``shard``, shuffled inside the shard.

    The rows come sorted by shard and random order; a shard may span several files.
    """
    plan = plan_mixture(docs, id_col, text_col, source_col, seed=seed, **options)
    copies = plan.select(F.col("doc").alias(id_col), F.posexplode("draws").alias("copy", "number"))
    copies = copies.select(id_col, F.struct("number", "copy").alias("shard"))
    docs = docs.drop("shard")
    drawn = docs.join(copies, id_col).select(*docs.columns, "shard")
    order = "shard.number", _hash(seed + 2, id_col, "shard.copy")
    return drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("shard", F.col("shard.number"))
