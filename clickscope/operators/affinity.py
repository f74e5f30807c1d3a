"""Categories that are clicked together, and what to recommend from them.

Pairs are counted over sets of categories (those of a session or of a user).
A large set is cut into parts and each pair of parts is counted on its own, so
one very long session is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_SIZE = 64
_CELLS = 1 << 21  # scores worked out at a time


def pair_counts(sets: DataFrame, column: str, part_size: int = PART_SIZE) -> DataFrame:
    """(a, b, n): in how many rows of ``sets`` both a and b occur, for a < b.

    ``column`` holds arrays without repeats, in ascending order.
    """
    sets = sets.selectExpr(f"{column} AS _set").where("size(_set) >= 2")
    small = sets.where(f"size(_set) <= {part_size}").selectExpr("_set AS _x", "_set AS _y")
    parts = f"transform(sequence(1, size(_set), {part_size}), i -> slice(_set, i, {part_size}))"
    pairs = "flatten(transform(_parts, (x, i) -> transform(slice(_parts, i + 1, size(_parts)), y -> struct(x AS _x, y AS _y))))"
    large = sets.where(f"size(_set) > {part_size}").selectExpr(f"{parts} AS _parts").selectExpr(f"inline({pairs})")
    spread = large.repartition(F.hash("_x", "_y", F.monotonically_increasing_id()))
    both = small.unionByName(spread).selectExpr("_y", "explode(_x) AS a").selectExpr("a", "explode(filter(_y, y -> y > a)) AS b")
    return both.groupBy("a", "b").agg(F.expr("count(1) AS n"))


def category_sizes(sets: DataFrame, column: str) -> DataFrame:
    """(category_id, n): in how many rows of ``sets`` each category occurs."""
    return sets.selectExpr(f"explode({column}) AS category_id").groupBy("category_id").agg(F.expr("count(1) AS n"))


def related_categories(sessions: DataFrame, k: int = 10) -> DataFrame:
    """For each category, the ``k`` others most similar to it by the sessions that clicked them.

    Similarity is the number of sessions that clicked both over those that
    clicked either; ties go to the smaller id.  ``sessions`` are session summaries.
    """
    pairs = pair_counts(sessions, "click_category_ids")
    sizes = category_sizes(sessions, "click_category_ids")
    sized = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    similar = sized.selectExpr("a", "b", "n AS both_sessions", "n / (n_a + n_b - n) AS similarity")
    ways = similar.selectExpr(
        "both_sessions", "similarity", "inline(array(struct(a AS category_id, b AS related_category_id), struct(b AS category_id, a AS related_category_id)))"
    )
    order = "PARTITION BY category_id ORDER BY similarity DESC, related_category_id"
    ranked = ways.selectExpr("*", f"CAST(row_number() OVER ({order}) AS INT) AS rank").where(f"rank <= {int(k)}")
    return ranked.select("category_id", "rank", "related_category_id", "both_sessions", "similarity")


class Chances(NamedTuple):
    """All categories in ascending order: their place by users who clicked them, the small score for
    that, and their partners, of which ``first[i]`` to ``first[i + 1]`` are those of category i."""

    categories: np.ndarray
    place: np.ndarray
    popularity: np.ndarray
    first: np.ndarray
    partner: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, sizes: pa.Table, partners: pa.Table) -> Chances:
        """From (category_id, n) and (category_id, other, chance)."""
        sizes, partners = sizes.sort_by("category_id"), partners.sort_by([("category_id", "ascending"), ("other", "ascending")])
        categories, n = sizes["category_id"].to_numpy(), sizes["n"].to_numpy()
        place = np.empty(len(n), np.int64)
        place[np.argsort(-n, kind="stable")] = np.arange(1, len(n) + 1)
        first = np.searchsorted(partners["category_id"].to_numpy(), categories)
        other = np.searchsorted(categories, partners["other"].to_numpy())
        return cls(categories, place, 1e-9 * n / max(1, n.sum()), np.append(first, len(other)), other, partners["chance"].to_numpy())

    def best(self, seen: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(user number, rank, category, score) of the ``k`` best new categories of users who clicked ``sizes`` categories each."""
        users, width = len(sizes), len(self.categories)
        own, owner = np.searchsorted(self.categories, seen), np.repeat(np.arange(users), sizes)
        n = np.diff(self.first)[own]
        partner = np.arange(n.sum()) + np.repeat(self.first[own] - np.cumsum(n) + n, n)
        cell = np.repeat(owner * width, n) + self.partner[partner]
        score = np.bincount(cell, self.chance[partner], users * width).reshape(users, width)
        # Of the first size + k categories by popularity, at least k are new to the user; their score only breaks ties.
        common = self.place <= sizes[:, None] + k
        score = np.where(common, score + self.popularity, np.where(score > 0, score, -np.inf))
        score[owner, own] = -np.inf
        least = np.partition(score, max(0, width - k), axis=1)[:, max(0, width - k), None]
        user, category = np.nonzero((score >= least) & (score > -np.inf))
        order = np.lexsort((category, -score[user, category], user))
        user, category = user[order], category[order]
        rank = np.arange(1, len(user) + 1) - np.searchsorted(user, user)
        user, category, rank = user[rank <= k], category[rank <= k], rank[rank <= k]
        return user, rank, self.categories[category], score[user, category]


def recommend_categories(actions: DataFrame, k: int = 10, neighbours: int = 100, doubt: float = 20.0) -> DataFrame:
    """For each user who clicked, the ``k`` best categories that they have not clicked (user_id, rank, category_id, score).

    A category scores the chance that a user who clicked one of this user's
    categories clicked it too, summed over these; ``doubt`` is added to the users
    behind each chance, so that rarely clicked categories say less.  Each
    category lends its score to its ``neighbours`` strongest partners.  The most-clicked categories
    fill up what is left, so that nobody gets fewer than exist.

    The chances, ``neighbours`` rows for each category of the shop, are worked out at
    once and travel to all tasks; each user is then scored where their clicks are.
    """
    clicks = actions.where("user_id IS NOT NULL AND click_category_id IS NOT NULL")
    users = clicks.groupBy("user_id").agg(F.expr("array_sort(collect_set(click_category_id)) AS seen"))
    sizes = category_sizes(users, "seen")
    pairs = pair_counts(users, "seen").selectExpr("n AS both", "inline(array(struct(a AS category_id, b AS other), struct(b AS category_id, a AS other)))")
    chances = pairs.join(sizes, "category_id").selectExpr("category_id", "other", f"both / (n + {float(doubt)}D) AS chance")
    order = "PARTITION BY category_id ORDER BY chance DESC, other"
    chances = chances.selectExpr("*", f"row_number() OVER ({order}) AS _place").where(f"_place <= {int(neighbours)}").drop("_place")
    shared = actions.sparkSession.sparkContext.broadcast(Chances.of(sizes.toArrow(), chances.toArrow()))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            size = batch.column("seen").value_lengths().to_numpy()
            block = np.cumsum(len(known.categories) + size.astype(np.int64) * neighbours) // _CELLS
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            for low, high in zip(starts, [*starts[1:], len(size)], strict=True):
                part = batch.slice(low, high - low)
                user, rank, category, score = known.best(part.column("seen").flatten().to_numpy(), size[low:high], k)
                ids = part.column("user_id").take(pa.array(user))
                yield pa.RecordBatch.from_pydict({"user_id": ids, "rank": pa.array(rank, pa.int32()), "category_id": category, "score": score})

    return users.mapInArrow(recommend, "user_id bigint, rank int, category_id bigint, score double")
