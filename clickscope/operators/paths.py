"""Page paths that many sessions follow in order.

Paths are found by length: of each path that enough sessions follow, every longer
one by a page is counted, over all sessions at once.  A task holds a few
thousand sessions at a time and returns one count per path, so neither the log's
size nor a path that all sessions follow adds to its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS = 1 << 23  # of the table of next visits that is held at once
_SESSIONS = 20_000  # in a task


def _next_counts(pages: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, levels: list[list[tuple[int, int]]]) -> np.ndarray:
    """For each path of the last level and each page, how many sessions follow the path and then visit the page.

    ``pages`` are numbers under ``width``; a session has those from its start to
    its end.  A level holds its paths as (place of the path without its last page in the level before, last page).
    """
    n = len(pages)
    visits = np.where(pages[:, None] == np.arange(width), np.arange(n, dtype=np.int32)[:, None], np.int32(n))
    following = np.full((n + 1, width), n, np.int32)  # place of the next visit of each page
    following[:n] = np.minimum.accumulate(visits[::-1])[::-1]
    reached = [(starts, ends)]
    for level in levels:
        longer = []
        for before, page in level:
            at, end = reached[before]
            at = following[at, page]
            longer.append((at[at < end] + 1, end[at < end]))
        reached = longer
    return np.array([np.count_nonzero(following[at] < end[:, None], axis=0) for at, end in reached])


def _leading_to_last(levels: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """``levels`` without the paths that no path of the last level starts with."""
    kept = levels[-1:]
    for level in reversed(levels[:-1]):
        used = sorted({before for before, _ in kept[0]})
        place = {before: i for i, before in enumerate(used)}
        kept = [[level[before] for before in used], [(place[before], page) for before, page in kept[0]], *kept[1:]]
    return kept


def _longer_paths(sessions: DataFrame, known: list[int], levels: list[list[tuple[int, int]]]) -> DataFrame:
    """(path, page, session_count) of the paths one page longer than those of the last level; pages by their place in ``known``."""
    wide, levels = len(known), _leading_to_last(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(levels[-1]), wide), np.int64)
        for batch in batches:
            lists = batch.column("pages")
            limits = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            pages = lists.flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, pages), wide - 1)
            kept = np.asarray(known)[place] == pages
            limits = np.append(0, np.cumsum(kept))[limits]
            pages, starts, ends = place[kept], limits[:-1], limits[1:]
            cuts = np.flatnonzero(np.diff(starts * wide // _CELLS, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(starts)], strict=True):
                first = starts[low]
                total += _next_counts(pages[first : ends[high - 1]], starts[low:high] - first, ends[low:high] - first, wide, levels)
        path, page = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"path": path, "page": page, "n": total[path, page]})

    counts = sessions.mapInArrow(count, "path bigint, page bigint, n bigint")
    return counts.groupBy("path", "page").agg(F.expr("sum(n) AS session_count"))


def frequent_page_paths(actions: DataFrame, least_share: float = 0.05) -> DataFrame:
    """(page_flow, session_count, share) of each path of two or more pages that at least this share of all sessions follows.

    A session follows a path if it has a row on each page in turn, each after the
    one before; other pages may lie between.  Rows are in order of time, equal
    times by page id, and a NULL page is no step.
    """
    ordered = F.expr("array_sort(collect_list(IF(page_id IS NULL, NULL, struct(action_time, page_id)))).page_id AS pages")
    parts = actions.agg(F.approx_count_distinct("session_id")).first()[0] // _SESSIONS + 1
    sessions = actions.select("session_id", "action_time", "page_id").repartition(parts, "session_id").groupBy("session_id").agg(ordered)
    sessions = sessions.select("pages").persist(StorageLevel.DISK_ONLY)
    try:
        share = f"session_count / CAST({max(sessions.count(), 1)} AS DOUBLE)"
        enough = f"{share} >= CAST({least_share!r} AS DOUBLE)"
        single = sessions.selectExpr("explode(array_distinct(pages)) AS page").groupBy("page").agg(F.expr("count(1) AS session_count"))
        known = sorted(r.page for r in single.where(enough).select("page").collect())
        levels, paths, found = [[(0, i) for i in range(len(known))]], [(page,) for page in known], []
        while paths:
            rows = _longer_paths(sessions, known, levels).where(enough).orderBy("path", "page").collect()
            levels.append([(r.path, r.page) for r in rows])
            paths = [(*paths[r.path], known[r.page]) for r in rows]
            found += [(",".join(map(str, path)), r.session_count) for path, r in zip(paths, rows, strict=True)]
    finally:
        sessions.unpersist()
    return actions.sparkSession.createDataFrame(found, "page_flow string, session_count bigint").selectExpr("*", f"{share} AS share")
