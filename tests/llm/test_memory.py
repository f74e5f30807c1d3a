"""Memory that one task takes for its texts; executors run several tasks at once."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clickscope.llm import near_copies, scoring


def _peak_mb(work: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_sets_of_large_batches_are_described_piece_by_piece():
    draws = np.random.default_rng(1).integers(0, 5000, (2000, 400))
    texts = [" ".join(f"w{n}" for n in row) for row in draws]
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts})

    def describe() -> None:
        described = near_copies.describe_sets(iter([batch]), 5, near_copies.Joiner(75))
        assert sum(rows.column("part").null_count for rows in described) == len(texts)

    assert _peak_mb(describe) < 60


def test_short_contexts_take_memory_by_the_text():
    texts = scoring.joined([b"zebra zoo", b"not learned"])
    found = []
    assert _peak_mb(lambda: found.append(scoring.count_short_events(texts, np.array([True, False])))) < 1
    event, n = found[0]
    assert n.sum() == len("zebra zoo") + 2
    assert dict(zip(event.tolist(), n.tolist(), strict=True))[ord("z")] == 1
