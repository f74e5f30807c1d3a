"""Hard negatives against a search through all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _expected(rows):
    usable = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    codes = {n: np.floor(256 * np.pad(np.array(r[1], np.float32).astype(float), (0, 12 - len(r[1])))).astype(int) for n, r in enumerate(usable)}
    out = []
    for n, (anchor, _, label, _) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-int(codes[n] @ codes[m]), usable[m][0], usable[m][2]) for m in codes if usable[m][0] != anchor)
        for positive, pid, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, pid, k, nid, -positive, -negative) for k, (negative, nid, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [20_000, 4])
def test_all_anchors_find_their_negatives(spark, at_once):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.4).tolist(), int(draw.integers(3)), "own") for i in range(400)]
    rows += [(400 + i, centres[0].tolist(), i % 2, "own") for i in range(40)]  # ties
    rows += [(500, None, 1, ""), (510, [1.0] * 8, None, ""), (520, [math.nan] * 8, 1, ""), (530, [math.inf] * 8, 1, ""), (540, [None] * 8, 1, "")]
    rows += [(550, [], 1, ""), (560, [1.0] * 12, 1, ""), (570, [0.0] * 8, 2, ""), (580, [0.5] * 3, 2, ""), (None, [1.0] * 8, 1, "")]
    rows = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], label, own) for i, v, label, own in rows]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_no_vectors(spark):
    found = mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.collect() == [] and found.columns == ["anchor", "positive", "rank", "negative", "positive_score", "negative_score"]
