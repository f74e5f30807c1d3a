"""Token alignment against whole texts encoded one by one."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from clickscope.llm import alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [None, "", " ", "one", "Two  words", "two words\n", "tab\there \n\n  next", "<|endoftext|> <s> é 日本語 🙂", "▁lost", "x" * 5000, "it's 12 o'clock – yes" * 300, "two words\n", " \n ", "end "]


@pytest.mark.parametrize(("n", "m"), [(0, 3), (1, 1), (5, 900), (1000, 1300), (4000, 100)])
def test_common_ends(n, m):
    draw = np.random.default_rng(n)
    a, b = np.unique(draw.integers(1, 3000, n)), np.unique(draw.integers(1, 3000, m))
    i, j = alignment.common_ends(a, b, 7)
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    assert i.tolist() == at_a.tolist() and j.tolist() == at_b.tolist()


def _aligned(a, b, text):
    """(groups, links) of a text by the ends of all its tokens."""
    if not text:
        return [], [], ""
    ids_a, ids_b = a.encode([text])[0], b.encode([text])[0]
    whole = f" {text}".encode()
    if any(b"".join(e.bytes[i] for i in ids) != whole for e, ids in ((a, ids_a), (b, ids_b))):
        return [], [], ""
    places = [np.cumsum([len(e.bytes[i]) for i in ids]).tolist() for e, ids in ((a, ids_a), (b, ids_b))]
    groups, links, p, q = [], [], 0, 0
    for end in sorted(set(places[0]) & set(places[1])):
        i, j = places[0].index(end) + 1, places[1].index(end) + 1
        groups.append(f"{','.join(map(str, ids_a[p:i]))}|{','.join(map(str, ids_b[q:j]))}")
        links.append((ids_a[i - 1], ids_b[j - 1]))
        p, q = i, j
    return [len(ids_a), len(ids_b), len(groups)], links, ";".join(groups)


@pytest.mark.parametrize("most", [200_000, 3])
def test_groups_and_links(spark, scratch, most):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    encoders = [alignment.Encoder(f, open(p, "rb").read()) for f, p in zip(FILES, paths, strict=True)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "x", "")], "doc_id long, text string, row string")
    path = os.path.join(scratch, f"aligned-{most}")
    alignment.align_tokens(docs, *paths).write.parquet(path)
    expected = [_aligned(*encoders, t) for t in TEXTS]
    counts = collections.Counter(link for _, links, _ in expected for link in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = {r.doc: r for r in alignment.rate_links(spark.read.parquet(path), most).collect()}
    assert set(rows) == set(range(len(TEXTS)))
    for i, (sizes, links, groups) in enumerate(expected):
        r = rows[i]
        assert [r.n_a, r.n_b, r.n_groups] == (sizes or [0, 0, 0]) and r.groups == groups
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    assert alignment.rate_links(alignment.align_tokens(docs, *paths)).collect() == []
