"""Fingerprints: edit distances against the textbook table, texts one by one, and order of documents."""

from __future__ import annotations

import random

import pytest

from clickscope.llm import fingerprints as fp


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_distances():
    draw = random.Random(1)
    a, b = (["".join(draw.choices("abc+/Z", k=draw.choice([0, 1, 5, 63, 64]))) for _ in range(200)] for _ in range(2))
    assert fp.edit_distances(a, b).tolist() == [_distance(x, y) for x, y in zip(a, b, strict=True)]


def test_texts_do_not_influence_each_other():
    draw = random.Random(2)
    texts = [b"", b"a", b"ab" * 4000, b"", b"\0" * 30] + [bytes(draw.choices(b"abcdefgh ", k=draw.randint(1, 9000))) for _ in range(40)]
    found = fp.fingerprints(texts)
    assert found == [fp.fingerprints([t])[0] for t in texts]
    assert fp.fingerprints([]) == [] and found[0] == found[3]


def test_an_edit_leaves_most_of_a_fingerprint():
    draw = random.Random(3)
    text = bytes(draw.choices(b"abcdefgh ", k=6000))
    edited = text[:2000] + b"something else" + text[2050:]
    other = bytes(draw.choices(b"abcdefgh ", k=6000))
    own, near, far = fp.fingerprints([text, edited, other])
    assert fp.likeness([own, own, own], [own, near, far])[0] == 1
    assert fp.likeness([own], [near])[0] > 0.8 > 0.3 > fp.likeness([own], [far])[0]


@pytest.mark.parametrize("rows", [[], [(5, "only")], [(i, f"text {i}" if i % 7 else None) for i in range(300)] + [(9, "text 9"), (None, "x")]])
def test_following_text(spark, rows):
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, following string")
    expected = sorted(((i, t or "") for i, t in rows if i is not None), key=lambda r: (-r[0], r[1]))
    pairs = [(*row, expected[(n + 1) % len(expected)][1]) for n, row in enumerate(expected)]
    assert sorted(map(tuple, fp.with_following(docs).collect())) == sorted(pairs)


def test_fingerprint_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "a" * 50_000, None)], "doc_id long, text string, other string")
    found = fp.with_fingerprints(docs, {"text": "print"}).select("doc_id", "other", "print", fp.alike("print", "print").alias("same"))
    expected = fp.fingerprints([b"", b"", b"a" * 50_000])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "x", expected[0], 1.0), (1, "x", expected[1], 1.0), (2, None, expected[2], 1.0)], key=str)
