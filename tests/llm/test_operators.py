"""Corpus operators against plain Python versions of what they compute.

The texts are made up for the tests; they hold nulls, empty and blank texts,
repeated rows, ties and one long text.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm import copies, decontaminate, language, lines, mixing, near_copies, passages, quality, scoring, tokens
from clickscope.llm.components import components

WHITE = b" \t\n\v\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, component string"


def _texts() -> dict[int, str | None]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    passage, line = prose(25), "A line that MANY documents share."
    long = prose(6000)
    base = prose(80).split(" ")
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "One  two", "a" * 3000, long, long + " more", long]
    texts += [f"{prose(30)}\n{line}\n{prose(9)}" for _ in range(4)] + [f"{prose(15)} {passage} {prose(15)}" for _ in range(5)]
    for _ in range(12):
        changed = list(base)
        changed[draw.randrange(80)] = draw.choice(words)
        texts.append(" ".join(changed))
    return dict(enumerate(texts))


TEXTS = _texts()
BYTES = {i: (t or "").encode() for i, t in TEXTS.items()}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["x", "y", None][i % 3], ["s1", "s2", None, "s4"][i % 4], "own", "own", "own") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _components(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_shared_lines_stay_in_the_newest_document(docs):
    key = lambda line: line.strip(WHITE).lower()
    held = collections.defaultdict(set)
    for i, text in BYTES.items():
        for line in text.split(b"\n"):
            if len(key(line).decode()) >= 20:
                held[key(line)].add(i)
    got = {r.doc_id: r for r in lines.drop_shared_lines(docs).collect()}
    assert set(got) == set(BYTES)
    for i, text in BYTES.items():
        kept = [x for x in text.split(b"\n") if len(held[key(x)]) < 3 or i == max(held[key(x)])]
        assert got[i].text.encode() == b"\n".join(kept)
        assert got[i].n_dropped == got[i].n_lines - len(kept)
        assert got[i].score == "own"


def test_mixture_meets_targets_and_repeats(docs):
    plan = {r.doc: r for r in mixing.plan_mixture(docs).collect()}
    again = {r.doc: r for r in mixing.plan_mixture(docs).collect()}
    assert plan == again and {i: r.size for i, r in plan.items()} == {i: len(t.split()) for i, t in BYTES.items()}
    assert max(len(r.draws) for r in plan.values()) <= 2
    mixed = mixing.mix_sources(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {i: len(r.draws) for i, r in plan.items() if r.draws}


def test_targets_share_out_what_small_sources_cannot_take():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 1000}, (3, 1, 2), 1.5, 2.0)
    assert targets["a"] == 20 and targets["b"] == 200
    assert sum(targets.values()) == pytest.approx(1.5 * 1110)


def test_split_draws_is_exact():
    import numpy as np

    quotas = np.array([7, 0, 1000])
    assert (mixing.split_draws(quotas, 5, 1).sum(0) == quotas).all()


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_copies_even_where_digests_collide(spark, docs, scratch, digits):
    path = os.path.join(scratch, f"copies-{digits}.parquet")
    docs.write.parquet(path)
    found = copies.find_copies(spark, path, digest=lambda text: F.substring(copies.sha256(text), 1, digits))
    groups = collections.defaultdict(list)
    for i, text in BYTES.items():
        groups[re.sub(rb"[ \t\n\v\f\r]+", b" ", text)].append(i)
    expected = {i: (min(own), len(own)) for own in groups.values() for i in own}
    assert {r.id: (r.keep, r.n) for r in found.collect()} == expected


def test_benchmark_words(spark, docs):
    items = [(1, " ".join(TEXTS[15].split(" ")[12:30])), (2, "ONE, two"), (3, None), (4, "--"), (None, TEXTS[7][:300]), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    patterns = collections.defaultdict(set)
    for item, text in items:
        words = split((text or "").encode())
        for k in range(max(0, len(words) - 9) or bool(words)):
            patterns[tuple(words[k : k + 10])].add(item)
    for block_chars in (4_000_000, 50):
        got = {r.doc_id: r for r in decontaminate.mark_benchmark_words(docs, benchmark, block_chars=block_chars).collect()}
        for i, text in BYTES.items():
            words, hit, found = split(text), set(), set()
            for size in {len(p) for p in patterns}:
                for k in range(len(words) - size + 1):
                    if own := patterns.get(tuple(words[k : k + size])):
                        hit |= set(range(k, k + size))
                        found |= own
            assert {k for a, b in got[i].hits for k in range(a, b)} == hit
            assert got[i]["items"] == sorted(str(x) for x in found if x is not None) and got[i].n_words == len(words)


def _near_groups(texts: dict[int, bytes]) -> dict[int, tuple[int, int]]:
    """(size of the set, component) of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = _components(links, sets)
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_near_copies_are_grouped_exactly(docs):
    got = {r.doc: (r.n_shingles, r.component) for r in near_copies.group_near_copies(docs).collect()}
    assert got == _near_groups(BYTES)


@pytest.mark.parametrize(("copies_of_each", "crowd"), [(1, 1_000_000), (2, 0)])
def test_near_copies_in_a_group_around_the_threshold(spark, copies_of_each, crowd):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcde", k=4)) for _ in range(300)]
    base, texts = draw.choices(words, k=150), {}
    for i in range(150):  # many edits keep copies apart from the text they come from, but not always from each other
        changed = list(base)
        for _ in range(draw.randint(1, 12)):
            changed[draw.randrange(150)] = draw.choice(words[:3])
        texts |= {i + 150 * k: " ".join(changed) for k in range(copies_of_each)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc: (r.n_shingles, r.component) for r in near_copies.group_near_copies(table, crowd=crowd).collect()}
    assert got == _near_groups({i: t.encode() for i, t in texts.items()})
    assert 10 < len({component for _, component in got.values()}) < 140


def test_copies_of_a_text_meet_once_in_crowded_segments(spark):
    texts = {i: " ".join(f"w{k}" for k in range(60 + i % 2)) for i in range(400)}
    table = spark.createDataFrame(list(texts.items()), "doc string, text string")
    joiner = near_copies.Joiner(75)
    counts, levels = near_copies._totals(near_copies._describe(table, 5, joiner))
    met = near_copies._candidates(table, 5, joiner, counts, levels, 12, 0)
    assert 0 < met.count() == met.distinct().count()
    assert {r.component for r in near_copies.group_near_copies(table, "doc", crowd=0).collect()} == {"0"}


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 70), (90, 70)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect() if r.node != r.component}
    assert got == {k: 1 for k in range(2, 41)} | {90: 70}


def test_token_counts_and_their_cache(docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    expected = {i: (len(t), len(own.encode(t.decode(), add_special_tokens=False).ids)) for i, t in BYTES.items()}
    for _ in range(2):  # the second run finds all in the cache
        got = tokens.count_tokens(docs, path, cache_dir=os.path.join(scratch, "token-cache"))
        assert {r.doc: (r.n_bytes, r.n_tokens) for r in got.collect()} == expected


def test_language_by_held_out_accuracy(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    got = language.identify_language(table.filter(held), table.filter(~held)).filter("lang IS NOT NULL")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_language_of_texts_without_letters(spark, docs):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_language(odd, docs).collect()} == {("und", 0.0)}


def test_quality_by_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    got = quality.score_quality(table.select("doc_id", "text").filter(held), table, labels.filter(~held)).join(labels, "doc_id")
    assert got.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_repeated_passages(docs):
    seen: set[bytes] = set()
    got = {r.doc: r for r in passages.drop_repeated_passages(docs).collect()}
    for i, text in BYTES.items():
        own, covered = [text[k : k + 50] for k in range(len(text) - 49)], bytearray(len(text))
        for k, part in enumerate(own):
            if part in seen:
                covered[k : k + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(b for b, gone in zip(text, covered, strict=True) if not gone)
        assert got[i].n_spans == len(re.findall(rb"\x01+", covered))
        seen.update(own)


def test_only_anchors_with_half_a_passage_in_common_are_compared():
    draw, phrase = random.Random(5), b"words that often recur on"

    def around(middle: bytes) -> bytes:
        return bytes(draw.choices(b"abcdefgh", k=90)) + middle + bytes(draw.choices(b"abcdefgh", k=90))

    def compared(middle: bytes) -> int:
        rows = passages.anchor_rows([around(middle) for _ in range(20)], np.arange(20), 1).to_pandas()
        return sum(len(found) // 8 for found in passages.settle_anchors(rows)["open"])

    assert compared(phrase) == 0
    assert compared(phrase * 2) >= 20


def test_costs_of_events_are_summed_by_text():
    texts = [(t or "").encode() for t in TEXTS.values()] * 12
    event, owner = scoring.events(scoring.joined(texts))
    learned = owner % 3 == 0
    found, bucket, times = scoring.distinct_events(event, learned, 7)
    counts = collections.Counter(event[learned].tolist())
    assert sorted(found.tolist()) == sorted(set(event.tolist())) and (np.diff(bucket) >= 0).all()
    assert times.tolist() == [counts[e] for e in found.tolist()]
    cost = np.arange(len(found)) / 8
    of_event = dict(zip(found.tolist(), cost.tolist(), strict=True))
    want = np.bincount(owner, [of_event[e] for e in event.tolist()])
    assert len(texts) > 256 and scoring.sum_by_text(event, owner, cost, 7).tolist() == want.tolist()


def test_scores(docs):
    counts = collections.Counter()
    for i, text in BYTES.items():
        if i % 5:
            counts.update([*text.lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for common_words in (500_000, 20):
        got = {r.doc: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 0, common_words=common_words).collect()}
        for i, text in BYTES.items():
            own = [*text.lower().split(), None]
            assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert got[i].score < 0


def _context_scores(texts: dict[int, str], learned: list[int]) -> dict[int, float]:
    """log10 likelihoods under all contexts of up to 6 symbols, across words, in the texts learned."""
    seen = collections.defaultdict(collections.Counter)

    def symbols(i: int) -> bytes:
        return b"".join(w + b"\1" for w in texts[i].encode().split()) + b"\2"

    def contexts(text: bytes, i: int) -> list[bytes]:
        before = b"\0" + text[:i]
        return [before[len(before) - k :] for k in range(min(len(before), 6) + 1)]

    for i in learned:
        text = symbols(i)
        for at, symbol in enumerate(text):
            for context in contexts(text, at):
                seen[context][symbol] += 1

    def chance(known: list[bytes], symbol: int, ruled_out: set[int]) -> float:
        if not known:
            return 1 / (256 - len(ruled_out))
        counts = {s: n for s, n in seen[known[-1]].items() if s not in ruled_out}
        if symbol in counts:
            return (counts[symbol] - 0.5) / sum(counts.values())
        escape = len(counts) / (2 * sum(counts.values())) if counts else 1
        return escape * chance(known[:-1], symbol, ruled_out | set(counts))

    def cost(text: bytes) -> float:
        return sum(math.log10(chance([c for c in contexts(text, at) if c in seen], symbol, set())) for at, symbol in enumerate(text))

    return {i: cost(symbols(i)) for i in texts}


def test_context_scores_use_every_context(spark):
    draw = random.Random(5)
    texts = {i: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(1, 9))) for _ in range(500)) for i in range(40)}
    texts |= {40: texts[0][:900], 41: "", 42: "ßß abc"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = _context_scores(texts, list(range(30)))
    got = {r.doc: r.score for r in scoring.score_texts(table, F.col("doc_id") < 30).collect()}
    assert got == pytest.approx(expected)


def test_contexts_across_words_beat_word_counts(spark, data_root):
    """On texts that were not learned and hold no unknown word."""
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    got = scoring.score_texts(table, ~held_out).join(table.filter(held_out), F.col("doc") == F.col("doc_id"))
    score, base, n = got.filter("n_known = n_tokens AND n_tokens > 1").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n > 20 and score > base


def test_context_model_is_a_distribution():
    import numpy as np

    event, owner = scoring.events(scoring.joined([b"a b", b"ab", b"", b"b a b", b"abcabcabd ab a"]))
    n = np.array([1, 2, 1, 0, 3])[owner]
    short = scoring.short_contexts(event[n > 0], n[n > 0])
    for context in np.unique(event >> 8):
        every = np.concatenate([event, context << 8 | np.arange(256)])
        cost = scoring.code_lengths(every, np.concatenate([n, np.zeros(256)]), short)
        assert (10.0 ** cost[len(event) :]).sum() == pytest.approx(1)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert lines.drop_shared_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert near_copies.group_near_copies(none).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0
    assert scoring.score_texts(none, F.lit(True)).count() == 0
    assert language.identify_language(docs, none).filter("lang_pred = 'und'").count() == len(BYTES)
    assert hashlib.sha256(b"").hexdigest() == none.sparkSession.range(1).select(copies.sha256(F.lit(""))).first()[0]
