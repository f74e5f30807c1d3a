"""Language-model scores of documents by prediction by partial matching.

The model is a trie of byte contexts, up to ``ORDER`` symbols back or to the
text's start; they run across words.  Where a context has not seen a symbol, it
escapes to the next shorter one, in which the symbols already ruled out no longer
count.  The trie grows with the texts and is never in one place: contexts of up
to two symbols are shared with all tasks, longer ones that end in the same three
symbols are worked out together.  Each block of texts asks for its distinct
events (a symbol after its context) and sums up the answers per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.storage import stored, stored_by
from clickscope.llm.words import NOT_SPACE, Words, mixed, text_blocks

ORDER = 6
_WORD_END, _TEXT_END, _SYMBOLS = 1, 2, 256  # 0 pads contexts before a text's start
_BYTES = np.arange(256)
#: A symbol for each byte: white space ends a word, 255 (in no UTF-8 text) ends a text, A-Z count as a-z; 0-2 stand in for bytes that never remain.
_CODE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CODE[[0, 1, 2]] = [65, 66, 67]
_CODE[~NOT_SPACE] = _WORD_END
_CODE[255] = _TEXT_END


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, n): how often each word occurs in the ``training`` rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, "text"):
            found, n = np.unique(Words(texts, NOT_SPACE).hashes().view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": found, "n": n})

    return docs.filter("training").select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray) -> bytes:
    """The values compressed, with first bytes, second bytes and so on apart, as neighbours differ in few of them."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.nbytes.to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).ravel().view(kind)


def joined(texts: list[bytes]) -> bytes:
    """Texts in one piece: a newline after each word, 255 after each text."""
    return b"".join(b"\n".join([*text.split(), b"\xff"]) for text in texts)


def joined_blocks(docs: DataFrame, limit: int = 4 << 20) -> DataFrame:
    """(block, docs, learned, texts): the texts of (doc, text, training), packed, about ``limit`` bytes a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, (batch, texts) in enumerate(text_blocks(batches, "text", limit), first):
            ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("doc"))
            learned = batch.column("training").to_numpy(zero_copy_only=False).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [block], "docs": ids, "learned": [learned.tobytes()], "texts": [_packed(np.frombuffer(joined(texts), np.uint8))]})

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(pack, f"block bigint, docs array<{kind}>, learned binary, texts binary")


def events(texts: bytes | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(event, text number) for each byte of :func:`joined` texts.

    An event holds a symbol in its lowest byte and the ``ORDER`` symbols before
    it in the next ones, the nearest lowest, with pads before the text's start.
    """
    codes = _CODE[np.frombuffer(texts, np.uint8)]
    ends = np.flatnonzero(codes == _TEXT_END)
    starts = np.append(0, ends + 1)[:-1]
    event = np.zeros(len(codes), np.int64)
    symbols = event.view(np.uint8).reshape(-1, 8)  # written in place, as a block's events are large
    symbols[:, 0] = codes
    for back in range(1, ORDER + 1):
        symbols[back:, back] = codes[:-back]
    for place in range(ORDER):
        at = (starts + place)[starts + place <= ends]
        event[at] &= (1 << 8 * (place + 1)) - 1
    return event, np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(np.append(-1, ends)))


def _tagged(event: np.ndarray, tag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, where each event starts among them): the events with a tag below 256 in their lowest byte, sorted.

    The nearest symbols come first, which the events of a bucket share.  Sorting
    keys that hold all that is needed is several times faster than sorting places.
    """
    keys = event.view(np.uint64).byteswap() | tag.astype(np.uint64)
    keys.sort()
    own = keys >> np.uint64(8)
    return keys, np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])


def _by_bucket(own: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(events, their buckets, order) of the distinct sorted keys without tags, in ``order`` of their buckets."""
    event = (own << np.uint64(8)).byteswap().view(np.int64)
    bucket = (mixed((event >> 8 & 0xFFFFFF).astype(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    return event[order], bucket[order].astype(np.int64), order


def distinct_events(event: np.ndarray, learned: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct events by bucket, their buckets, how many of each are ``learned``)."""
    keys, first = _tagged(event, learned)
    times = np.add.reduceat(keys & np.uint64(1), first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)
    found, bucket, order = _by_bucket(keys[first] >> np.uint64(8), buckets)
    return found, bucket, times[order]


def sum_by_text(event: np.ndarray, owner: np.ndarray, cost: np.ndarray, buckets: int) -> np.ndarray:
    """The summed cost of each text's events; ``cost`` is in the order of :func:`distinct_events`."""
    texts = int(owner[-1]) + 1 if len(owner) else 0
    limits = np.searchsorted(owner, np.arange(0, texts + 256, 256))
    parts = [_tagged(event[low:high], owner[low:high] & 255) for low, high in zip(limits, limits[1:], strict=False)]
    own = [keys[first] >> np.uint64(8) for keys, first in parts]
    distinct = np.sort(np.concatenate([np.zeros(0, np.uint64), *own]))
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])[: len(distinct)]]
    by_key = np.empty(len(distinct), np.float64)
    by_key[_by_bucket(distinct, buckets)[2]] = cost
    sums = [np.zeros(0)]
    for (keys, first), found in zip(parts, own, strict=True):
        each = np.repeat(by_key[np.searchsorted(distinct, found)], np.diff(np.append(first, len(keys))))
        sums.append(np.bincount((keys & np.uint64(255)).astype(np.int64), each))
    return np.concatenate(sums)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys; 0 for those not among the sorted ``keys``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level(NamedTuple):
    """All contexts of one length: their events with counts, and per context what it and the next shorter one saw.

    ``rest`` and ``rest_kinds`` count what the shorter context saw besides the symbols seen here.
    """

    found: np.ndarray
    times: np.ndarray
    nodes: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    rest: np.ndarray
    rest_kinds: np.ndarray


def _level(event: np.ndarray, n: np.ndarray, order: int, outer: Level | None) -> Level:
    """The contexts of ``order`` symbols in learned events; ``outer`` has those one shorter."""
    own = event & ((1 << 8 * (order + 1)) - 1)
    if order:
        # A context at a text's start holds one pad before its symbols, so that it differs from the same symbols later on.
        inside = own >> 8 * (order - 1) > 0
        own, n = own[inside], n[inside]
    found, to = np.unique(own, return_inverse=True)
    times = np.bincount(to, n, len(found))
    nodes, first = np.unique(found >> 8, return_index=True)
    if not len(found):
        return Level(found, times, nodes, times, times, times, times)
    total, kinds = np.add.reduceat(times, first), np.diff(np.append(first, len(found)))
    if outer is None:
        return Level(found, times, nodes, total, kinds, np.zeros(1), _SYMBOLS - kinds)
    shorter = (1 << 8 * order) - 1
    ruled_out = np.add.reduceat(_look_up(outer.found, outer.times, found & shorter), first)
    rest = _look_up(outer.nodes, outer.total, nodes & shorter >> 8) - ruled_out
    return Level(found, times, nodes, total, kinds, rest, _look_up(outer.nodes, outer.kinds, nodes & shorter >> 8) - kinds)


def short_contexts(event: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels of up to two symbols, from all learned events and their counts; a text's end counts as seen once if nothing is."""
    if not len(event):
        event, n = np.array([_TEXT_END]), np.ones(1)
    levels: list[Level] = []
    for order in range(3):
        levels.append(_level(event, n, order, levels[-1] if levels else None))
    return levels


def code_lengths(event: np.ndarray, n: np.ndarray, short: list[Level]) -> np.ndarray:
    """log10 of the probability of each event's symbol after its context.

    ``n`` says how often each event was learned.  All events learned whose
    contexts end in the same three symbols must be given; ``short`` has the
    shorter contexts of everything learned.
    """
    distinct, at = np.unique(event, return_inverse=True)
    n = np.bincount(at, n, len(distinct))
    learned, times = distinct[n > 0], n[n > 0]
    level = short[0]
    before = _look_up(level.found, level.times, distinct & 255)
    total, kinds = level.total[0], level.kinds[0]
    escaped = np.full(len(distinct), 1 / max(1, _SYMBOLS - kinds))
    chance = np.where(before > 0, (before - 0.5) / total, kinds / (2 * total) * escaped)
    for order in range(1, ORDER + 1):
        level = short[order] if order < len(short) else _level(learned, times, order, level)
        if not len(level.found):
            break
        own = distinct & ((1 << 8 * (order + 1)) - 1)
        seen = _look_up(level.found, level.times, own)
        node = np.minimum(np.searchsorted(level.nodes, own >> 8), len(level.nodes) - 1)
        known = level.nodes[node] == own >> 8
        total, kinds, rest, rest_kinds = (x[node] for x in (level.total, level.kinds, level.rest, level.rest_kinds))
        lower = np.where(rest_kinds > 0, rest_kinds / np.maximum(2 * rest, 1), 1) * escaped
        lower = np.where(before > 0, (before - 0.5) / np.maximum(rest, 1), lower)
        here = np.where(seen > 0, (seen - 0.5) / total, kinds / (2 * total) * lower)
        escaped, chance, before = np.where(known, lower, escaped), np.where(known, here, chance), seen
    return np.log10(chance)[at]


def count_short_events(texts: bytes | np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct events after up to two symbols in the ``learned`` ones of :func:`joined` texts, and how often each occurs."""
    event, owner = events(texts)
    event = event.astype(np.uint32)[learned[owner]] & np.uint32(0xFFFFFF)
    found, n = np.unique(event, return_counts=True)
    return found.astype(np.int64), n


def count_short_contexts(blocks: DataFrame) -> list[Level]:
    """:func:`short_contexts` of the learned texts; three symbols have at most 2**24 values, and texts use few of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, learned in zip(batch.column("texts").to_pylist(), batch.column("learned").to_pylist(), strict=True):
                found, n = count_short_events(_unpacked(texts, np.uint8), np.frombuffer(learned, bool))
                yield pa.RecordBatch.from_pydict({"event": found, "n": n})

    counted = blocks.select("texts", "learned").mapInArrow(count, "event bigint, n bigint")
    found = counted.groupBy("event").agg(F.sum("n").alias("n")).toArrow()
    return short_contexts(found["event"].to_numpy(), found["n"].to_numpy())


def charge_texts(blocks: DataFrame, short: list[Level]) -> DataFrame:
    """(doc, score) of the texts in ``blocks``: log10 of each text's probability, its end included.

    Each block asks for its distinct events and gets their code lengths back in the same order.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(short)
    buckets = 512 + blocks.count() // 4

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts, learned in zip(*(batch.column(c).to_pylist() for c in ("block", "texts", "learned")), strict=True):
                event, owner = events(_unpacked(texts, np.uint8))
                distinct, bucket, times = distinct_events(event, np.frombuffer(learned, bool)[owner], buckets)
                starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                spans = list(zip(starts, [*starts[1:], len(distinct)], strict=True))
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": bucket[starts],
                        "block": np.full(len(starts), block),
                        "events": pa.array([_packed(distinct[s:e]) for s, e in spans], pa.binary()),
                        "n": pa.array([_packed(times[s:e]) for s, e in spans], pa.binary()),
                    }
                )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [_unpacked(e, np.int64) for e in rows["events"]]
        n = np.concatenate([_unpacked(n, np.uint32) for n in rows["n"]])
        cost = code_lengths(np.concatenate(asked), n, shared.value).astype(np.float32)
        ends = np.cumsum([len(e) for e in asked])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "cost": [_packed(c) for c in np.split(cost, ends[:-1])]})

    def settle(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        event, owner = events(_unpacked(block["texts"].iloc[0], np.uint8))
        cost = np.concatenate([_unpacked(c, np.float32) for c in answers.sort_values("bucket")["cost"]])
        return pd.DataFrame({"doc": block["docs"].iloc[0], "score": sum_by_text(event, owner, cost, buckets)})

    asked = blocks.select("block", "texts", "learned").mapInArrow(ask, "bucket bigint, block bigint, events binary, n binary")
    answers = asked.groupBy("bucket").applyInPandas(answer, "block bigint, bucket bigint, cost binary")
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    texts = blocks.select("block", "docs", "texts").groupBy("block")
    return texts.cogroup(answers.groupBy("block")).applyInPandas(settle, f"doc {kind}, score double")


class CommonWords:
    """Counts of common words by hash, in slots; a word that has lost its slot to a commoner one isn't found."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, bits: int = 20):
        order = np.argsort(counts, kind="stable")
        self.bits, self.hash, self.count = np.uint64(64 - bits), np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        slots = self._slots(hashes[order])
        self.hash[slots], self.count[slots] = hashes[order], counts[order]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) >> self.bits

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word; 0 where it isn't found."""
        slots = self._slots(hashes)
        return np.where(self.hash[slots] == hashes, self.count[slots], 0)


def _common(vocabulary: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words above the smallest count that at most ``most`` words exceed."""
    least, words = 1, 0
    for row in vocabulary.groupBy("n").count().orderBy(F.desc("n")).limit(most).toLocalIterator():
        words += row["count"]
        if words > most:
            least = row["n"] + 1
            break
    found = vocabulary.filter(F.col("n") >= least).toArrow()
    return found["hash"].to_numpy(), found["n"].to_numpy()


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_words: int = 500_000,
) -> DataFrame:
    """(doc, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Tokens are lower-cased words and one end per text; a null text is empty.
    ``training`` selects the rows to learn from.  ``base_score`` is the log10
    likelihood under token frequencies with half a count added to each and to one
    unknown token; ``score`` is that of the context model.  Both cover every
    training text, and the context model every context in them.  Counts of common
    words travel to the tasks, those of all others are joined.  Without training
    texts all words are unknown.  Rows with a null id are left out; ids must not
    repeat.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    vocabulary = stored(count_words(docs), "vocabulary")
    n_texts = docs.filter("training").count()
    total, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = total + n_texts, kinds + (n_texts > 0)
    shared = spark.sparkContext.broadcast(_common(vocabulary, common_words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonWords(*shared.value)
        for batch, texts in text_blocks(batches, "text"):
            found = Words(texts, NOT_SPACE)
            own = found.hashes().view(np.int64)
            count = common.find(own)
            owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
            rare = count == 0
            at = np.flatnonzero(rare)
            limits = np.searchsorted(at, found.first)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "n_tokens": np.diff(found.first).astype(np.int64) + 1,
                    "n_common": np.bincount(owner[~rare], minlength=len(texts)).astype(np.int64),
                    "common_sum": pa.array(np.bincount(owner[~rare], np.log10(count[~rare] + 0.5), len(texts)), pa.float64()),
                    "rare": pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(own[at])),
                }
            )

    kind = docs.schema["doc"].dataType.simpleString()
    scored = docs.select("doc", "text").mapInArrow(score, f"doc {kind}, n_tokens bigint, n_common bigint, common_sum double, rare array<bigint>")
    scored = stored(scored, "scored")
    rare = scored.select("doc", F.explode("rare").alias("hash")).groupBy("doc", "hash").agg(F.count("*").alias("times"))
    rare = rare.join(vocabulary, "hash", "left").fillna(0, ["n"])
    rare = rare.groupBy(F.col("doc").alias("_doc")).agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("rare_sum"),
    )
    end = float(np.log10(n_texts + 0.5))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))
    scored = scored.join(rare, F.col("doc") == F.col("_doc"), "left").select("doc", "n_tokens", known.alias("n_known"), F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"))
    # Texts stay where they are when the answers to their block come back.
    blocks = stored_by(joined_blocks(docs), "texts", "block", dealt=True)
    return scored.join(charge_texts(blocks, count_short_contexts(blocks)), "doc")
