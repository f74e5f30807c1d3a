"""Alignment of two tokenizers over whole texts.

Both tokenizers cut the same bytes.  Merging the ends of their tokens shows where
both end together, which cuts the tokens into groups.  The merge is dealt out by
its path: each diagonal of the table of A's and B's ends crosses the path once, at
a place that a binary search finds, so equal steps along the diagonals give pieces of equal work.
All pieces are merged at the same time, a step of each at once.  An end that is A's last in one piece and B's
first in the next is found by looking back over the border.

Texts repeat themselves, so they are cut before spaces, where neither tokenizer joins
what stands on both sides, and each distinct stretch is encoded once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.storage import stored
from clickscope.llm.words import text_blocks

_STEPS = 64
_MOST_KEPT = 6_000_000  # bytes of stretches remembered at a time
#: A space after a letter, digit or sign begins a new stretch unless the text ends with it.
_STRETCH = re.compile(r"(?<=[!-~\w]) (?=.)", re.DOTALL)
_ENDS_WORD = re.compile(r"[!-~\w]\Z")
_JOINS_WORDS = re.compile(r"[!-~\w][ ▁]")


class Encoder:
    """One tokenizer: the ids for a space followed by each text, and the bytes of every id."""

    def __init__(self, name: str, model: bytes):
        if name.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
            names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
            #: The bytes of each id.
            self.bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
            self.splits = not any(_JOINS_WORDS.search(n) for n in names)
            self.encode: Callable[[list[str]], list[list[int]]] = lambda texts: pieces.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        byte = {c: b for b, c in _byte_characters().items()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.bytes = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]
        self.splits = not any(_JOINS_WORDS.search(b.decode("utf-8", "replace")) for b in self.bytes)
        self.encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = _STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending ends ``a`` and ``b`` (no end twice in either) that hold the same end."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonal = np.arange(0, total, steps)
    # The path takes a[i] before b[j] if a[i] <= b[j]; find how many of a lie before each diagonal.
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    i, j = low, diagonal - low
    # Sentinels end both sides: a's runs out first, so that b's rest is still taken.
    far = max(a[-1], b[-1]) + 1
    a_, b_ = np.append(a, far + 1), np.append(b, far)
    found_i, found_j = [], []
    for _ in range(steps):
        end_a, end_b = a_[i], b_[np.minimum(j, len(b))]
        take_a = end_a <= end_b
        active = i + j < total
        take_a |= j >= len(b)
        same = active & ~take_a & (i > 0) & (a_[i - 1] == end_b)
        found_i.append(np.where(same, i - 1, -1))
        found_j.append(j)
        i = i + (active & take_a)
        j = j + (active & ~take_a)
    # Pieces follow each other along the path, and so do the ends found in them.
    found_i, found_j = np.stack(found_i, 1).ravel(), np.stack(found_j, 1).ravel()
    same = found_i >= 0
    return found_i[same], found_j[same]


@dataclass
class Aligned:
    """What is known of a block of texts; ``pairs[limits[i] : limits[i + 1]]`` are those linked in text i."""

    groups: list[str]
    counts: np.ndarray  # tokens of A, tokens of B, groups
    pairs: np.ndarray
    limits: np.ndarray


class Aligner:
    """Aligns texts from stretches that are worked out once."""

    def __init__(self, a: Encoder, b: Encoder):
        self.a, self.b = a, b
        self.size_a, self.size_b = (np.array([len(t) for t in e.bytes]) for e in (a, b))
        self.cut = _STRETCH.split if a.splits and b.splits else lambda text: [text]
        self.written = [f"{i}{sign}" for i in range(max(len(a.bytes), len(b.bytes))) for sign in ",|;"]
        self.width = np.array([len(t) for t in self.written])
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.kept = 0
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # those of ``Aligned``, and 1 where the tokens' bytes are not the text's
        self.pairs = np.zeros(0, np.int64)

    def learn(self, stretches: list[str]) -> None:
        """Align stretches not seen before."""
        # Stretches are encoded some at a time; one that ends in white space, as at the end of a text, is the last of its line.
        last = [n + 1 for n, s in enumerate(stretches) if n % 64 == 63 or not _ENDS_WORD.search(s)]
        lines = [" ".join(stretches[i:j]) for i, j in zip([0, *last], [*last, len(stretches)]) if i < j]
        a, b = (np.fromiter(chain.from_iterable(e.encode(lines)), np.int64) for e in (self.a, self.b))
        sizes = np.array([len(s.encode()) + 1 for s in stretches])
        text = "".join([f" {s}" for s in stretches]).encode()
        right = all(b"".join(map(e.bytes.__getitem__, ids.tolist())) == text for e, ids in ((self.a, a), (self.b, b)))
        if right:
            ends = np.cumsum(self.size_a[a])
            i, j = common_ends(ends, np.cumsum(self.size_b[b]))
            last_group = np.searchsorted(ends[i], np.cumsum(sizes))
            right = bool((ends[i][np.minimum(last_group, len(i) - 1)] == np.cumsum(sizes)).all())
        if not right and len(stretches) > 1:
            self.learn(stretches[: len(stretches) // 2])
            self.learn(stretches[len(stretches) // 2 :])
            return
        if right:
            # Each group's tokens of A stand before its tokens of B.
            of_a, of_b = np.searchsorted(i, np.arange(len(a))), np.searchsorted(j, np.arange(len(b)))
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + np.append(0, j + 1)[of_a]] = a * 3 + (i[of_a] == np.arange(len(a)))
            order[np.arange(len(b)) + i[of_b] + 1] = b * 3 + 2 * (j[of_b] == np.arange(len(b)))
            written = "".join(map(self.written.__getitem__, order.tolist()))
            cuts = np.append(0, np.cumsum(self.width[order])[(i + j + 1)[last_group]]).tolist()
            self.groups += [written[low : high - 1] for low, high in zip(cuts, cuts[1:])]
            totals = np.stack([i[last_group] + 1, j[last_group] + 1, last_group + 1, np.zeros(len(sizes), np.int64)], 1)
            counts, pairs = np.diff(totals, axis=0, prepend=0), a[i] << 32 | b[j]
        else:
            self.groups.append("")
            counts, pairs = np.array([[0, 0, 0, 1]]), np.zeros(0, np.int64)
        self.counts, self.pairs = np.concatenate([self.counts, counts]), np.concatenate([self.pairs, pairs])
        self.place.update(zip(stretches, range(len(self.place), len(self.groups))))
        self.kept += len(text)

    def align(self, texts: list[str]) -> Aligned:
        if self.kept > _MOST_KEPT:
            self.forget()
        cut = [self.cut(t) if t else [] for t in texts]
        stretches = list(chain.from_iterable(cut))
        at = list(map(self.place.get, stretches))
        if None in at:
            self.learn(list(dict.fromkeys([s for s, i in zip(stretches, at) if i is None])))
            at = list(map(self.place.__getitem__, stretches))
        ends = np.cumsum([0, *map(len, cut)]).tolist()
        groups = [";".join(map(self.groups.__getitem__, at[i:j])) for i, j in zip(ends, ends[1:])]
        at = np.array(at, np.int64)
        counts = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[at], 0)])[ends], axis=0)
        wrong = counts[:, 3] > 0
        for i in np.flatnonzero(wrong):
            groups[i] = ""
        counts[wrong] = 0
        at = at[~np.repeat(wrong, np.diff(ends))]
        n = self.counts[at, 2]
        first = np.cumsum(self.counts[:, 2]) - self.counts[:, 2]
        pairs = self.pairs[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at], n)]
        return Aligned(groups, counts[:, :3], pairs, np.append(0, np.cumsum(counts[:, 2])))


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc, n_a, n_b, n_groups, groups, pairs, times) for each row of ``docs``, over a space and the whole text.

    The tokenizers are paths of .json (byte-level) or .model files that the driver can read;
    special tokens are neither added nor looked for.  A group holds the tokens
    up to the next byte where both tokenizers end one: ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3``.  The last two tokens of a group are linked, and
    ``pairs`` holds each linked pair once, as A's id times 2**32 plus B's, with its number in ``times``.
    A text that is null, empty, or not given back byte for byte by both tokenizers has
    no tokens.  Rows with a null id are left out; ``row`` tells rows apart where ids repeat.
    """
    files = []
    for path in (tokenizer_a, tokenizer_b):
        with open(path, "rb") as file:
            files.append((os.path.basename(path), file.read()))
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = None, TaskContext.get().partitionId() << 33
        for batch in batches:
            aligner = aligner or Aligner(*(Encoder(*f) for f in shared.value))
            for block, texts in text_blocks(iter([batch]), "text", 1 << 20):
                found = aligner.align([t.decode() for t in texts])
                owner = np.repeat(np.arange(len(texts)), np.diff(found.limits))
                distinct, kind = np.unique(found.pairs, return_inverse=True)
                kinds = max(1, len(distinct))
                held, times = np.unique(owner * kinds + kind, return_counts=True)
                limits = np.searchsorted(held, np.arange(len(texts) + 1) * kinds).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": np.arange(row, row + len(texts)),
                        "doc": block.column("doc"),
                        "n_a": found.counts[:, 0].copy(),
                        "n_b": found.counts[:, 1].copy(),
                        "n_groups": found.counts[:, 2].copy(),
                        "groups": pa.array(found.groups, pa.string()),
                        "pairs": pa.ListArray.from_arrays(limits, pa.array(distinct[held % kinds], pa.int64())),
                        "times": pa.ListArray.from_arrays(limits, pa.array(times, pa.int64())),
                    }
                )
                row += len(texts)

    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    schema = f"row bigint, doc {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>"
    return docs.mapInArrow(align, schema)


def rate_links(aligned: DataFrame, most: int = 200_000) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` instead of ``pairs`` and ``times``.

    A pair counts as often as it is linked in all rows.  ``n_best`` is the number of
    links whose pair no other pair of the same token of B outnumbers, and ``count_sum`` adds up
    the counts of all links.  ``aligned`` is read twice and must give the same rows each time, as a stored table does.
    Up to ``most`` of the commonest pairs travel to all tasks; the others are joined.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = stored(links.groupBy("pairs").agg(F.sum("times").alias("n")), "pair-counts")
    token_b = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    highest = counts.groupBy(token_b).agg(F.max("n").alias("highest"))
    rated = counts.withColumn("b", token_b).join(highest, "b").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    # The least count that at most so many pairs reach.
    least, pairs = 1, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).toLocalIterator():
        pairs += row["count"]
        if pairs > most:
            least = row["n"] + 1
            break
    rated = stored(rated, "pair-rates")
    common = links.join(F.broadcast(rated.filter(F.col("n") >= least)), "pairs", "left" if least > 1 else "inner")
    found = common.filter("n IS NOT NULL")
    if least > 1:
        rare = common.filter("n IS NULL").select("pairs", "row", "times").join(rated.filter(F.col("n") < least), "pairs")
        found = found.unionByName(rare)
    sums = found.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.expr("IF(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * n")).alias("count_sum"))
    rest = aligned.drop("pairs", "times").join(sums, "row", "left")
    return rest.fillna(0, ["n_links", "n_best", "count_sum"])
