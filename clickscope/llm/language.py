"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of each language;
the sample that needs the fewest phrases, weighted by what a pointer into it
costs, names the language.  A suffix automaton of each sample, as a table of
states, finds the phrases of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.lockstep import Lanes
from clickscope.llm.words import text_blocks, with_columns

UNDETERMINED = "und"
_LANE = 1024  # bytes; a phrase ends where a lane ends, for all languages alike
_BYTES = np.arange(256)
#: A-Z as a-z, all other ASCII as a space.
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where((_BYTES < 128) & ~((_BYTES >= 97) & (_BYTES <= 122)), 32, _BYTES)).astype(np.uint8)


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Phrase counts of texts against the samples of several languages."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        folded = {lang: _FOLDED[np.frombuffer(samples[lang], np.uint8)] for lang in self.languages}
        known = np.unique(np.concatenate(list(folded.values())))
        symbol = np.full(256, len(known), np.uint8)  # the last symbol occurs in no sample
        symbol[known] = np.arange(len(known))
        self.symbol = symbol[_FOLDED]
        width, tables, self.start = len(known) + 1, [], []
        for lang in self.languages:
            moves = suffix_automaton(symbol[folded[lang]].tobytes())
            base = sum(map(len, tables))
            again = np.zeros(width, np.int64)
            again[list(moves[0])] = list(moves[0].values())
            table = np.repeat((again + base)[None] * 2 + 1, len(moves), 0)  # odd: a phrase ended before this symbol
            for state, out in enumerate(moves):
                table[state, list(out)] = (np.fromiter(out.values(), np.int64, len(out)) + base) * 2
            tables.append(table)
            self.start.append(base)
        self.width, self.table = width, np.concatenate(tables).astype(np.int32).ravel()
        self.pointer_bits = np.log2([len(folded[lang]) + 1 for lang in self.languages])

    def phrase_bits(self, texts: list[bytes]) -> np.ndarray:
        """(languages, texts): phrases times the bits of a pointer into the sample."""
        sizes = np.array([len(t) for t in texts])
        lanes_of = -(-sizes // _LANE)
        owner = np.repeat(np.arange(len(texts)), lanes_of)
        offsets = np.cumsum(sizes) - sizes
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes_of) - lanes_of, lanes_of)
        starts = offsets[owner] + nth * _LANE
        lanes = Lanes(self.symbol[np.frombuffer(b"".join(texts), np.uint8)], starts, np.minimum(starts + _LANE, (offsets + sizes)[owner]))
        state = np.repeat(np.array(self.start, np.int32)[:, None], len(owner), 1)
        phrases = np.ones(state.shape, np.int32)
        for symbols in lanes.steps():
            n = len(symbols)
            move = self.table[state[:, :n] * np.int32(self.width) + symbols]
            phrases[:, :n] += move & 1
            state[:, :n] = move >> 1
        out = np.stack([np.bincount(owner[lanes.order], row, len(texts)) for row in phrases]) if len(owner) else np.zeros((len(self.languages), len(texts)))
        return out * self.pointer_bits[:, None]


def language_samples(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, docs_per_language: int, sample_bytes: int) -> dict[str, bytes]:
    """About ``sample_bytes`` of text per language, from the first ``docs_per_language`` documents in hash order.

    Each document gives a stretch from a place that a hash of its id chooses, as beginnings may be alike in all languages.
    """
    share = max(200, 2 * sample_bytes // docs_per_language)
    rows = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    start = F.pmod(F.xxhash64(F.lit("start"), id_col), F.greatest(F.length(text_col) - share + 1, F.lit(1))) + 1
    rows = rows.select(F.col(lang_col).alias("lang"), F.substring(text_col, start.cast("int"), share).alias("text"), F.xxhash64(id_col).alias("place"))
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))).filter(F.col("n") <= docs_per_language)
    samples: dict[str, bytes] = {}
    for row in first.orderBy("lang", "n").toLocalIterator():
        samples[row.lang] = (samples.get(row.lang, b"") + row.text.encode()[:share] + b" ")[:sample_bytes]
    return samples


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 40,
    sample_bytes: int = 8_192,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; the languages are those of ``labelled``.

    The samples are bounded by ``sample_bytes`` a language; every text is parsed
    whole.  Texts that are null or have no letter get ``und`` with score 0, as do
    all texts if ``labelled`` has none.  ``score`` compares the best language
    with the next (0.5: no difference; 1: the only one).  Ties go to the first
    language by code point.  Columns with these names are replaced.
    """
    samples = docs.sparkSession.sparkContext.broadcast(language_samples(labelled, id_col, text_col, lang_col, docs_per_language, sample_bytes))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(samples.value) if samples.value else None
        for batch, texts in text_blocks(batches, text_col):
            lettered = [parser is not None and _has_letter(t) for t in texts]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            at = np.flatnonzero(lettered)
            if len(at):
                bits = parser.phrase_bits([texts[i] for i in at])
                best = bits.argmin(0)
                least = bits.min(0)
                bits[best, np.arange(len(at))] = np.inf
                following = bits.min(0)
                scores[at] = np.where(np.isinf(following), 1, 1 - least / (least + following))
                for i, lang in zip(at, best, strict=True):
                    names[i] = parser.languages[lang]
            yield with_columns(batch, lang_pred=pa.array(names), score=pa.array(scores))

    docs = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")})
    return docs.mapInArrow(predict, docs.schema)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))
