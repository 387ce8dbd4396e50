"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of a
language.  Text of that language falls into few long phrases, other text into
many short ones, so the language that needs the fewest phrases wins, each
phrase weighed by the bits it takes to point into that language's sample.

A suffix automaton of the sample finds the longest match while reading the
text once.  Here it is laid out as a table of steps (state and letter to state
and phrases closed), so that numpy moves many stretches of text at a time.
"""

from __future__ import annotations

import functools
import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import slices

STRETCH = 256  # letters read in one go; a phrase ends where a stretch does
UNKNOWN = "und"
DIGITS = 64  # codes that spell rare letters, up to three for one
SPELLED = 255  # stands for a rare letter until it is spelled


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Steps of the automaton that accepts every substring of ``text``."""
    steps, link, size, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(steps)
        steps.append({})
        size.append(size[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in steps[at]:
            steps[at][letter] = new
            at = link[at]
        if at >= 0:
            onto = steps[at][letter]
            if size[onto] == size[at] + 1:
                link[new] = onto
            else:
                copy = len(steps)
                steps.append(dict(steps[onto]))
                size.append(size[at] + 1)
                link.append(link[onto])
                while at >= 0 and steps[at].get(letter) == onto:
                    steps[at][letter] = copy
                    at = link[at]
                link[onto] = link[new] = copy
        last = new
    return steps


class Parser:
    """Counts the phrases texts need in each language of ``samples``."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        seen = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        letters = [c for c, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))]
        # 0: space and all that is no letter, 1: a letter no sample has, 2: filling after a text's end.
        # With more letters than one byte can tell apart, the rarer ones are spelled in DIGITS codes of their own.
        letters, rare = (letters, []) if len(letters) <= 252 else (letters[:252 - DIGITS], letters[252 - DIGITS:])
        self.digit = len(letters) + 3
        self.width = self.digit + (DIGITS if rare else 0)
        self.spelled = 1 if len(rare) <= DIGITS else 2 if len(rare) <= DIGITS**2 else 3
        self.rank = np.zeros(sys.maxunicode + 1 if rare else 0, np.int32)
        self.codes = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
        for i, c in enumerate(letters):
            self.codes[ord(c)] = i + 3
        for i, c in enumerate(rare):
            self.codes[ord(c)], self.rank[ord(c)] = SPELLED, i
        self.tables, self.bits = [], []
        for _, text in samples:
            code = self.encode(text)
            self.tables.append(self._table(suffix_automaton(code.tolist())))
            self.bits.append(math.log2(len(code) + 2))

    def encode(self, text: str) -> np.ndarray:
        """Letter codes of ``text``, with one 0 for each stretch without letters."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        code = self.codes[points]
        if len(self.rank) and (rare := code == SPELLED).any():
            size = np.where(rare, self.spelled, 1)
            first, rank = (np.cumsum(size) - size)[rare], self.rank[points[rare]]
            code = np.repeat(code, size)
            for k in range(self.spelled):
                code[first + k] = self.digit + rank // DIGITS**k % DIGITS
        return code[(code > 0) | (np.append(np.uint8(1), code[:-1]) > 0)]

    def _table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """Entry ``state * width + letter`` is ``4 * width * next + phrases closed``."""
        root = np.full(self.width, 1, np.int64)  # a letter unknown here is a phrase of its own
        root[2] = 0
        for letter, to in steps[0].items():
            root[letter] = 4 * self.width * to
        table = np.tile(root + 1, (len(steps), 1))  # no step: close the phrase, start again with this letter
        table[0] = root
        for state, row in enumerate(steps):
            for letter, to in row.items():
                table[state, letter] = 4 * self.width * to
        return table.ravel().astype(np.int64 if table.max() >= 2**31 else np.int32)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrase counts (a row per text, a column per language) and whether
        each text has a letter."""
        codes = [self.encode(t) for t in texts]
        n = np.array([-(-len(c) // STRETCH) for c in codes], np.int64)
        rows = np.full((int(n.sum()), STRETCH), 2, np.uint8)
        flat, ends = rows.reshape(-1), np.cumsum(n)
        for code, end, k in zip(codes, ends, n):
            flat[(end - k) * STRETCH:(end - k) * STRETCH + len(code)] = code
        columns, owner = np.ascontiguousarray(rows.T), np.repeat(np.arange(len(texts)), n)
        found = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, closed = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for letters in columns:
                step = table[state + letters]
                state = step >> 2
                closed += step & 3
            found[:, k] = np.bincount(owner, closed + (state > 0), len(texts))
        return found, np.array([bool((c > 0).any()) for c in codes])


@functools.lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def sample_languages(
    labelled: DataFrame, texts: int = 150, letters: int = 200
) -> tuple[tuple[str, str], ...]:
    """A bounded sample per non-null ``lang``: a stretch of at most ``letters``
    characters from at most ``texts`` different texts, chosen by hash."""
    at = F.xxhash64("text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))
    start = F.pmod(at, F.greatest(F.length("text") - letters + 1, F.lit(1))).cast("int") + 1
    rows = (
        labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", at.alias("at"), F.substring("text", start, F.lit(letters)).alias("text")).distinct()
        .withColumn("rank", rank).where(F.col("rank") <= texts).select("lang", "text").collect()
    )
    found: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, rows)):
        found.setdefault(lang, []).append(text)
    return tuple((lang, " ".join(parts)) for lang, parts in found.items() if any(c.isalpha() for p in parts for c in p))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """All columns of ``docs`` in ``doc``, with ``lang_pred`` and ``score``.

    ``score`` is how much shorter the best language's parse is than the
    second best's, from 0 (no difference) to 1.  A null text, a text without
    letters and any text when nothing was learned are ``und`` with score 0;
    equally good languages go to the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = parser(shared.value)
        bits = np.array(parse.bits)
        whole = (b.append_column("text", b.column("doc").field("text")) for b in batches)
        for batch in slices(whole):
            cost, letters = parse.phrases([t or "" for t in batch.column("text").to_pylist()])
            if len(bits):
                cost = cost * bits
                best, two = cost.argmin(axis=1), np.sort(cost, axis=1)[:, :2]
                score = 1 - two[:, 0] / np.maximum(two[:, -1], 1e-9) if len(bits) > 1 else np.ones(len(cost))
            else:
                letters[:] = False
                best, score = np.zeros(len(letters), int), np.zeros(len(letters))
            names = [parse.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                ["doc", "lang_pred", "score"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kind = packed.schema["doc"].dataType.simpleString()
    return packed.mapInArrow(predict, f"doc {kind}, lang_pred string, score double")
