"""Toxicity scores from a weighted lexicon.

The lexicon holds beginnings of words that mark toxic texts, learned from
labelled rows and weighed by how much more often toxic texts have them.  Texts
and lexicon are folded first, so look-alike letters and digits put in place of
letters do not hide a word.  Aho-Corasick finds all entries in one pass over a
text; hits inside an exception phrase do not count.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import keep, slices

# Letters of other scripts that look like Latin ones, and digits and signs used as letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝкмтвнαβεικνορτυχωıɡ", "aeopcyxijsdhqwkmtbhabeiknoptuxwig"))
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
FOLD = str.maketrans(
    LOOK_ALIKES | SIGNS | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
    | {c: None for c in "­​‌‍⁠﻿"}
)
WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 9

Lexicon = tuple[tuple[tuple[str, float], ...], tuple[str, ...]]


def fold(text: str) -> str:
    """``text`` as words of plain lower-case letters with single spaces, one at either end."""
    return f" {' '.join(WORD.findall(text.lower().translate(FOLD)))} "


def _beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    return {w[:n] for w in words for n in range(min(SHORTEST, len(w)), min(LONGEST, len(w)) + 1)}


def learn_lexicon(
    labelled: DataFrame, sample: int = 20_000, support: float = 0.02, least_weight: float = 3.0,
    exceptions: Iterable[str] = (),
) -> Lexicon:
    """Weighted word beginnings, and exception phrases, from rows with ``text``
    and ``toxic`` (1 or 0).

    Fitted on about ``sample`` rows, chosen by hash.  An entry is in at least
    the share ``support`` of the toxic texts, which bounds the lexicon, and
    exp(``least_weight``) times as frequent there as in others.  Phrases of
    two words in ``exceptions``, or that hold an entry yet come mostly from
    texts that are not toxic, do not count as hits.
    """
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")).where(
        "toxic IN (0, 1)")
    share = min(1.0, sample / max(rows.count(), 1))
    # Kept, because every count below reads the sample.
    rows = keep(rows.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)), "labelled-sample")

    def count(of, wanted: str) -> dict[str, tuple[int, int]]:
        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                toxic, clean = Counter(), Counter()
                for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                    (toxic if label else clean).update(of(text))
                terms = list(toxic | clean)
                yield pa.RecordBatch.from_pydict(
                    {"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]},
                    pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))

        sums = rows.mapInArrow(tally, "term string, toxic bigint, clean bigint").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        return {t: (a, b) for t, a, b in sums.where(wanted).collect()}

    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    floor = max(5, math.ceil(support * n_toxic))

    def weight(toxic: int, clean: int) -> float:
        return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))

    found = count(_beginnings, f"toxic >= {floor}") if n_toxic and n_clean else {}
    strong = {t: weight(*n) for t, n in found.items() if t and weight(*n) >= least_weight}
    entries = {}
    for term in sorted(strong, key=lambda t: (len(t), t)):
        if any(term[:n] in entries for n in range(1, len(term))):
            continue
        # Spell the entry out as far as nearly all of its toxic texts go along.
        while longer := [t for t in strong if len(t) == len(term) + 1 and t.startswith(term)
                         and found[t][0] >= 0.95 * found[term][0]]:
            term = longer[0]
        entries[term] = strong[term]

    def phrases(text: str) -> set[str]:
        words = fold(text).split()
        hit = [any(w[:n] in entries for n in range(1, LONGEST + 1)) for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}

    harmless = count(phrases, "clean >= 3 AND clean > toxic") if entries else {}
    given = [fold(p).strip() for p in exceptions]
    return tuple(sorted(entries.items())), tuple(sorted({*harmless, *given} - {""}))


@functools.lru_cache(maxsize=2)
def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    entries, exceptions = lexicon
    found = ahocorasick.Automaton()
    for term, weight in entries:
        found.add_word(f" {term}", (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    found.make_automaton()
    return found


def score_text(text: str, lexicon: Lexicon) -> float:
    """From 0 (no hit) towards 1: the weights of all hits, divided by a factor
    that grows with the logarithm of the text's length."""
    entries, exceptions = lexicon
    if not entries:
        return 0.0
    folded = fold(text)
    hits, excused = [], []
    for end, (size, weight) in automaton(lexicon).iter(folded):
        (hits if weight else excused).append((end - size, end, weight))
    total = sum(w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in excused))
    return 1 - math.exp(-total / (1 + math.log1p(len(folded) / 2000)))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [score_text(t or "", shared.value) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(scores, float))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")
