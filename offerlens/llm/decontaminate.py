"""Benchmark passages in documents, found through edit-distance hashing.

Comparing every window of a corpus with every benchmark item by edit distance
is out of reach, but the CGK embedding turns edit distance into Hamming
distance: a walk reads a word at each step and, by a random bit for step and
word, moves on or reads it again.  Two passages that differ by few edits soon
walk in step again, so their walks show the same word at most steps.  Hashing
the words shown at a few random steps, several times over, then brings nearly
every such pair together at least once, and the exact edit distance decides.

Windows start at every word of every text and have the size of the items they
are hashed with.  A window that holds too few words of the items of its size to be
within reach of any is passed over first; that never loses a match.

How often to hash is measured, not assumed: made-up copies of the items, each
with as many edits as are allowed, are hashed until enough of them are found.
Items of a few words are found as they are.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import documents, slices

SEPARATOR = re.compile(r"[\W_]+")
CLASS_RATIO = 1.15  # longest to shortest item hashed with windows of one size
SAMPLED = 4  # steps per hash
COPIES = 400  # edited copies, at least, on which the recall of each size is measured
MOST_ROUNDS = 200
MIX = np.uint64(0x9E3779B97F4A7C15)
ITEMS_AT_ONCE = 20_000


def words_of(text: str) -> list[str]:
    """Lower-case words; punctuation only separates them."""
    return [w for w in SEPARATOR.split(text.lower()) if w]


def edits_inside(item: list[int], text: list[int]) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text``
    (the bit-parallel form of the dynamic program)."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, edits = full, 0, len(item)
    best = edits
    for word in text:
        match = where.get(word, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, edits)
    return best


def edited(item: list[int], edits: int, rng: np.random.Generator) -> list[int]:
    """``item`` with ``edits`` words replaced by others (0), left out or put in at random."""
    words = list(item)
    for kind in rng.integers(0, 3, edits):
        at = int(rng.integers(0, len(words)))
        words[at:at + int(kind != 2)] = [0] * int(kind != 1)
    return words


class Matcher:
    """Finds items (ids and words) in texts: those of ``exact_below`` words or more
    within a share of word edits, shorter ones as exact sequences."""

    def __init__(self, items: tuple, share: float, recall: float, exact_below: int, seed: int = 11):
        self.items, self.share = items, share
        vocabulary = sorted({w for _, words in items for w in words})
        self.ids = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: a word of no item
        self.coded = [[self.ids[w] for w in words] for _, words in items]
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(1, 2**64, len(vocabulary) + 1, dtype=np.uint64)
        lengths = {len(c) for c in self.coded}
        self.short = {n: self._sequences(n) for n in lengths if 0 < n < exact_below}
        self.classes, lengths = [], sorted(n for n in lengths if n >= max(exact_below, 2))
        while lengths:
            low = lengths[0]
            members = np.array([i for i, c in enumerate(self.coded) if low <= len(c) <= low * CLASS_RATIO])
            lengths = [n for n in lengths if n > low * CLASS_RATIO]
            longest = max(len(self.coded[i]) for i in members)
            own = np.zeros(len(vocabulary) + 1, bool)
            own[np.concatenate([self.coded[i] for i in members])] = True
            whole = self._rows([self.coded[i] for i in members], low)
            of = np.arange(max(COPIES, len(members))) % len(members)
            copies = self._rows([edited(self.coded[members[i]], int(share * len(self.coded[members[i]])), rng) for i in of], low)
            hashes, missed = [], np.ones(len(of), bool)
            while missed.sum() > (1 - recall) * len(of) and len(hashes) < MOST_ROUNDS:
                steps = np.sort(rng.choice(2 * low - 1, min(SAMPLED, 2 * low - 1), replace=False))
                turns = rng.integers(0, 2**63, int(steps[-1]) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                shown = np.zeros((len(steps), len(vocabulary) + 1), bool)
                keys, _ = self.hash(whole, np.arange(len(members)) * 2 * low, steps, turns, shown, True)
                made, walks = self.hash(copies, np.flatnonzero(missed) * 2 * low, steps, turns, shown)
                walks = np.flatnonzero(missed)[walks]
                missed[walks[made == keys[of[walks]]]] = False
                order = np.argsort(keys, kind="stable")
                hashes.append((steps, turns, shown, keys[order], members[order]))
            self.classes.append((low, math.ceil(low - 2 * share * longest), own, hashes))
        self.room = np.zeros(2 * max([low for low, *_ in self.classes] + [*self.short, 0]) + 1, np.int32)

    @staticmethod
    def _rows(texts: list[list[int]], low: int) -> np.ndarray:
        """The first 2 * ``low`` words of each text, filled up with 0, one after another."""
        flat = np.zeros((len(texts), 2 * low), np.int32)
        for row, text in zip(flat, texts):
            row[:min(len(text), 2 * low)] = text[:2 * low]
        return flat.ravel()

    def _keys(self, words: np.ndarray, n: int) -> np.ndarray:
        """One number for every ``n`` words in a row."""
        keys = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for i in range(n):
            keys = (keys ^ self.codes[words[i:i + len(keys)]]) * MIX
        return keys

    def _sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        members = np.array([i for i, c in enumerate(self.coded) if len(c) == n])
        keys = np.array([self._keys(np.array(self.coded[i]), n)[0] for i in members], np.uint64)
        order = np.argsort(keys)
        return keys[order], members[order]

    def hash(
        self, words: np.ndarray, at: np.ndarray, steps: np.ndarray, turns: np.ndarray, seen: np.ndarray, note: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """The words that walks from the positions ``at`` show at ``steps``, as
        one number each, and which walks these are.

        A walk moves on if the top bit of the shown word's code times the step's
        number in ``turns`` is set.  ``seen`` has the words that items show at
        these steps.  With ``note`` it is filled in, else walks that show any
        other word end early.
        """
        walks, key, k, at = np.arange(len(at)), np.zeros(len(at), np.uint64), 0, at.copy()
        for step, turn in enumerate(turns):
            shown = words[at]
            if step == steps[k]:
                if note:
                    seen[k][shown] = True
                else:
                    on = np.flatnonzero(seen[k][shown])
                    walks, key, at, shown = walks[on], key[on], at[on], shown[on]
                key = (key ^ shown.astype(np.uint64)) * MIX
                key ^= key >> np.uint64(29)
                k += 1
            at += (self.codes[shown] * turn >> np.uint64(63)).astype(np.int64)
        return key, walks

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, first word of the window) for every item in every text."""
        coded = [np.fromiter(map(self.ids.get, w, [0] * len(w)), np.int32, len(w)) for w in map(words_of, texts)]
        ends = np.cumsum([len(c) for c in coded])
        words = np.concatenate([*coded, self.room])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n, (keys, members) in self.short.items():
            made = self._keys(words, n)
            for at in np.flatnonzero(np.isin(made, keys)).tolist():
                text, i = int(np.searchsorted(ends, at, "right")), int(members[np.searchsorted(keys, made[at])])
                if at + n <= ends[text] and words[at:at + n].tolist() == self.coded[i]:
                    best.setdefault((text, i), (0, at - int(ends[text] - len(coded[text]))))
        for low, least, own, hashes in self.classes:
            known = np.append(0, np.cumsum(own[words]))
            start = np.flatnonzero(known[low:] - known[:-low] >= max(least, 1))
            tried = set()
            for steps, turns, seen, keys, members in hashes if len(start) else []:
                made, walks = self.hash(words, start, steps, turns, seen)
                left, right = np.searchsorted(keys, made), np.searchsorted(keys, made, "right")
                for k in np.flatnonzero(right > left):
                    tried.update((int(start[walks[k]]), int(i)) for i in members[left[k]:right[k]])
            for at, i in sorted(tried):
                text, item = int(np.searchsorted(ends, at, "right")), self.coded[i]
                reach = int(self.share * len(item))
                if (text, i) in best and not best[text, i][0]:
                    continue
                begin = ends[text] - len(coded[text])
                edits = edits_inside(item, words[max(begin, at - reach):min(ends[text], at + len(item) + reach)].tolist())
                if edits <= reach and (text, i) not in best or edits < best.get((text, i), (0, 0))[0]:
                    best[text, i] = edits, int(at - begin)
        return [(text, i, edits, at) for (text, i), (edits, at) in best.items()]


@functools.lru_cache(maxsize=1)
def matcher_of(items: tuple, share: float, recall: float, exact_below: int) -> Matcher:
    """One matcher per worker process, kept between tasks."""
    return Matcher(items, share, recall, exact_below)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.15, recall: float = 0.97, exact_below: int = 8, least_words: int = 1,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``at`` (in words) for every
    benchmark item that a document holds within ``share`` word edits.

    Hashing is repeated until the share ``recall`` of made-up copies with that
    many edits is found.  Items of fewer than ``exact_below`` words are found only
    where all their words stand in a row, and those of fewer than ``least_words``
    not at all.  Null texts hold nothing; items with equal words are all reported;
    no documents or no items give no rows.  The benchmark is worked through in
    blocks, each against all documents.
    """
    spark, schema = docs.sparkSession, "doc_id bigint, item_id bigint, edits int, at bigint"
    wanted = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    blocks, found = max(1, -(-wanted.count() // ITEMS_AT_ONCE)), None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        same: dict[tuple[str, ...], list[int]] = {}
        for item_id, text in part.collect():
            same.setdefault(tuple(words_of(text)), []).append(item_id)
        items = spark.sparkContext.broadcast(tuple((tuple(ids), w) for w, ids in sorted(same.items(), key=str) if len(w) >= max(least_words, 1)))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = matcher_of(items.value, share, recall, exact_below)
            for batch in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [{"doc_id": ids[text], "item_id": item_id, "edits": edits, "at": at}
                        for text, i, edits, at in matcher.find(batch.column("text").to_pylist())
                        for item_id in matcher.items[i][0]]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("at", pa.int64())]))

        made = documents(docs).mapInArrow(search, schema)
        found = made if found is None else found.union(made)
    return found
