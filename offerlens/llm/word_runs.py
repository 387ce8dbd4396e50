"""Stretches of text that repeat with a period, such as a phrase said over and over.

A run of period ``q`` and at least ``4 * q`` words holds four equal words at
some grid points ``i, i + q, i + 2q, i + 3q`` with ``i`` a multiple of ``q``.
So each period needs only every ``q``-th word, n/1 + n/2 + ... words in all.
How far such a place extends is the longest common extension (LCE) of the
suffixes at ``i`` and ``i + q``.  Only suffixes at the positions of a
difference cover are sorted, a fifth of all; any two suffixes reach positions
of the cover after the same few words, and from there the LCE is a minimum over
the sorted suffixes' common prefixes, which a sparse table gives at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offerlens.llm.text import documents, slices

# Every difference modulo PERIOD is the difference of two elements of COVER.
PERIOD, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
WAITING = 1 << 18  # grid places examined at once

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _meeting_points() -> np.ndarray:
    """For positions ``i`` and ``i + d``, both modulo PERIOD: after how many
    words both lie in the cover."""
    step = np.arange(PERIOD)
    inside = np.isin(step, COVER)
    both = inside[(step[:, None, None] + step) % PERIOD] & inside[(step[:, None, None] + step[:, None] + step) % PERIOD]
    return both.argmax(axis=2)


class Extensions:
    """Longest common extensions within ``words``, positive codes of which the last is unique."""

    MEET = _meeting_points()

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, words.dtype)])
        columns = len(words) // PERIOD + 1
        # Row c, column k of every table below is the suffix at k * PERIOD + COVER[c].
        at = np.arange(columns) * PERIOD + COVER[:, None]
        real = at < len(words)
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, PERIOD)[np.minimum(at, len(words))]
        rows = np.ascontiguousarray(blocks.astype(">u4")).view(f"S{4 * PERIOD}")[..., 0]
        levels = [np.unique(rows, return_inverse=True)[1].reshape(at.shape).astype(np.int64) + 1]
        distinct, step = int(real.sum()), 1
        while step < columns and len(np.unique(levels[-1][real])) < distinct:
            after = np.zeros_like(levels[-1])
            after[:, :-step] = levels[-1][:, step:]
            pair = levels[-1] * (after.max() + 1) + after
            levels.append(np.unique(pair, return_inverse=True)[1].reshape(at.shape) + 1)
            step *= 2
        row, column = np.nonzero(real)
        order = np.argsort(levels[-1][real])
        row, column = row[order], column[order]
        self.rank = np.zeros(at.shape, np.int64)
        self.rank[row, column] = np.arange(len(order))
        self.place = np.zeros(PERIOD, np.int64)
        self.place[COVER] = np.arange(len(COVER))
        # Common prefixes of neighbours in order: whole blocks by the levels, then single words.
        a, b, same = column[:-1].copy(), column[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            equal = levels[k][row[:-1], np.minimum(a, columns - 1)] == levels[k][row[1:], np.minimum(b, columns - 1)]
            equal &= (a < columns) & (b < columns)
            jump = equal * (1 << k)
            a, b, same = a + jump, b + jump, same + jump
        first, second = a * PERIOD + COVER[row[:-1]], b * PERIOD + COVER[row[1:]]
        self.minima = [same * PERIOD + self._few(first, second)]
        while 2 << (len(self.minima) - 1) <= len(same):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _few(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many of the next PERIOD words agree."""
        last, step = len(self.words) - 1, np.arange(PERIOD)
        differ = self.words[np.minimum(i[:, None] + step, last)] != self.words[np.minimum(j[:, None] + step, last)]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), PERIOD)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of words that agree from ``i`` and from ``j`` on (``i`` is never ``j``)."""
        near, meet = self._few(i, j), self.MEET[i % PERIOD, (j - i) % PERIOD]
        out, far = near.copy(), np.flatnonzero(near >= meet)
        x, y = i[far] + meet[far], j[far] + meet[far]
        x, y = (self.rank[self.place[p % PERIOD], p // PERIOD] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            out[far[at]] = meet[far[at]] + np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def grid_places(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods where four words a period apart are equal, in groups."""
    held, periods, n = [], [], 0
    for q in range(1, longest // 4 + 1):
        grid = words[::q]
        equal = grid[1:] == grid[:-1]
        found = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:])
        for part in range(0, len(found), WAITING):
            held.append(found[part:part + WAITING] * q)
            periods.append(np.full(len(held[-1]), q))
            n += len(held[-1])
            if n >= WAITING:
                yield np.concatenate(held), np.concatenate(periods)
                held, periods, n = [], [], 0
    if n:
        yield np.concatenate(held), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Start, end and period of every run in ``words``, by start, then period.

    ``words`` are positive codes; texts in it end with a code that occurs once,
    and ``longest`` bounds their lengths."""
    extend, found = None, [np.empty((0, 3), np.int64)]
    for i, q in grid_places(words, longest):
        extend = extend or Extensions(words)
        ahead = extend(i, i + q)
        i, q, ahead = (x[ahead > 2 * q] for x in (i, q, ahead))
        # Go on from the first grid place of each run only.
        first = i < q
        rest = np.flatnonzero(~first)
        first[rest] = extend(i[rest] - q[rest], i[rest]) < q[rest]
        i, q, ahead = i[first], q[first], ahead[first]
        # The run starts less than a period earlier: the greatest b from which at least b words agree.
        low, high = np.zeros_like(i), np.minimum(i, q - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            enough = extend(i - middle, i - middle + q) >= middle
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        run = np.stack([i - low, i + q + ahead, q], axis=1)
        found.append(run[run[:, 1] - run[:, 0] >= np.maximum(least, 4 * q)])
    runs = np.concatenate(found)
    # Multiples of a run's smallest period give the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts)).astype(np.int32)


def collapse_batch(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """The runs and the collapsed texts of a batch of documents."""
    split = pc.ascii_split_whitespace(batch.column("text"))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")  # white space at either end leaves an empty string
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    counts = np.bincount(owner, minlength=batch.num_rows)
    starts = _offsets(counts)[:-1].astype(np.int64)
    # Texts follow each other, each closed by a code of its own.
    codes = words.dictionary_encode()
    run_on = np.empty(len(words) + batch.num_rows, np.int32)
    run_on[np.arange(len(words)) + owner] = codes.indices.to_numpy() + 1
    shifted = starts + np.arange(batch.num_rows)
    run_on[shifted + counts] = len(codes.dictionary) + 1 + np.arange(batch.num_rows)
    runs = find_runs(run_on, int(counts.max(initial=0)), least)
    text_of = np.searchsorted(shifted, runs[:, 0], "right") - 1
    # Words after a run's first period go: +1 where such a stretch starts, -1 where it ends.
    edges = np.zeros(len(run_on) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges)[np.arange(len(words)) + owner] == 0
    left = pa.ListArray.from_arrays(_offsets(np.bincount(owner[kept], minlength=batch.num_rows)), words.filter(pa.array(kept)))
    spans = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - shifted[text_of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(RUN))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(_offsets(np.bincount(text_of, minlength=batch.num_rows)), spans),
         pc.binary_join(left, " ")],
        ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs`` and the text ``collapsed``.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least ``least`` words and four times its smallest period that
    cannot be extended; ``runs`` lists start, length and period by start, then
    period.  ``collapsed`` has each run's first period only, its words joined
    by one space.  A null or empty text has no runs and collapses to an empty
    one; repeated rows are treated one by one; no documents give no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield collapse_batch(batch, least)

    return documents(docs).mapInArrow(
        collapse, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
