"""Hard negatives for contrastive training: for an anchor and one of its nearest
rows of the same label, the rows of other labels that score just below it.

Both searches are joins above a threshold.  Every task indexes its rows by
dimension, the dimensions with most weight first, and leaves a row's last
dimensions out once the norms of what remains, the row's and the anchors', can
no longer reach the lowest threshold.  Scores add up dimension by dimension;
a pair is dropped when its score so far and the remaining norms stay below the
anchor's threshold, and only what is left is completed.  Thresholds rise as an
anchor finds enough rows, and anchors that found too few are searched again with
a lower one.

Anchors are sent to all tasks in blocks of bounded size, so the rows are read
once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import keep
from offerlens.sources.tables import spread

STEP = 8  # dimensions added to the scores at once
GROUP = 256  # anchors scored together
EXACT = float(1 << 52)  # inner products of vectors with smaller squared norms are exact in doubles
FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down, of
    all rows that can be scored.  Of rows that share ``vec_id`` the smallest stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = whole.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return whole.where(squares < EXACT).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column, shorter ones filled up with zeros."""
    values, lengths = column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def score_pairs(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, row and inner product of every pair that reaches the anchor's ``least``."""
    rest = lambda x: np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])[:, ::STEP]  # norms from every STEP-th dimension on
    row_rest, anchor_rest = rest(rows), rest(anchors)
    # How many steps of each row the index holds: up to where the rest cannot reach any threshold alone.
    held = (row_rest * anchor_rest.max(axis=0) * (1 + 1e-9) >= least.min()).sum(axis=1)
    order = np.argsort(-held, kind="stable")
    order = order[:np.count_nonzero(held)]
    held, rows, row_rest = held[order], rows[order], row_rest[order]
    score, steps = np.zeros((len(anchors), len(order))), row_rest.shape[1]
    for k in range(steps):
        n = int(np.searchsorted(-held, -k, "left"))  # rows whose index holds step k
        part = slice(k * STEP, (k + 1) * STEP)
        score[:, :n] += anchors[:, part] @ rows[:n, part].T
    ends = np.concatenate([row_rest, np.zeros((len(order), 1))], axis=1)[np.arange(len(order)), held]
    far = np.concatenate([anchor_rest, np.zeros((len(anchors), 1))], axis=1)[:, held]
    a, r = np.nonzero(score + far * ends * (1 + 1e-9) >= least[:, None])
    total = score[a, r]
    for k in np.unique(held[held < steps]):
        late = np.flatnonzero(held[r] == k)
        total[late] += np.einsum("ij,ij->i", anchors[a[late], k * STEP:], rows[r[late], k * STEP:])
    reach = total >= least[a]
    return a[reach], order[r[reach]], total[reach]


class Windows:
    """The best rows of a group of anchors so far, ``most`` per anchor and slot.

    A slot takes scores from ``low`` to ``high``."""

    def __init__(self, table: pa.Table, width: int, most: int):
        self.ids, self.labels = table["anchor_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.most = matrix(table["vector"].combine_chunks(), width), most
        slots = int(pc.max(pc.list_value_length(table["lows"])).as_py())
        self.low, self.high = np.full((2, len(self.ids), slots), np.inf)
        for bounds, name in ((self.low, "lows"), (self.high, "highs")):
            n = pc.list_value_length(table[name]).to_numpy()
            bounds[np.arange(slots) < n[:, None]] = table[name].combine_chunks().flatten().to_numpy()
        self.best = np.empty((0, 3), np.int64)  # slot number over all anchors, minus score, vec_id

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same: bool) -> None:
        least = self._least()
        a, r, score = score_pairs(self.vectors, least, rows)
        fits = ((labels[r] == self.labels[a]) == same) & (ids[r] != self.ids[a])
        a, r, score = a[fits], r[fits], score[fits].astype(np.int64)
        new = []
        for slot in range(self.low.shape[1]):
            at = (score >= self.low[a, slot]) & (score <= self.high[a, slot])
            new.append(np.stack([a[at] * self.low.shape[1] + slot, -score[at], ids[r[at]]], axis=1))
        best = np.concatenate([self.best, *new])
        best = best[np.lexsort(best.T[::-1])]
        place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0], "left")
        self.best = best[place < self.most]

    def _least(self) -> np.ndarray:
        """Below this score no row can enter any slot of the anchor."""
        least, n = self.low.ravel().copy(), np.bincount(self.best[:, 0], minlength=self.low.size)
        full = np.flatnonzero(n == self.most)
        least[full] = -self.best[np.cumsum(n)[full] - 1, 1]
        return least.reshape(self.low.shape).min(axis=1)


def search(rows: DataFrame, anchors: DataFrame, same: bool, most: int, block_bytes: int) -> DataFrame:
    """For every slot of every anchor its ``most`` best rows with the ``same``
    label or another: ``anchor_id``, ``slot``, ``vec_id``, ``score``, ``rank``.

    ``anchors`` has ``anchor_id``, ``label``, ``vector`` and the lists ``lows``
    and ``highs``, one score window per slot.  Ties go to the smaller ``vec_id``.
    """
    spark = rows.sparkSession
    n, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, width or 0, 1)
    blocks = max(1, -(-n * (width + 20) * 8 // block_bytes))
    found = []
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(mine.toArrow())

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = sent.value
            groups = [Windows(table.slice(i, GROUP), width, most) for i in range(0, len(table), GROUP)]
            for batch in batches:
                vectors = matrix(batch.column("vector"), width)
                heavy = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                for group in groups:
                    whole, group.vectors = group.vectors, group.vectors[:, heavy]
                    group.add(ids, labels, vectors[:, heavy], same)
                    group.vectors = whole
            for group in groups:
                anchor, slot = np.divmod(group.best[:, 0], group.low.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.ids[anchor]), pa.array(slot.astype(np.int32)),
                     pa.array(group.best[:, 2]), pa.array(-group.best[:, 1])], schema=FOUND)

        best = rows.mapInArrow(scan, "anchor_id bigint, slot int, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        found.append(keep(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "best-rows"))
        sent.destroy()
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def search_until_full(
    rows: DataFrame, anchors: DataFrame, lows: Sequence[Column], same: bool, most: int, block_bytes: int,
) -> DataFrame:
    """``search`` with the thresholds ``lows`` one after another: an anchor whose
    slots are not all full is searched again with the next."""
    done = None
    for i, low in enumerate(lows):
        found = search(rows, anchors.withColumn("lows", low), same, most, block_bytes)
        if i < len(lows) - 1:
            full = found.where(F.col("rank") == most).groupBy("anchor_id").agg(F.count("*").alias("full"))
            full = anchors.join(full, "anchor_id").where(F.col("full") == F.size("highs")).select("anchor_id")
            anchors, full = keep(anchors.join(full, "anchor_id", "left_anti"), "open-anchors"), keep(full, "full-anchors")
            found = found.join(full, "anchor_id", "left_semi")
        done = found if done is None else done.union(found)
        if i < len(lows) - 1 and anchors.isEmpty():
            break
    return done


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, block_bytes: int = 32 << 20,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``,
    ``label``) that meet the condition ``anchor``.

    A score is the inner product of whole numbers, the components times
    ``scale``, rounded down.  An anchor's positives are its ``positives`` best
    other rows of the same label.  For each positive, the ``negatives`` best rows
    of other labels are returned whose score lies within ``window``, in percent
    of the positive's; ties go to the smaller ``vec_id``.  Fewer are returned if
    there are fewer.

    Rows with a null id, label, vector or component, with a component that is
    not finite, or so long that their scores could be inexact take no part.
    Shorter vectors count as filled up with zeros.  An empty table gives no rows.
    """
    rows = spread(keep(whole_vectors(vectors, scale), "whole-vectors"))
    anchors = rows.where(anchor).withColumnRenamed("vec_id", "anchor_id")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    near = search_until_full(
        rows, anchors.withColumn("highs", F.array(F.lit(float("inf")))),
        [F.array(square / 2), F.array(square / 4), F.array(F.lit(float("-inf")))], True, positives, block_bytes)
    near = keep(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            (F.col("rank") - 1).alias("slot")), "positives")
    low, high = window
    # A negative's score times 100 lies from low to high times the positive's; none does if that is negative.
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("near"))
    bound = lambda share: F.transform("near", lambda p: F.floor(p["positive_score"] * share / F.lit(100.0)).cast("double"))
    least = lambda share: F.transform("near", lambda p: F.ceil(p["positive_score"] * share / F.lit(100.0)).cast("double"))
    asked = keep(anchors.join(scores, "anchor_id").withColumn("highs", bound(high)), "asked-windows")
    hard = search_until_full(rows, asked, [least((low + high) // 2), least(low)], False, negatives, block_bytes)
    return hard.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
