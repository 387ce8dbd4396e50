"""SimHash near-duplicates by a generalised pigeonhole search.

A text's fingerprint has a bit for each of 64 majority votes among the hashes
of its shingles, so texts that share most shingles differ in few bits.  To
find all fingerprints within k bits, the 64 bits are dealt to parts, bits that
vary together into the same part.  Each part gets its own threshold (or none)
such that two fingerprints within k bits must agree within the threshold in at
least one part.  Dynamic programming picks the thresholds that leave the
fewest candidates; the candidates are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from offerlens.llm.graph import components
from offerlens.llm.text import documents, keep, slices

BUCKET = 4096  # fingerprints compared with each other at a time


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> bytes:
    """The 64-bit fingerprint of ``text`` as 8 bytes, highest first.

    Words are separated by ASCII white space, A-Z lower-cased; repeated
    shingles count each time, a shorter text is one shingle, no words give 0.
    """
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(s), seed) for s in shingles]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(votes * 2 > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed integer) per row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = b"".join(fingerprint(t, shingle) for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.frombuffer(made, ">i8").astype(np.int64))], ["doc_id", "print"])

    return documents(docs).mapInArrow(compute, "doc_id bigint, print bigint")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together (64 x 64), over all rows."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.column("print").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())], ["cell", "n"])

    sums = prints.select("print").mapInArrow(together, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(4096)
    for cell, n in sums.collect():
        found[cell] = n
    return found.reshape(64, 64)


def deal_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups, correlated bits in the same group."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: max((alike[b, c] for c in left if c != b), default=0))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_search(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, at the least estimated work.

    Two fingerprints within ``distance`` bits agree within t_i in some part i
    if the t_i + 1 sum to distance + 1.  Work is the keys to look up plus the
    pairs expected to meet by chance.
    """
    share = np.diag(together) / max(n, 1)
    meet = share**2 + (1 - share) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(2, distance + 3):
        groups = deal_bits(together, max(n, 1), parts)
        found: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            chance = float(np.prod(meet[group]))
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = dict(found)  # no threshold: part unused
            for spent, (cost, chosen) in found.items():
                for t in range(distance + 1 - spent):
                    keys = math.comb(len(group), t)
                    work = cost + n * keys + n * n / 2 * min(1.0, chance * sum(math.comb(len(group), i) for i in range(t + 1)))
                    if work < step.get(spent + t + 1, (math.inf,))[0]:
                        step[spent + t + 1] = (work, [*chosen, (group, t)])
            found = step
        best = min(best, found.get(distance + 1, (math.inf, [])), key=lambda x: x[0])
    return best[1]


def probes(plan: list[tuple[list[int], int]]) -> list[int]:
    """For each key to look up, the bits (as a signed mask) that must be equal:
    a part without any ``t`` of its bits."""
    masks = [sum(1 << (63 - b) for b in group if b not in free) for group, t in plan for free in combinations(group, t)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def link_sorted(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``prints`` within ``distance`` bits inside each
    run of equal ``group`` numbers; fewer links than rows."""
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    left, right, bits, at, away = [], [], prints.view(np.uint64), np.arange(len(prints)), 1
    while len(at := at[at + away < len(prints)]) and len(at := at[group[at] == group[at + away]]):
        near = at[np.bitwise_count(bits[at] ^ bits[at + away]) <= distance]
        for i in near[root[near] != root[near + away]].tolist():
            a, b = top(i), top(i + away)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + away)
        root, away = root[root], away + 1
    return prints[np.array(left, int)], prints[np.array(right, int)]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct fingerprints ``print``
    which lie within ``distance`` bits, directly or through others.

    Fingerprints that share a key are compared in blocks: a key with many of
    them is split, and each pair of its blocks is a group of its own, so no
    task gets more than two blocks of one key.
    """
    masks = probes(plan_search(bit_statistics(prints), prints.count(), distance))
    asked = F.explode(F.array(*[F.struct(F.lit(i).alias("probe"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]))
    keys = prints.select("print", asked.alias("p")).select(
        "print", "p.probe", F.col("print").bitwiseAND(F.col("p.mask")).alias("value"))
    shared = keys.groupBy("probe", "value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    grouped = (
        keys.join(shared, ["probe", "value"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("probe", "value", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "print")
    )
    by = ["probe", "value", "x", "y"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in [*by, "print"]])
                held = rows if held is None else np.concatenate([held, rows], axis=1)
            if held is None or not held.shape[1]:
                continue
            new = np.append(True, (held[:4, 1:] != held[:4, :-1]).any(axis=0))
            cut = held.shape[1] if batch is None else int(np.flatnonzero(new)[-1])  # the last group may go on
            a, b = link_sorted(np.cumsum(new)[:cut], held[4, :cut], distance)
            held = held[:, cut:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return grouped.repartition(*by).sortWithinPartitions(*by).mapInArrow(connect, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    (the smallest ``doc_id`` reachable over links) of every row of ``docs``.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null ``doc_id`` get a component but never name one.
    """
    found = keep(fingerprints(docs, shingle), "fingerprints")
    distinct = keep(found.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct, distance))
    rooted = distinct.join(roots.select(F.col("node").alias("print"), "root"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("print", "component_id")
    return found.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
