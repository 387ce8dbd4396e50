"""Passages repeated across documents, removed by hashing short runs of lines.

A passage is a run of consecutive lines.  From every line the shortest run that
is long enough is hashed, once reading on and once reading back: whatever block
two documents share, these runs lie inside it and cover all of its lines.  Each
run leads to the document that holds it first, so the work grows with the number
of lines, however many documents share one.  Runs an earlier document has are
deleted from the later ones.  A line always stays in the first document that
has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import beside_texts, documents, keep, slices


def shortest_runs(words: list[int], least: int) -> set[tuple[int, int]]:
    """First and last line of the shortest runs of at least ``least`` words that
    start or end at each line, given the number of words per line."""
    runs, start, held = set(), 0, 0
    for end, n in enumerate(words):
        held += n
        while held - words[start] >= least:
            held -= words[start]
            start += 1
        if held >= least:
            runs.add((start, end))
    end, held = -1, 0
    for start, n in enumerate(words):
        while held < least and end + 1 < len(words):
            end += 1
            held += words[end]
        if held < least:
            break
        runs.add((start, end))
        held -= n
    return runs


def repeated_lines(docs: DataFrame, block_words: int = 30) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of its lines that lie in a
    block of at least ``block_words`` words shared with an earlier document.

    Empty lines do not count as lines here; those inside a block go with it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, hashes, firsts, lasts = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lines = [(at, line.strip().encode(), len(line.split())) for at, line in enumerate(text.split("\n")) if line.strip()]
                for start, end in shortest_runs([n for _, _, n in lines], block_words):
                    run = b"\n".join(line for _, line, _ in lines[start:end + 1])
                    ids.append(doc_id)
                    hashes.append(int.from_bytes(blake2b(run, digest_size=8).digest(), "little", signed=True))
                    firsts.append(lines[start][0])
                    lasts.append(lines[end][0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
                ["doc_id", "hash", "start", "end"])

    runs = keep(documents(docs).where("doc_id IS NOT NULL").mapInArrow(
        cut, "doc_id bigint, hash bigint, start int, end int"), "runs-of-lines")
    first = runs.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(
        "first_doc < last_doc")
    repeated = runs.join(first, "hash").where("first_doc < doc_id")
    return repeated.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs")).select(
        "doc_id", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"])))).alias("lines"))


def remove_repeated_lines(docs: DataFrame, block_words: int = 30) -> DataFrame:
    """``docs`` with repeated blocks deleted from ``text``, and ``removed_lines``.

    All other columns stay as they are.  A text that was repeated as a whole
    becomes empty.  Documents are ordered by ``doc_id``; rows that share one
    count as one document; null ids and null texts stay as they are.
    """
    packed = docs.select(F.col("doc_id").cast("bigint").alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    gone = keep(repeated_lines(docs, block_words).withColumnRenamed("doc_id", "key"), "repeated-lines")
    gone = beside_texts(gone, 32 + 4 * F.size("lines"))
    parts = F.split("doc.text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "lines")
    text = F.when(F.col("lines").isNull() | F.col("doc.text").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(parts, i)), "\n"))
    return packed.join(gone, "key", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns],
        F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines"))
