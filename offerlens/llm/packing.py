"""Concatenate and cut: pack documents into sequences of fixed length.

All documents form one long run of ids, cut every ``length`` ids, so only the
last sequence is not full.  The first pass encodes each document and notes
where it starts within its partition; a running sum over the partitions'
totals then gives every document its place in the whole run.  The second pass
cuts documents where sequences end.  No row is shuffled for the cutting: a
sequence that crosses partitions simply has pieces from each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import documents, keep, slices
from offerlens.llm.tokens import as_binary, encoder, read_tokenizer

ENCODED = "doc_id bigint, part int, part_start bigint, doc_tokens bigint, ids binary"


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit, closed by
    ``end_id``) with its partition and its start among that partition's ids."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, n = pieces.encode(batch.column("text"), end_id)
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(n), part, np.int32)), pa.array(starts), pa.array(n),
                 as_binary(ids, n)],
                ["doc_id", "part", "part_start", "doc_tokens", "ids"],
            )
        pieces.forget()  # workers go on to other stages

    return documents(docs).mapInArrow(encode, ENCODED)


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` ids.

    Per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence
    and its ``ids``.  Every id, the end id included, lies in exactly one piece,
    and the pieces of a sequence leave no gap.  Empty and null texts are one
    end id; rows that share a ``doc_id`` are packed one by one; no documents
    give no pieces.
    """
    encoded = keep(encode_documents(docs, tokenizer_path, end_id), "encoded-documents")
    # One row per task of the first pass, so the single-task window and the broadcast stay small.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    first = F.col("before") + F.col("part_start")
    cut = (
        encoded.join(F.broadcast(offsets), "part")
        .withColumn("first", first)
        .withColumn("sequence_id", F.explode(F.sequence(
            F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("doc_tokens") - 1) / length))))
        .withColumn("start", F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("first")))
        .withColumn("length", F.least(
            F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("first")) - F.col("start"))
    )
    return cut.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id",
        (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: one row per ``sequence_id`` with its ids in order."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(joined.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (ids, p) -> concat(ids, p.ids))").alias("ids")
    )
