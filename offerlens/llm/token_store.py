"""Token files made of compressed byte planes.

Documents are stored in ascending ``doc_id`` order.  Each row of the files is
a chunk of whole documents.  Its ids are cut into blocks of fixed size, and a
block is transposed into four planes: all lowest bytes, all second bytes and
so on.  The high planes are nearly constant and the low ones more regular than
mixed ids, so each plane compresses well by itself with zstandard.  A chunk's
index lists the compressed size of every plane, hence where each block starts,
and the ids and lengths of its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.text import documents, slices
from offerlens.llm.tokens import encoder, read_tokenizer

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK_BYTES = 1 << 20  # text encoded at once; a chunk holds whole slices of it
CHUNK = ("shard int, shard_start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
         "plane_sizes array<int>, planes binary")


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed byte planes of ``ids``, block by block, and their sizes."""
    press = zstandard.ZstdCompressor(level=3)
    planes = [
        press.compress(np.ascontiguousarray(plane).tobytes())
        for i in range(0, len(ids), block)
        for plane in ids[i:i + block].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpress, ends = zstandard.ZstdDecompressor(), np.cumsum(sizes)
    raw = [np.frombuffer(unpress.decompress(planes[e - n:e]), np.uint8) for n, e in zip(sizes, ends)]
    blocks = [np.ascontiguousarray(np.stack(raw[i:i + 4]).T).view("<u4").ravel() for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, tokenizer_path: str, target: str, end_id: int = 2) -> None:
    """Encode every whole text, close it with ``end_id`` and write the token
    files to the new folder ``target``.

    Null and empty texts are one end id.  Rows that share a ``doc_id`` follow
    each other, ordered by text.  No documents make an empty table.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard, before = encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, codes = [], [], []

        def chunk() -> pa.RecordBatch:
            sizes, planes = to_planes(np.concatenate(codes))
            row = {"shard": shard, "shard_start": before, "n_ids": sum(lengths), "doc_ids": doc_ids,
                   "doc_lengths": lengths, "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], CHUNK_ARROW)

        for batch in slices(batches, CHUNK_BYTES):
            ids, counts = pieces.encode(batch.column("text"), end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += counts.tolist()
            codes.append(ids)
            if sum(map(len, codes)) >= CHUNK_IDS:
                yield chunk()
                before, doc_ids, lengths, codes = before + sum(lengths), [], [], []
        if codes:
            yield chunk()
        pieces.forget()  # workers go on to other stages

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, CHUNK).write.parquet(target)


CHUNK_ARROW = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary()),
])


def read_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, the unsigned ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers, and the ``ids`` themselves."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids, lengths = from_planes(row["plane_sizes"], row["planes"]).tobytes(), np.array(row["doc_lengths"])
                ends = np.cumsum(lengths)
                parts = [ids[4 * (e - n):4 * e] for n, e in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(parts), row["shard"], np.int32)),
                     pa.array(row["shard_start"] + ends - lengths), pa.array(lengths, pa.int64()),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(parts, pa.binary())],
                    ["doc_id", "shard", "local", "n_tokens", "ids_crc32", "ids"],
                )

    chunks = spark.read.schema(CHUNK).parquet(source)
    found = chunks.mapInArrow(
        read, "doc_id bigint, shard int, local bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    # One row per shard (a task of the writing job), ordered by the documents it holds.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"), F.min(F.col("doc_ids")[0]).alias("first_doc"))
    earlier = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32", "ids")
