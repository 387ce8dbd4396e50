"""Conventions the corpus operators share.

A document is a row with an integer ``doc_id`` and a string ``text``; a null
text counts as empty.  Operators pick the columns they need by name at the
start, so further columns of any name pass by without clashing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import run_folder


def documents(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def id_remainder(modulus: int) -> Column:
    """crc32 of ``doc_id`` written as text, modulo ``modulus``: a split of the
    documents that stays the same as tables grow.  A null id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % modulus


def slices(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Each batch of documents in slices of about ``size`` bytes of text, or
    one document, so that the memory of a task does not depend on batch sizes."""
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if held and held + (n or 0) > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += (n or 0) + 1
        if held:
            yield batch.slice(start)


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: work done once, and
    still there when executors are lost."""
    target = run_folder(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def folder(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def beside_texts(found: DataFrame, size: Column, most: int = 32 << 20) -> DataFrame:
    """The written table ``found``, ready to be joined with whole texts.

    If its rows, of ``size`` bytes each, come to less than ``most`` in all, it
    is sent to every task, which spares shuffling the texts; a larger one is
    left to a shuffled join."""
    total = found.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(found) if total < most else found
