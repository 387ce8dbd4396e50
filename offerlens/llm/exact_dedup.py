"""Exact duplicates, found through counting quotient filters.

Every partition builds filters over the fingerprints of its texts.  A filter
splits a fingerprint into a quotient, which is a place in a table, and a
remainder kept in a slot at or after that place; two bits per slot tell where
the runs of each quotient lie, so nothing of the fingerprint is lost.  Filters
of the same fingerprint range merge by their sorted remainders, adding up
counts.  Only texts whose fingerprint counts more than one are then compared
byte by byte, and all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import beside_texts, documents, keep

SPACE = r"[\x20\x09-\x0D]+"
RANGE_SIZE = 1 << 20  # texts per fingerprint range, so that one merged filter fits a task


def build_filter(prints: np.ndarray, counts: np.ndarray, skip: int) -> dict:
    """The filter of sorted, distinct 64-bit ``prints`` that share their first
    ``skip`` bits."""
    bits = max(1, int(len(prints) - 1).bit_length())
    rest = 64 - skip - bits
    body = prints & np.uint64((1 << (64 - skip)) - 1)
    quotient, remainder = (body >> np.uint64(rest)).astype(np.int64), body & np.uint64((1 << rest) - 1)
    at = np.arange(len(prints))
    slot = at + np.maximum.accumulate(quotient - at)  # the first free slot from the quotient's place on
    last = np.append(quotient[1:] != quotient[:-1], True)
    occupied, run_ends = np.zeros(1 << bits, bool), np.zeros(int(slot[-1]) + 1, bool)
    occupied[quotient] = run_ends[slot[last]] = True
    return {
        "bits": bits, "occupied": np.packbits(occupied).tobytes(), "run_ends": np.packbits(run_ends).tobytes(),
        "remainders": np.ascontiguousarray(remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]).tobytes(),
        "counts": counts.astype("<u8").tobytes() if (counts > 1).any() else b"",
    }


def read_filter(made: dict, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (without the shared first bits) and counts of a filter, sorted."""
    rest = 64 - skip - made["bits"]
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(made["occupied"], np.uint8)))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(made["run_ends"], np.uint8)))
    starts = np.maximum(quotients, np.append(0, ends[:-1] + 1))
    raw = np.frombuffer(made["remainders"], np.uint8).reshape(-1, -(-rest // 8))
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :raw.shape[1]] = raw
    quotient = np.repeat(quotients, ends - starts + 1).astype(np.uint64)
    prints = (quotient << np.uint64(rest)) | wide.view("<u8").ravel()
    return prints, np.frombuffer(made["counts"], "<u8") if made["counts"] else np.ones(len(prints), np.uint64)


def merge_filters(filters: list[dict], skip: int) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of ``filters`` in order, with their counts added up."""
    read = [read_filter(f, skip) for f in filters]
    prints, place = np.unique(np.concatenate([p for p, _ in read]), return_inverse=True)
    total = np.zeros(len(prints), np.uint64)
    np.add.at(total, place, np.concatenate([c for _, c in read]))
    return prints, total


def repeated_fingerprints(prints: DataFrame, n: int) -> DataFrame:
    """The fingerprints (column ``print``) that occur more than once among about ``n``."""
    skip = max(0, (n // RANGE_SIZE).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [b.column("print").to_numpy() for b in batches]
        found, counts = np.unique(np.concatenate([*read, np.empty(0, np.int64)]).astype(np.int64).view(np.uint64),
                                  return_counts=True)
        span = (found >> np.uint64(64 - skip)).astype(np.int64) if skip else np.zeros(len(found), np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, span[1:] != span[:-1])), len(found)) if len(found) else []
        for a, b in zip(cuts, cuts[1:]):
            yield pa.RecordBatch.from_pylist([{"span": int(span[a]), **build_filter(found[a:b], counts[a:b], skip)}], FILTER)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        found, counts = merge_filters(filters.to_dict("records"), skip)
        whole = found | np.uint64(int(filters["span"].iloc[0]) << (64 - skip) if skip else 0)
        return pd.DataFrame({"print": whole[counts > 1].view(np.int64)})

    return prints.select("print").mapInArrow(
        build, "span bigint, bits int, occupied binary, run_ends binary, remainders binary, counts binary"
    ).groupBy("span").applyInPandas(merge, "print bigint")


FILTER = pa.schema([("span", pa.int64()), ("bits", pa.int32()), *[
    (name, pa.binary()) for name in ("occupied", "run_ends", "remainders", "counts")]])


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest ``doc_id``
    with an equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are, after each stretch of ASCII white
    space became one space; null counts as empty.  Rows that share ``doc_id``
    and text count one by one and are all kept or all dropped.
    """
    whole = documents(docs).select("doc_id", F.regexp_replace("text", SPACE, " ").alias("body"))
    whole = whole.withColumn("print", F.xxhash64("body"))
    light = keep(whole.select("doc_id", "print", F.sha2("body", 256).alias("text_sha256")), "text-fingerprints")
    repeated = keep(repeated_fingerprints(light, light.count()), "repeated-fingerprints")
    # Grouping by the text itself compares bytes; each task first adds up its own equal texts.
    groups = whole.join(beside_texts(repeated, F.lit(16)), "print").groupBy("body").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = keep(groups.where("group_size > 1").select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
                  "equal-texts")
    found = light.join(groups, "text_sha256", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
