"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents the step before
it kept and returns those it keeps, with the columns of ``documents``; the last
returns packed pieces.  ``run`` writes every step's result as Parquet and reads
it again, so a lost executor costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import decontaminate, language, line_dedup, packing, simhash
from offerlens.llm.text import beside_texts, keep
from offerlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language the labelled ones teach; keeps all if none is labelled."""
    samples = language.sample_languages(docs)
    if not samples:
        return docs
    found = language.identify(docs, samples)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes passages an earlier document has, and documents left with no text by that."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return left.drop("removed_lines").withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicates(docs, shingle=3, distance=2)
    copies = keep(classes.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(beside_texts(copies, F.lit(16)), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of at least 8 words; shorter ones identify no passage."""
    leaks = keep(decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark"), least_words=8).select("doc_id").distinct(), "leaks")
    return docs.join(beside_texts(leaks, F.lit(16)), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the remaining documents into training sequences of 1,024 ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("identify languages", keep_known_languages),
    ("remove repeated passages", drop_repeated_passages),
    ("remove near-duplicates", drop_near_duplicates),
    ("remove benchmark passages", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
