"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, runs its operator over every row of its
table and returns one digest row per document (or conversation or piece).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import (
    chat, ctw, decontaminate, exact_dedup, language, line_dedup, packing, simhash, token_store, toxicity, warc, word_runs,
)
from offerlens.llm.text import folder, id_remainder
from offerlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document, with its number of word edits."""
    return decontaminate.find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(4) == 2
    labelled = docs.where(~held_out).join(read_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_documents(docs, toxicity.learn_lexicon(labelled))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages an earlier document already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, write the result, read it back and digest it:
    what the turns said and what lies under the loss mask."""
    written = folder(conversations.sparkSession, "formatted-conversations")
    chat.format_trees(chat.thread_turns(conversations)).write.parquet(written)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], chat.read_turns(row["formatted"])
                learned = "".join(chat.unescape(text[m["start"]:m["end"]]) for m in row["loss_mask"])
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append({"conv_id": row["tree"], "n_turns": len(turns), "turns_sha256": sha(said),
                             "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return conversations.sparkSession.read.parquet(written).withColumn("tree", F.col("tree").cast("bigint")).mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code length of every document; a tenth of the ids is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), id_remainder(10) == 0
    return ctw.score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to token files and read them back."""
    target = folder(spark, "token-files")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), target)
    return token_store.read_tokens(spark, target).drop("ids")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 ids; one row per piece."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(3) == 1
    found = language.identify(docs.select("doc_id", "text"), language.sample_languages(docs.where(~held_out)))
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def digest_word_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs of words it has, the longest one, and
    digests of all runs and of the text without their repetitions."""
    found = word_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and read the records back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), folder(spark, "web-archives"))
    records = warc.read_archives(archives.select("path"), payloads=False)
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) AS bigint)")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
