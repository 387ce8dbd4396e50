"""Building the store feeds from the catalog.

Visit the categories two levels below the root in order, take each listed
book's latest lookup and lowest new price, skip incomplete entries, and emit
one offer per store: the base store as fetched, two derived stores with the
url rewritten and the price moved by a repeatable random amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.catalog import ROOT
from offerlens.plans.catalog import keep_complete_books, whole_visits_until
from offerlens.plans.offers import derive_rows, perturb
from offerlens.session import run_folder
from offerlens.sources.feeds import write_store_feeds

BUILT_COLUMNS = ["store", "item_id", "title", "author", "url", "price_cents", "node_id", "pos1", "pos2", "pos"]
ORDER = ["pos1", "pos2", "pos"]


def build_offers(entries: DataFrame, seed: int = 42, spread: int = 100) -> DataFrame:
    """Three store rows per accepted listing entry, derived prices perturbed.

    The offset of a row hashes (seed, store, pos1, pos2, pos), so it is the
    same at any partitioning and differs per row and store.
    """
    base = entries.select(
        F.lit("amazon").alias("store"), F.col("asin").alias("item_id"), "title", "author",
        F.col("detail_url").alias("url"), "price_cents", "node_id", "pos1", "pos2", "pos",
    )
    return perturb(derive_rows(base), seed, spread, ORDER).select(*BUILT_COLUMNS)


def _build(spark: SparkSession, entries: DataFrame, seed: int, out_dir: str | None, single_file: bool, name: str) -> DataFrame:
    target = out_dir or run_folder(spark, name)
    # Built once into the output folder; the feeds, the rejects and the
    # returned rows all read that table.
    built = build_offers(entries, seed)
    built.write.mode("overwrite").parquet(f"{target}/offers")
    built = spark.read.parquet(f"{target}/offers")
    rejects = write_store_feeds(built, f"{target}/feeds", ORDER, single_file=single_file)
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    return built.select(*BUILT_COLUMNS)


def build_store_feeds(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None, root: int = ROOT) -> DataFrame:
    """All accepted entries, three stores each; feeds written, rejects reported."""
    return _build(spark, keep_complete_books(spark, data_dir, root), seed, out_dir, False, "feeds")


def build_store_feeds_hard_limit(
    spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42, out_dir: str | None = None, root: int = ROOT
) -> DataFrame:
    """The first ``n`` accepted entries in traversal order; one file per store."""
    entries = keep_complete_books(spark, data_dir, root).orderBy(*ORDER).limit(n)
    return _build(spark, entries, seed, out_dir, True, "feeds_hard")


def build_store_feeds_soft_limit(
    spark: SparkSession, data_dir: str, n: int = 15, seed: int = 42, out_dir: str | None = None, root: int = ROOT
) -> DataFrame:
    """Whole category visits until ``n`` accepted entries are reached."""
    entries = whole_visits_until(keep_complete_books(spark, data_dir, root), n)
    return _build(spark, entries, seed, out_dir, False, "feeds_soft")
