"""Catalog steps: latest lookups, lowest new price, category traversal."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import trim_ws
from offerlens.operators.pick import first_per_key
from offerlens.session import materialize

ROOT = 1000
# Canonical item conditions, as written in the cleaned summaries.
CONDITIONS = ("New", "Used", "Collectible", "Refurbished")


def newest_fetch_order() -> list[Column]:
    return [-F.unix_micros(F.col("fetched_at"))]


def latest_books(books: DataFrame) -> DataFrame:
    """Each asin's latest lookup (greatest fetched_at), taken whole."""
    return first_per_key(books, ["asin"], ["title", "author", "detail_url", "fetched_at"], order=newest_fetch_order())


def condition_is_new(c: Column) -> Column:
    return F.lower(trim_ws(c)) == F.lit("new")


def lowest_new_prices(summaries: DataFrame) -> DataFrame:
    """Per asin with a priced 'new' summary: the least price and the count."""
    return (
        summaries.where(condition_is_new(F.col("item_condition")) & F.col("price_cents").isNotNull())
        .groupBy("asin")
        .agg(F.min("price_cents").alias("price_cents"), F.count(F.lit(1)).alias("n_new"))
    )


def new_and_available(summaries: DataFrame) -> DataFrame:
    """Asins with a summary that is 'new' and available."""
    return (
        summaries.where(condition_is_new(F.col("item_condition")) & (F.col("available") == F.lit(True)))
        .select("asin")
        .distinct()
    )


def edges(categories: DataFrame) -> DataFrame:
    """Distinct parent -> child edges with the child's position."""
    return categories.where(F.col("parent_id").isNotNull()).select("parent_id", "node_id", "name", "pos")


def second_level_visits(categories: DataFrame, root: int = ROOT) -> DataFrame:
    """Pairs of edges root -> A -> B: one visit of B per such pair, ordered by
    (pos1, pos2) = (position of A under root, position of B under A)."""
    e = edges(categories)
    level1 = e.where(F.col("parent_id") == F.lit(root)).select(F.col("node_id").alias("_a"), F.col("pos").alias("pos1"))
    return e.join(level1, F.col("parent_id") == F.col("_a")).select(
        "node_id", "name", "parent_id", F.col("pos1").cast("int").alias("pos1"), F.col("pos").cast("int").alias("pos2")
    )


def listings_of_visits(visits: DataFrame, category_books: DataFrame, books: DataFrame) -> DataFrame:
    """Every listing row of every visit, joined to the asin's latest lookup;
    listings without a lookup are dropped."""
    listed = visits.select("node_id", "pos1", "pos2").join(category_books.select("node_id", "asin", "pos"), "node_id")
    return listed.join(latest_books(books).drop("fetched_at"), "asin").select(
        "node_id", "pos1", "pos2", "pos", "asin", "title", "author", "detail_url"
    )


def closure(categories: DataFrame) -> DataFrame:
    """All (ancestor, descendant, distance) pairs over parent -> child edges.

    Breadth-first: each round extends the newest pairs by one edge and keeps
    pairs not seen before, so the first time a pair appears is its shortest
    distance.  Stops when a round adds nothing, which always happens because
    pairs are finite.  The edges and each round's new pairs are written to
    the shared folder, which cuts the lineage.
    """
    e = materialize(categories.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("a"), F.col("node_id").alias("d")
    ).distinct(), "edges")
    known = materialize(e.select("a", "d", F.lit(1).alias("distance")), "closure")
    frontier = known
    for step in count(2):
        nxt = (
            frontier.alias("f").join(e.alias("e"), F.col("f.d") == F.col("e.a"))
            .select(F.col("f.a").alias("a"), F.col("e.d").alias("d"))
            .distinct()
            .join(known.select("a", "d"), ["a", "d"], "left_anti")
            .select("a", "d", F.lit(step).alias("distance"))
        )
        nxt = materialize(nxt, "closure")
        if nxt.isEmpty():
            break
        # Every round is a written table, so their union recomputes nothing.
        known = known.unionByName(nxt)
        frontier = nxt
    return known.where(F.col("a") != F.col("d")).select(F.col("a").alias("ancestor_id"), F.col("d").alias("descendant_id"), F.col("distance").cast("int"))
