"""Operators against brute-force versions, properties and plan checks."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F
from offerlens.plans import build as B
from offerlens.plans import catalog as C
from offerlens.plans import feeds as FJ
from offerlens.plans import offers as P
from offerlens.sources.stored import read_stored, upsert
from tests.builders import data_folder, feed

ALPHABET = ["a", "b", "A", "+", "%", ".", "é", "é", "東", " ", "\r", "😀"]


def test_upsert_replayed_batch_is_skipped(spark):
    path = tempfile.mkdtemp(prefix="stored-") + "/t"
    def order():
        return [F.col("v")]

    b0 = spark.createDataFrame([("a", 5), ("b", 1)], "k string, v int")
    b1 = spark.createDataFrame([("a", 2), ("c", 9)], "k string, v int")
    upsert(spark, path, b0, ["k"], order, batch_id=0)
    upsert(spark, path, b1, ["k"], order, batch_id=1)
    again = upsert(spark, path, b1.withColumn("v", F.lit(0)), ["k"], order, batch_id=1)
    assert sorted(again.collect()) == sorted(read_stored(spark, path).collect())
    assert sorted(tuple(r) for r in read_stored(spark, path).collect()) == [("a", 2), ("b", 1), ("c", 9)]


def test_current_offers_same_in_batches(spark):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    once = FJ.current_offers_upsert(spark, data_dir, tempfile.mkdtemp(prefix="cur1-"), n_batches=1)
    many = FJ.current_offers_upsert(spark, data_dir, tempfile.mkdtemp(prefix="cur3-"), n_batches=3)
    assert sorted(once.collect()) == sorted(many.collect())


def test_derived_urls(spark):
    lines = feed("amazon", ["1+T+A+https://amazon.example/amazon-Amazon+500",
                            "2+T+A+https://amazon.example/walmart-story+5"])
    folder = data_folder(spark, offer_lines=lines)
    got = {(r["store"], r["item_id"]): r["url"] for r in P.derive_store_offers(spark, folder).collect()}
    assert got[("walmart", "1")] == "https://walmart.example/walmart-Amazon"
    assert got[("ebay", "1")] == "https://ebay.example/ebay-Amazon"
    assert got[("ebay", "2")] == "https://ebay.example/ebay-story"
    assert got[("amazon", "2")] == "https://amazon.example/walmart-story"


def test_perturbed_prices_in_range_and_repeatable(spark):
    lines = feed("amazon", [f"{i}+T+A+u+5" for i in range(400)])
    folder = data_folder(spark, offer_lines=lines)
    a = P.perturb_prices(spark, folder, seed=42)
    rows = a.collect()
    derived = [r["price_cents"] for r in rows if r["store"] != "amazon"]
    assert all(-95 <= p <= 105 for p in derived) and min(derived) < 0
    assert all(r["price_cents"] == 5 for r in rows if r["store"] == "amazon")
    assert len(set(derived)) > 100
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = P.perturb_prices(spark, folder, seed=42).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(again.collect()) == sorted(rows)
    other = P.perturb_prices(spark, folder, seed=43).collect()
    assert sorted(other) != sorted(rows)


def _catalog(spark, n_nodes=3, per_node=10):
    cats = [(1000, None, "Books", 0), (2000, 1000, "A", 0)]
    cats += [(3000 + i, 2000, f"N{i}", i) for i in range(n_nodes)]
    listings, books, sums = [], [], []
    for i in range(n_nodes):
        for j in range(per_node):
            asin = f"{i:02d}{j:08d}"
            listings.append((3000 + i, asin, j))
            books.append((asin, f"T{asin}", "Au", f"https://www.amazon.example/dp/{asin}", dt.datetime(2026, 9, 1)))
            sums.append((asin, " new ", True, 1000 + j, dt.datetime(2026, 9, 1)))
    return data_folder(spark, categories=cats, category_books=listings, books=books, offer_summaries=sums)


def test_hard_and_soft_limits(spark):
    folder = _catalog(spark)
    assert C.limit_ordered_books(spark, folder, 15).count() == 15
    assert C.limit_whole_categories(spark, folder, 15).count() == 20
    assert C.limit_ordered_books(spark, folder, 10).count() == 10
    assert C.limit_whole_categories(spark, folder, 10).count() == 10
    assert B.build_store_feeds_soft_limit(spark, folder, 15).count() == 60
    assert B.build_store_feeds_hard_limit(spark, folder, 15).count() == 45


def test_closure_on_dag_with_orphan(spark):
    cats = [(1000, None, "Books", 0), (1, 1000, "a", 0), (2, 1000, "b", 1), (3, 1, "c", 0), (3, 2, "c", 0),
            (4, 3, "d", 0), (5, 99, "orphan", 0)]
    folder = data_folder(spark, categories=cats)
    got = {(r["ancestor_id"], r["descendant_id"]): r["distance"] for r in C.category_descendants(spark, folder).collect()}
    assert got[(1000, 4)] == 3 and got[(1, 4)] == 2 and got[(99, 5)] == 1
    assert (1000, 5) not in got and all(a != d for a, d in got)
    paths = sorted(tuple(r["path_ids"]) for r in C.category_paths(spark, folder).collect())
    assert (1000, 1, 3, 4) in paths and (1000, 2, 3, 4) in paths and not any(5 in p for p in paths)


def test_no_python_in_flagship_plan(spark):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    plan = P.price_comparison(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<store:string,path:string,line_no:bigint,line:string>" in plan
