"""Approximate and sampling jobs against exact answers and their bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from offerlens.functions.text import trim_ws
from offerlens.functions.timeparts import utc_date
from offerlens.operators.feeds import ok_offers
from offerlens.plans import offers as P
from offerlens.plans import searches as S
from offerlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def _check_estimates(pairs):
    assert pairs
    errs = []
    for est, exact in pairs:
        if exact <= 100:
            assert est == exact
        errs.append(abs(est - exact) / exact)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_items(spark, data_dir):
    est = P.approx_distinct_items_per_store(spark, data_dir)
    exact = ok_offers(read_table(spark, data_dir, "offer_lines")).groupBy("store", "crawl_date").agg(
        F.countDistinct("item_id").alias("x"))
    j = est.join(exact, ["store", "crawl_date"], "full").collect()
    _check_estimates([(r["n_items_est"], r["x"]) for r in j])


def test_distinct_terms(spark, data_dir):
    est = S.approx_distinct_terms_per_day(spark, data_dir)
    r = read_table(spark, data_dir, "search_requests")
    t = F.lower(trim_ws(F.col("term")))
    exact = r.where(t != "").groupBy(utc_date(F.col("requested_at")).alias("day")).agg(F.countDistinct(t).alias("x"))
    j = est.join(exact, "day", "full").collect()
    _check_estimates([(r["n_terms_est"], r["x"]) for r in j])


def test_price_quantiles(spark, data_dir):
    prices = {}
    for r in ok_offers(read_table(spark, data_dir, "offer_lines")).select("store", "price_cents").collect():
        prices.setdefault(r["store"], []).append(r["price_cents"])
    for r in P.approx_price_quantiles_per_store(spark, data_dir).collect():
        values = sorted(prices[r["store"]])
        n = len(values)
        assert r["n_lines"] == n
        for q, v in ((0.5, r["p50_cents"]), (0.9, r["p90_cents"]), (0.99, r["p99_cents"])):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_heavy_hitters(spark, data_dir):
    r = read_table(spark, data_dir, "search_requests")
    t = F.lower(trim_ws(F.col("term")))
    exact = {x["t"]: x["n"] for x in r.where(t != "").groupBy(t.alias("t")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {x["term"]: x["n_est"] for x in S.approx_top_search_terms(spark, data_dir).collect()}
    for term, count in exact.items():
        if count >= 0.01 * n:
            assert term in got
        if count < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * n and est <= n


def test_sample(spark, data_dir):
    ok = ok_offers(read_table(spark, data_dir, "offer_lines"))
    sizes = {r["store"]: r["count"] for r in ok.groupBy("store").count().collect()}
    s = P.sample_offers_per_store(spark, data_dir, 0.01, 42)
    rows = s.collect()
    assert len({(r["path"], r["line_no"]) for r in rows}) == len(rows)
    for store, n in sizes.items():
        k = sum(r["store"] == store for r in rows)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = P.sample_offers_per_store(spark, data_dir, 0.01, 42).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(again) == sorted(rows)
