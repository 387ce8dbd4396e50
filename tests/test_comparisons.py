"""Search, first offer and store comparison on small built feeds."""

from __future__ import annotations

import datetime as dt

from offerlens.plans import offers as P
from offerlens.plans import searches as S
from tests.builders import GOLDEN, data_folder, feed, golden_lines


def _items(df):
    return sorted(r["item_id"] for r in df.collect())


def test_golden_report(spark):
    folder = data_folder(spark, offer_lines=golden_lines())
    report = P.price_comparison_report(spark, folder, "Decorated")
    got = [r["line"] for r in report.where("item_id = '0847858723'").orderBy("slot").collect()]
    assert got == [
        "+++0847858723",
        '***"The Decorated Home: Living with Style and Joy" by "Meg Braff"',
        "\tAmazon\t$28.46\thttps://www.amazon.example/dp/0847858723",
        "\tWalmart\t$28.51\thttps://www.walmart.example/dp/0847858723",
        "\tEbay\t$28.93\thttps://www.ebay.example/dp/0847858723",
    ]
    assert report.count() == 10


def test_terms_are_literal_and_case_sensitive(spark):
    folder = data_folder(spark, offer_lines=golden_lines())
    for term in ("decorated", "D.c", "%"):
        assert P.price_comparison(spark, folder, term).count() == 0
    assert _items(P.price_comparison(spark, folder, "Joy+Meg")) == ["0847858723"]
    assert P.price_comparison(spark, folder, "").count() == 2


def test_match_in_one_store_only(spark):
    folder = data_folder(spark, offer_lines=golden_lines())
    rows = P.price_comparison(spark, folder, "3153").collect()
    assert len(rows) == 1 and rows[0]["item_id"] == "0847847411"
    assert rows[0]["amazon_price_cents"] == 3153 and rows[0]["walmart_price_cents"] is None
    assert rows[0]["ebay_price_cents"] is None
    # Only walmart lines hold 'walmart': no amazon winner, so no row; the
    # join-first search keeps both items because walmart's offer matches.
    assert P.price_comparison(spark, folder, "walmart").count() == 0
    assert _items(P.joined_search(spark, folder, "walmart")) == ["0847847411", "0847858723"]


def test_first_offer_not_cheapest(spark):
    lines = feed("amazon", ["ID+TITLE+AUTHOR+URL+PRICE", "9+T+A+u1+700", "9+T+A+u2+500"])
    lines += feed("amazon", ["9+T+A+u0+900"], path="feeds/dt=2026-09-01/amazon.csv.1")
    folder = data_folder(spark, offer_lines=lines)
    first = P.first_offer_per_item(spark, folder).collect()
    assert len(first) == 1
    r = first[0]
    assert (r["url"], r["price_cents"], r["n_offers"], r["first_is_cheapest"]) == ("u1", 700, 3, False)
    cmp = P.compare_stores(spark, folder).collect()[0]
    assert cmp["amazon_price_cents"] == 700 and cmp["walmart_url"] is None


def test_binary_path_order(spark):
    # 'B' (0x42) sorts before 'a' (0x61) in binary order, not in case-folded order.
    lines = feed("amazon", ["9+T+A+lower+1"], path="feeds/dt=2026-09-01/a.csv")
    lines += feed("amazon", ["9+T+A+upper+2"], path="feeds/dt=2026-09-01/B.csv")
    folder = data_folder(spark, offer_lines=lines)
    assert P.compare_stores(spark, folder).collect()[0]["amazon_url"] == "upper"


def test_current_offer_takes_newest_written(spark):
    late = dt.datetime(2026, 9, 20)
    lines = feed("amazon", ["9+T+A+new-crawl+100"], day=dt.date(2026, 9, 4), path="feeds/dt=2026-09-04/amazon.csv",
                 written=dt.datetime(2026, 9, 4, 6))
    lines += feed("amazon", ["9+T+A+late-file+200"], day=dt.date(2026, 9, 1), written=late)
    folder = data_folder(spark, offer_lines=lines)
    cur = P.current_price_comparison(spark, folder).collect()[0]
    assert (cur["amazon_url"], cur["amazon_crawl_date"]) == ("late-file", dt.date(2026, 9, 1))


def test_cheapest_store_ties_go_to_amazon(spark):
    lines = feed("amazon", ["1+T+A+u+500", "2+T+A+u+500"]) + feed("walmart", ["1+T+A+u+500", "2+T+A+u+400"])
    lines += feed("ebay", ["2+T+A+u+400"])
    folder = data_folder(spark, offer_lines=lines)
    got = {r["item_id"]: (r["best_store"], r["best_price_cents"], r["saving_cents"]) for r in P.cheapest_store_per_item(spark, folder).collect()}
    assert got == {"1": ("amazon", 500, 0), "2": ("walmart", 400, 100)}


def test_price_text(spark):
    lines = feed("amazon", ["1+T+A+u+-5", "2+T+A+u+123450", "3+T+A+u+0", "4+T+A+u+7"])
    folder = data_folder(spark, offer_lines=lines)
    got = {r["item_id"]: (r["price"], r["price_text"]) for r in P.price_in_dollars(spark, folder).collect()}
    assert got == {"1": (-0.05, "$-0.05"), "2": (1234.5, "$1234.50"), "3": (0.0, "$0.00"), "4": (0.07, "$0.07")}


def test_term_results_for_every_term(spark):
    requests = [
        (1, "Decorated", "term", dt.datetime(2026, 9, 2)),
        (1, "Decorated", "term", dt.datetime(2026, 9, 2)),
        (2, "  Joy+Meg ", "term", dt.datetime(2026, 9, 2)),
        (3, "", "term", dt.datetime(2026, 9, 2)),
        (4, None, "term", dt.datetime(2026, 9, 2)),
        (5, "J", "term", dt.datetime(2026, 9, 3)),
        (6, "zzz", "term", dt.datetime(2026, 9, 3)),
        (7, "Decorated", "keywords", dt.datetime(2026, 9, 3)),
    ]
    folder = data_folder(spark, offer_lines=golden_lines(), search_requests=requests)
    res = sorted((r["term"], r["item_id"]) for r in S.search_term_results(spark, folder).collect())
    assert res == [("Decorated", "0847847411"), ("Decorated", "0847858723"), ("J", "0847858723"),
                   ("Joy+Meg", "0847858723")]
    answers = {r["request_id"]: (r["status"], r["n_items"], r["n_complete"]) for r in S.answer_search_requests(spark, folder).collect()}
    assert answers == {1: ("ok", 2, 2), 2: ("ok", 1, 1), 3: ("rejected", 0, 0), 4: ("rejected", 0, 0),
                       5: ("ok", 1, 1), 6: ("ok", 0, 0)}
    zero = {r["term"]: r["n_requests"] for r in S.zero_result_searches(spark, folder).collect()}
    assert zero == {"zzz": 1}


def test_golden_prices_within_a_dollar():
    for _, _, _, prices in GOLDEN:
        assert all(abs(prices[s] - prices["amazon"]) <= 100 for s in ("walmart", "ebay"))
