"""Labelling and parsing of feed lines, and the text round trip."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from offerlens.operators.feeds import label_lines
from offerlens.plans import feeds as FJ
from offerlens.sources.feeds import read_feed_files, write_store_feeds
from tests.builders import data_folder, feed

BOM = "﻿"


def _labels(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, line string")
    return {r["line"]: r for r in label_lines(df).collect()}


def test_statuses(spark):
    lines = [
        "ID+TITLE+AUTHOR+URL+PRICE",
        BOM + "ID+TITLE+AUTHOR+URL+PRICE \r",
        "",
        "  \r",
        "1+C++ Primer+Ann+u+500",
        "2+short",
        "3+T+Ann+u+12.5",
        "4+T+Ann+u+",
        "6+T+Ann+u+99999999999999999999",
        '5+"Café", vol. 1+Zoë+u+500',
        "7+T+Ann+u+ 0500\r",
        "8+T+Ann+u+-5",
        "+++ +0",
    ]
    got = _labels(spark, lines)
    status = {k: v["status"] for k, v in got.items()}
    assert status["ID+TITLE+AUTHOR+URL+PRICE"] == "header"
    assert status[BOM + "ID+TITLE+AUTHOR+URL+PRICE \r"] == "header"
    assert status[""] == "blank" and status["  \r"] == "blank"
    assert status["1+C++ Primer+Ann+u+500"] == "bad_field_count"
    assert status["2+short"] == "bad_field_count"
    assert status["3+T+Ann+u+12.5"] == "bad_price"
    assert status["4+T+Ann+u+"] == "bad_price"
    assert status["6+T+Ann+u+99999999999999999999"] == "bad_price"
    cafe = got['5+"Café", vol. 1+Zoë+u+500']
    assert (cafe["status"], cafe["title"], cafe["author"], cafe["price_cents"]) == ("ok", '"Café", vol. 1', "Zoë", 500)
    assert got["7+T+Ann+u+ 0500\r"]["price_cents"] == 500
    assert got["8+T+Ann+u+-5"]["price_cents"] == -5
    empty = got["+++ +0"]
    assert (empty["status"], empty["item_id"], empty["url"], empty["price_cents"]) == ("ok", "", " ", 0)
    assert all(v["item_id"] is None for v in got.values() if v["status"] != "ok")


def test_header_never_a_search_result(spark):
    from offerlens.plans.offers import search_offers

    folder = data_folder(spark, offer_lines=feed("amazon", ["ID+TITLE+AUTHOR+URL+PRICE", "1+Price guide+Ann+u+100"]))
    assert search_offers(spark, folder, "PRICE").count() == 0
    assert search_offers(spark, folder, "Price").count() == 1


def test_export_and_read_back(spark):
    rows = [
        ("amazon", "1", '"Café", vol. 1', "Zoë", "https://www.amazon.example/dp/1", 500, 0),
        ("amazon", "2", "Plain", "Bo", "https://www.amazon.example/dp/2", -5, 1),
        ("amazon", "3", "C++ Primer", "Ann", "u", 700, 2),
        ("walmart", "1", "Two\nlines", "Zoë", "u", 501, 0),
        ("walmart", "2", "Plain", "Bo", "u", 7, 1),
    ]
    offers = spark.createDataFrame(rows, "store string, item_id string, title string, author string, url string, price_cents bigint, seq int")
    out = tempfile.mkdtemp(prefix="feeds-") + "/feeds"
    rejects = write_store_feeds(offers, out, ["seq"])
    assert sorted(r["item_id"] + r["store"] for r in rejects.collect()) == ["1walmart", "3amazon"]
    back = read_feed_files(spark, out)
    # Part files of a store, in name order, hold the header once and then the rows in order.
    in_order = sorted((r["store"], r["path"], r["line_no"], r["line"]) for r in back.collect())
    per_store = {}
    for store, _, _, line in in_order:
        per_store.setdefault(store, []).append(line)
    assert per_store == {
        "amazon": [
            "ID+TITLE+AUTHOR+URL+PRICE",
            '1+"Café", vol. 1+Zoë+https://www.amazon.example/dp/1+500',
            "2+Plain+Bo+https://www.amazon.example/dp/2+-5",
        ],
        "walmart": ["ID+TITLE+AUTHOR+URL+PRICE", "2+Plain+Bo+u+7"],
    }
    parsed = label_lines(back).where(F.col("status") == "ok").select("store", "item_id", "title", "author", "url", "price_cents")
    kept = offers.drop("seq").where(~F.col("title").rlike("[+\\n]"))
    assert sorted(parsed.collect()) == sorted(kept.collect())


def test_read_keeps_carriage_returns_and_numbers_lines(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    import os

    os.makedirs(f"{root}/feeds/dt=2026-09-04/ebay.txt")
    with open(f"{root}/feeds/dt=2026-09-04/ebay.txt/part-00000", "w", newline="") as f:
        f.write("ID+TITLE+AUTHOR+URL+PRICE\r\n1+A+B+u+5\r\n\n2+A+B+u+6")
    with open(f"{root}/feeds/dt=2026-09-04/ebay.txt/part-00001", "w", newline="") as f:
        f.write("3+A+B+u+7\n")
    got = sorted((r["path"], r["line_no"], r["line"], r["store"], str(r["crawl_date"])) for r in read_feed_files(spark, root).collect())
    assert got == [
        ("feeds/dt=2026-09-04/ebay.txt/part-00000", 0, "ID+TITLE+AUTHOR+URL+PRICE\r", "ebay", "2026-09-04"),
        ("feeds/dt=2026-09-04/ebay.txt/part-00000", 1, "1+A+B+u+5\r", "ebay", "2026-09-04"),
        ("feeds/dt=2026-09-04/ebay.txt/part-00000", 2, "", "ebay", "2026-09-04"),
        ("feeds/dt=2026-09-04/ebay.txt/part-00000", 3, "2+A+B+u+6", "ebay", "2026-09-04"),
        ("feeds/dt=2026-09-04/ebay.txt/part-00001", 0, "3+A+B+u+7", "ebay", "2026-09-04"),
    ]


def test_export_offer_feeds_round_trip(spark):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    back = FJ.export_offer_feeds(spark, data_dir, tempfile.mkdtemp(prefix="export-"))
    from offerlens.operators.feeds import ok_offers
    from offerlens.sources.tables import read_table

    cols = ["store", "crawl_date", "item_id", "title", "author", "url", "price_cents"]
    original = ok_offers(read_table(spark, data_dir, "offer_lines")).where(~F.col("title").rlike("[\\r]")
                                                                          & ~F.col("author").rlike("[\\r]")
                                                                          & ~F.col("url").rlike("[\\r]")
                                                                          & ~F.col("item_id").rlike("[\\r]"))
    parsed = ok_offers(back)
    assert sorted(parsed.select(*cols).collect()) == sorted(original.select(*cols).collect())
    labelled = label_lines(back)
    headers = labelled.where("status = 'header'").groupBy("store", "crawl_date").count().collect()
    assert all(r["count"] == 1 for r in headers)
    assert labelled.where("status NOT IN ('ok', 'header')").count() == 0
