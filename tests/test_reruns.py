"""Second runs, late files and extreme values, with expected rows stated by hand.

All feed lines, books and requests here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from offerlens.functions.money import dollar_text
from offerlens.operators.catalog import closure
from offerlens.plans import catalog, feeds, offers, searches
from offerlens.sources.feeds import read_feed_files, write_store_feeds
from offerlens.sources.stored import read_stored, upsert
from tests.builders import data_folder, feed

NOW = dt.datetime(2026, 9, 2, 8, 0, 0)


def line(item: str, price: int | str = 100, title: str = "T") -> str:
    return f"{item}+{title}+A+https://www.amazon.example/{item}+{price}"


def test_long_category_chains_are_whole(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None, f"c{i}", 0) for i in range(70)],
                                  "node_id bigint, parent_id bigint, name string, pos int")
    assert closure(chain).where("ancestor_id = 0").agg(F.max("distance")).first()[0] == 69


def test_stored_table_on_a_path_without_scheme_keeps_earlier_merges(spark):
    path = tempfile.mkdtemp(prefix="offerlens-stored-") + "/t"
    for k in ("a", "b"):
        upsert(spark, path, spark.createDataFrame([(k, 1)], "k string, v int"), ["k"], lambda: [F.col("v")])
    assert sorted(r["k"] for r in read_stored(spark, path).collect()) == ["a", "b"]


def test_late_and_corrected_files_join_their_crawl(spark):
    out = tempfile.mkdtemp(prefix="offerlens-ingest-")
    day = "feeds/dt=2026-09-01"
    first = feed("amazon", [line("A1"), "cut short"], f"{day}/amazon.txt/part-00000") + feed("amazon", [line("A2")], f"{day}/amazon.txt/part-00001")
    feeds.ingest_offer_feeds(spark, data_folder(spark, offer_lines=first), out)
    feeds.ingest_offer_feeds(spark, data_folder(spark, offer_lines=feed("amazon", [line("A3")], f"{day}/amazon.txt/part-00002")), out)
    corrected = feed("amazon", [line("A1", 90), line("A4")], f"{day}/amazon.txt/part-00000")
    for _ in range(2):
        feeds.ingest_offer_feeds(spark, data_folder(spark, offer_lines=corrected), out)
        stored = read_stored(spark, f"{out}/offers").select("item_id", "price_cents").collect()
        assert sorted(map(tuple, stored)) == [("A1", 90), ("A2", 100), ("A3", 100), ("A4", 100)]
        assert read_stored(spark, f"{out}/quarantine").count() == 0


def test_publishing_spares_the_input(spark):
    folder = data_folder(spark, offer_lines=feed("amazon", [line("A1")]))
    for target in (folder, folder.rsplit("/", 1)[0], f"{folder}/published"):
        with pytest.raises(ValueError):
            feeds.publish_snapshot(spark, folder, target)
    assert feeds.publish_snapshot(spark, folder, f"{folder}-published").count() == 1
    assert spark.read.parquet(f"{folder}/offer_lines.parquet").count() == 1


def test_current_offers_take_new_files_on_a_second_run(spark):
    table = tempfile.mkdtemp(prefix="offerlens-current-") + "/t"
    for items in (range(3), range(3, 9)):
        rows = [r for i in items for r in feed("amazon", [line(f"A{i}")], f"feeds/dt=2026-09-01/{i}.csv", written=NOW + dt.timedelta(hours=i))]
        got = feeds.current_offers_upsert(spark, data_folder(spark, offer_lines=rows), table, n_batches=3)
    assert sorted(r["item_id"] for r in got.collect()) == [f"A{i}" for i in range(9)]


def test_reruns_replace_lookup_counts_and_answers(spark):
    out = tempfile.mkdtemp(prefix="offerlens-rerun-")
    book = ("0847847411", "T", "A", "https://www.amazon.example/1", NOW)
    for books, n in (([book, book], 2), ([book, book], 2), ([book] * 3, 3)):
        got = catalog.current_book_attributes(spark, data_folder(spark, books=books), f"{out}/books").collect()
        assert [r["n_lookups"] for r in got] == [n]
    for n in (1, 2):
        data = data_folder(spark, offer_lines=feed("amazon", [line(f"A{i}", title="lantern") for i in range(n)]),
                           search_requests=[(1, "lantern", "term", NOW)])
        assert [r["n_items"] for r in searches.answer_search_requests(spark, data, f"{out}/answers").collect()] == [n]


def test_extreme_prices(spark):
    least, most = -(2**63), 2**63 - 1
    prices = spark.createDataFrame([(99999999999999999,), (least,), (most,), (-5,), (0,), (None,)], "c bigint")
    assert [r[0] for r in prices.select(dollar_text(F.col("c"))).collect()] == [
        "$999999999999999.99", "$-92233720368547758.08", "$92233720368547758.07", "$-0.05", "$0.00", None]
    rows = [r for s, p in (("amazon", most), ("ebay", least)) for r in feed(s, [line("A1", p), line("A2", 100)])]
    data = data_folder(spark, offer_lines=rows)
    assert offers.perturb_prices(spark, data).where("item_id = 'A2' AND price_cents BETWEEN 0 AND 200").count() == 3
    spread = {r["item_id"]: r["spread_cents"] for r in offers.price_spread_per_item(spark, data).collect()}
    assert spread == {"A1": None, "A2": 0}
    assert {r["item_id"]: r["within"] for r in offers.derived_price_audit(spark, data).collect()} == {"A1": False, "A2": True}


def test_feed_files_under_odd_folder_names(spark):
    root = tempfile.mkdtemp(prefix="offerlens-feeds-") + "/amazon/in+x y"
    given = spark.createDataFrame(
        [("ebay", "E1", "T", "A", "u", 5, 0), ("walmart", "W1", "a+b", "A", "u", 5, 1)],
        "store string, item_id string, title string, author string, url string, price_cents bigint, pos int")
    rejected = write_store_feeds(given, root, ["pos"])
    assert [r["item_id"] for r in rejected.collect()] == ["W1"]
    got = sorted((r["store"], r["line_no"], r["line"]) for r in read_feed_files(spark, root).collect())
    header = "ID+TITLE+AUTHOR+URL+PRICE"
    assert got == [("ebay", 0, header), ("ebay", 1, "E1+T+A+u+5"), ("walmart", 0, header)]


def test_price_alerts_are_exact_at_the_limit(spark):
    days = [dt.date(2026, 9, d) for d in (1, 4, 7)]
    prices = {"A1": (1000, 1100, 1211), "A2": (1000, 1101, 1101), "A3": (0, 1, 1), "A4": (-100, None, -111)}
    rows = [r for i, day in enumerate(days) for r in feed(
        "amazon", [line(k, v[i]) for k, v in prices.items() if v[i] is not None], f"feeds/dt={day}/amazon.csv", day)]
    got = offers.price_alert_digest(spark, data_folder(spark, offer_lines=rows)).collect()
    assert sorted((r["item_id"], r["crawl_date"].day, r["prev_crawl_date"].day, r["old_price_cents"], r["new_price_cents"]) for r in got) == [
        ("A1", 7, 4, 1100, 1211), ("A2", 4, 1, 1000, 1101), ("A3", 4, 1, 0, 1), ("A4", 7, 1, -100, -111)]


def test_sessions_split_at_gaps_and_run_over_midnight(spark):
    at = lambda minutes: dt.datetime(2026, 9, 1, 23, 0, 0) + dt.timedelta(minutes=minutes)
    asked = [(1, " a ", "term", at(0)), (2, "a", "term", at(30)), (3, None, "keywords", at(59)), (4, "b", "term", at(65)), (5, "c", "term", at(96)), (5, "c", "term", at(96)), (6, "x", "term", at(0))]
    folder = data_folder(spark, search_requests=asked)
    spark.createDataFrame([(i, 7) for i in (1, 2, 3, 4, 5, 5)] + [(6, None), (99, 8)], "request_id bigint, client_id bigint").write.parquet(
        f"{folder}/search_clients.parquet")
    got = sorted((r["client_id"], r["session_no"], r["started_at"], r["ended_at"], r["n_requests"], r["n_terms"])
                 for r in searches.search_sessions(spark, folder).collect())
    assert got == [(7, 1, at(0), at(65), 4, 2), (7, 2, at(96), at(96), 1, 1)]
