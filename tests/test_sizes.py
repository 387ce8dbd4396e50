"""Jobs over large tables send around, write and keep no more than their results need.

All offers, books and searches here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offerlens.plans import feeds, offers, searches
from offerlens.session import shared_dir
from offerlens.sources.feeds import read_feed_files
from offerlens.streaming import feeds as streams
from tests.builders import DAY, OFFER_LINES_SCHEMA, WRITTEN, data_folder, feed


def line(item: str, price: int = 100) -> str:
    return f"{item}+A Lantern+Author+u+{price}"


@pytest.fixture
def no_broadcasts(spark):
    """Joins planned as for tables that are all large, unless a job knows better."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables_written(spark, job) -> set[str]:
    folder = f"{shared_dir(spark).removeprefix('file:')}/runs"
    seen = lambda: set(os.listdir(folder)) if os.path.exists(folder) else set()
    before = seen()
    job().collect()
    return {name.rpartition("-")[0] for name in seen() - before}


@pytest.fixture
def searched(spark):
    asked = [(i, t, "term", dt.datetime(2026, 9, 2)) for i, t in enumerate(["Lantern", "B1", "nothing", " "])]
    return data_folder(spark, search_requests=asked, offer_lines=[
        *feed("amazon", [line("B1"), line("B2"), line("B1", 90)]), *feed("walmart", [line("B1"), line("B3")]), *feed("ebay", [line("B1")])])


def test_answers_are_counted_without_feed_order(spark, searched):
    assert tables_written(spark, lambda: searches.answer_search_requests(spark, searched)) == {"search_terms", "answers"}
    got = searches.answer_search_requests(spark, searched).collect()
    assert sorted((r["request_id"], r["status"], r["n_items"], r["n_complete"]) for r in got) == [
        (0, "ok", 2, 1), (1, "ok", 1, 1), (2, "ok", 0, 0), (3, "rejected", 0, 0)]


def test_empty_searches_are_found_without_feed_order(spark, searched):
    assert tables_written(spark, lambda: searches.zero_result_searches(spark, searched)) == {"search_terms"}
    assert [r["term"] for r in searches.zero_result_searches(spark, searched).collect()] == ["nothing"]


def test_empty_searches_read_each_base_offer_once(spark):
    asked = [(i, t, "term", dt.datetime(2026, 9, 2)) for i, t in enumerate(["B1", "B3", "B4", None, "B3", "+90", " "])]
    again = DAY + dt.timedelta(days=1)
    folder = data_folder(spark, search_requests=asked, offer_lines=[
        *feed("amazon", [line("B1"), line("B1"), None, ""]), *feed("amazon", [line("B1"), line("B1", 90)], day=again),
        *feed("walmart", [line("B1"), line("B3")]), *feed(None, [line("B4")])])
    found = searches.zero_result_searches(spark, folder)
    # What only another store offers, or a line of no known store, is not in a comparison.
    assert sorted((r["term"], r["n_requests"]) for r in found.collect()) == [("B3", 2), ("B4", 1)]
    assert "EqualTo(store,amazon)" in plan(found)
    base = searches.items_of_terms(spark, folder, ["amazon"])
    assert sorted(base.collect()) == sorted(searches.items_of_terms(spark, folder).select(*base.columns).collect())
    assert "HashAggregate(keys=[" in plan(found).partition("ArrowEvalPython")[2]


def test_repeated_parts_of_offers_are_searched_once(spark):
    """With terms that end before, in and behind the price, or lie within it."""
    terms = ["u+", "u+9", "Author+u+905", "+-7", "-", "05", "905", "+905+", "u+05", "B1+A", "+", "u905", "é+u+1"]
    asked = [(i, t, "term", dt.datetime(2026, 9, 2)) for i, t in enumerate(terms)]
    texts = {"amazon": [line("B1", 905), line("B1", 905), line("B1", 17), line("B2", -7), "B4+A+é+u+ 0012\r"],
             "walmart": [line("B1", 905), line("B2", 9), line("B3", 905)], "ebay": [line("B1", 90), line("B2", -7)]}
    folder = data_folder(spark, search_requests=asked, offer_lines=[x for store, lines in texts.items() for x in feed(store, lines)])
    texts["amazon"][-1] = "B4+A+é+u+12"
    holding = {(t, s): {x.split("+")[0] for x in lines if t in x} for t in terms for s, lines in texts.items()}
    expected = [(t, i, True, i in holding[t, "walmart"], i in holding[t, "ebay"]) for t in terms for i in holding[t, "amazon"]]
    found = searches.items_of_terms(spark, folder)
    assert sorted((r["term"], r["item_id"], r["amazon"], bool(r["walmart"]), bool(r["ebay"])) for r in found.collect()) == sorted(expected)
    assert "HashAggregate(keys=[" in plan(found).partition("ArrowEvalPython")[2]


def test_offers_of_hits_meet_them_in_one_join(spark, no_broadcasts):
    folder = data_folder(
        spark, books=[(b, "A Lantern", "Author", "u", WRITTEN) for b in ("B1", "B3")],
        offer_summaries=[(b, "new", True, 100, WRITTEN) for b in ("B1", "B3")],
        offer_lines=[*feed("amazon", [line("B1")] * 3), *feed("walmart", [line("B1"), line("B3")])])
    found = searches.all_offers_for_hits(spark, folder, "lantern")
    # Of several joins in a row, Spark splits none for an item that has many offers.
    assert plan(found).count("Join ") == 1
    assert sorted((r["store"], r["line_no"]) for r in found.collect()) == [("amazon", 0), ("amazon", 1), ("amazon", 2), ("walmart", 0)]


def test_numbering_feed_lines_shuffles_none(spark, no_broadcasts):
    root = tempfile.mkdtemp(prefix="offerlens-feeds-")
    with open(f"{root}/amazon.csv", "w") as f:
        f.write("a\nb\nc\n")
    lines = read_feed_files(spark, root)
    assert "Exchange hashpartitioning" not in plan(lines)
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [(0, "a"), (1, "b"), (2, "c")]


def test_paths_are_read_once_per_file_block(spark):
    root = tempfile.mkdtemp(prefix="offerlens-feeds-")
    os.makedirs(f"{root}/dt=2026-09-04/a+b é.txt")
    for name, text in (("dt=2026-09-04/a+b é.txt/part-00000", "a\nb\n"), ("notes", "c\n"), ("empty.csv", "")):
        with open(f"{root}/{name}", "w") as f:
            f.write(text)
    lines = read_feed_files(spark, root)
    assert "regexp" not in plan(lines) and "url_decode" not in plan(lines).lower()
    path = "dt=2026-09-04/a+b é.txt/part-00000"
    assert sorted((r["path"], r["line_no"], r["line"], r["store"], str(r["crawl_date"])) for r in lines.collect()) == [
        (path, 0, "a", "a+b é", "2026-09-04"), (path, 1, "b", "a+b é", "2026-09-04"), ("notes", 0, "c", None, "None")]


# Eight files that arrive one by one; the price of B1 changes with every crawl.
CRAWLS = [feed("amazon", [line("B1", 100 + i), line(f"C{i}"), "cut short"], day=DAY + dt.timedelta(days=i),
               written=WRITTEN + dt.timedelta(days=i)) for i in range(8)]


@pytest.fixture(scope="module")
def landing(spark):
    folder = tempfile.mkdtemp(prefix="offerlens-landing-") + "/lines"
    for rows in CRAWLS:
        spark.createDataFrame(rows, OFFER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def same(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(a.columns).collect()), key=repr)


@pytest.mark.parametrize("stream, job, table", [
    (streams.current_offers_stream, feeds.current_offers_upsert, "out"),
    (streams.price_alerts_stream, offers.price_changes_between_crawls, "out/alerts"),
], ids=["current_offers", "price_alerts"])
def test_small_batches_are_merged_together(spark, landing, stream, job, table):
    base = tempfile.mkdtemp(prefix="offerlens-stream-")
    got = stream(spark, landing, f"{base}/out", f"{base}/checkpoint", files_per_batch=1)
    assert same(got, job(spark, data_folder(spark, offer_lines=[r for rows in CRAWLS for r in rows])))
    # Batches 0, 1, 2-3 and 4-7.
    assert len([n for n in os.listdir(f"{base}/{table}/log") if n.endswith(".json")]) == 4
    # Another run without new files changes nothing.
    assert same(stream(spark, landing, f"{base}/out", f"{base}/checkpoint", files_per_batch=1), got)


def test_landed_lines_are_not_kept_in_memory(spark, landing, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("a landed file is cached by one task"))
    base = tempfile.mkdtemp(prefix="offerlens-stream-")
    got = streams.ingest_stream(spark, landing, f"{base}/out", f"{base}/checkpoint", files_per_batch=4)
    assert got.count() == 24
    assert spark.read.parquet(f"{base}/out/offers").count() == 16
    assert spark.read.parquet(f"{base}/out/quarantine").where(F.col("line") == "cut short").count() == 8
