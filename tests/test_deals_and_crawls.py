"""Deals, editions, price drops and crawl upkeep: plain SQL and hand-stated cases.

All books, feed lines and searches built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from offerlens.plans import crawls, feeds
from offerlens.sources.stored import read_stored
from tests.builders import data_folder, feed
from tests.conftest import data_root, rows_of, sql_rows

DAYS = [dt.date(2026, 9, d) for d in (1, 4, 7)]
NOW = dt.datetime(2026, 9, 8, 8, 0, 0)


@pytest.mark.parametrize("job, sql", [
    (crawls.hold_back_suspect_prices, crawls.HOLD_BACK_SUSPECT_PRICES_SQL),
    (crawls.withdraw_crawl, crawls.WITHDRAW_CRAWL_SQL),
    (crawls.plan_next_crawl, crawls.PLAN_NEXT_CRAWL_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_plain_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert rows_of(job(spark, data_dir)) == sql_rows(data_dir, sql)


def crawl(i: int, **prices: int) -> list[tuple]:
    day = DAYS[i]
    lines = [f"{item}+T+A+u+{price}" for item, price in prices.items()]
    return feed("amazon", lines, f"feeds/dt={day}/amazon.csv", day, dt.datetime(day.year, day.month, day.day, 6))


def test_a_withdrawn_crawl_leaves_no_trace(spark):
    table = tempfile.mkdtemp(prefix="offerlens-current-") + "/t"
    whole = data_folder(spark, offer_lines=crawl(0, A=1, B=2) + crawl(1, A=3, C=4) + crawl(2, B=5))
    without = data_folder(spark, offer_lines=crawl(0, A=1, B=2) + crawl(2, B=5))
    feeds.current_offers_upsert(spark, whole, table)
    for expected in ([("A", 3, 1), ("C", 4, None)], []):
        got = crawls.withdraw_crawl(spark, whole, DAYS[1], table)
        assert sorted((r["item_id"], r["withdrawn_cents"], r["price_cents"]) for r in got.collect()) == expected
        want = feeds.current_offers_upsert(spark, without)
        assert rows_of(read_stored(spark, table).select(want.columns)) == rows_of(want)


def test_prices_at_the_limit_are_published(spark):
    out = tempfile.mkdtemp(prefix="offerlens-held-")
    rows = [r for i, price in enumerate((100, 100, 100, 300, 301, 34, 33, 0)) for r in feed("ebay", [f"A+T+A+u+{price}", "cut short"], f"feeds/{i}.csv")]
    got = crawls.hold_back_suspect_prices(spark, data_folder(spark, offer_lines=rows), out_dir=out)
    assert sorted(r["price_cents"] for r in got.collect()) == [0, 33, 301]
    assert sorted(r["price_cents"] for r in read_stored(spark, f"{out}/offers").collect()) == [34, 100, 100, 100, 300]
