"""Edge cases on built rows: publishing, feed building, hit limits, part files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from offerlens.plans import build as B
from offerlens.plans import searches as S
from offerlens.sources.feeds import read_feed_files
from tests.builders import data_folder, feed

T0 = dt.datetime(2026, 9, 1, 8)


def test_header_alone_in_first_part_file(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    folder = f"{root}/feeds/dt=2026-09-01/amazon.txt"
    os.makedirs(folder)
    with open(f"{folder}/part-00000", "w") as f:
        f.write("ID+TITLE+AUTHOR+URL+PRICE\n")
    with open(f"{folder}/part-00001", "w") as f:
        f.write("1+T+A+u+5\n2+T+A+u+6\n")
    lines = read_feed_files(spark, root)
    from offerlens.operators.feeds import label_lines

    got = sorted((r["status"], r["item_id"]) for r in label_lines(lines).collect())
    assert got == [("header", None), ("ok", "1"), ("ok", "2")]


def _catalog_with_gaps(spark):
    cats = [(1000, None, "Books", 0), (2000, 1000, "A", 0), (3000, 2000, "N", 0)]
    books = [
        ("0000000001", "Good", "Ann", "https://www.amazon.example/dp/1", T0),
        ("0000000002", "No author", None, "https://www.amazon.example/dp/2", T0),
        ("0000000003", "No new listing", "Bo", "https://www.amazon.example/dp/3", T0),
        ("0000000004", "Plus+sign", "Cy", "https://www.amazon.example/amazon-Amazon/4", T0),
    ]
    listings = [(3000, b[0], i) for i, b in enumerate(books)]
    sums = [("0000000001", "New", True, 500, T0), ("0000000002", "New", True, 500, T0),
            ("0000000003", "Used", True, 300, T0), ("0000000004", " new", False, 800, T0)]
    return data_folder(spark, categories=cats, category_books=listings, books=books, offer_summaries=sums)


def test_build_skips_incomplete_and_reports_unwritable(spark):
    folder = _catalog_with_gaps(spark)
    out = tempfile.mkdtemp(prefix="built-")
    built = B.build_store_feeds(spark, folder, out_dir=out).collect()
    assert sorted({r["item_id"] for r in built}) == ["0000000001", "0000000004"]
    urls = {(r["store"], r["item_id"]): r["url"] for r in built}
    assert urls[("ebay", "0000000004")] == "https://www.ebay.example/ebay-Amazon/4"
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r["store"] for r in rejects) == ["amazon", "ebay", "walmart"]
    written = read_feed_files(spark, f"{out}/feeds").collect()
    per_store = {}
    for r in sorted(written, key=lambda r: (r["store"], r["path"], r["line_no"])):
        per_store.setdefault(r["store"], []).append(r["line"].split("+")[0])
    assert per_store == {s: ["ID", "0000000001"] for s in ("amazon", "walmart", "ebay")}


def test_top_hits_take_ten_before_the_store_lookup(spark):
    books = [(f"{i:010d}", f"Decorated Lantern {i}", "Au", "u", T0) for i in range(12)]
    sums = [(b[0], "New", True, 100, T0) for b in books]
    lines = []
    for i in range(12):
        if i in (2, 5):
            continue  # no base-store offer for these two hits
        lines += feed("amazon", [f"{i:010d}+T+A+u+{100 + i}"], path=f"feeds/dt=2026-09-01/amazon-{i:02d}.csv")
    lines += feed("walmart", ["0000000002+T+A+u+1"])
    folder = data_folder(spark, books=books, offer_summaries=sums, offer_lines=lines)
    rows = S.top_hits_comparison(spark, folder, "decorated lantern", 10).collect()
    assert sorted(r["hit_rank"] for r in rows) == [1, 2, 4, 5, 7, 8, 9, 10]
    assert all(r["item_id"] not in ("0000000010", "0000000011") for r in rows)
