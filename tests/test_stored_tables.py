"""Stored tables over several runs: what changes, what stays, and what readers see meanwhile.

All rows and feed files here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from offerlens.plans import feeds, offers, searches
from offerlens.sources.stored import last_batch, read_stored, replace_rows, replace_table, upsert
from tests.builders import data_folder, feed

NOW = dt.datetime(2026, 9, 2, 8, 0, 0)


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix="offerlens-stored-") + f"/{name}"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def data_folders(path: str) -> set[str]:
    return {f"{folder}/{name}" for folder, _, names in os.walk(f"{path}/data") for name in names if name.endswith(".parquet")}


def test_rows_are_replaced_by_key_and_partitions_can_vanish(spark):
    path, shape = fresh("t"), "file string, day string, v int"
    make = lambda *r: spark.createDataFrame(list(r), shape)
    first = make(("a", "x", 1), ("a", "x", 2), ("b", "x", 3), ("c", None, 4), ("d", "y=/%", 5), ("e", "y=/%", 6))
    replace_rows(path, first, first, ["file"], ["day"])
    assert rows(read_stored(spark, path)) == rows(first)
    # c and d lose all their rows, a changes, f comes new beside b.
    new = make(("a", "x", 9), ("f", "x", 7))
    changed = make(("a", "x", 0), ("f", "x", 0), ("c", None, 0), ("d", "y=/%", 0))
    got = replace_rows(path, new, changed, ["file"], ["day"])
    assert rows(got) == rows(make(("a", "x", 9), ("f", "x", 7), ("b", "x", 3), ("e", "y=/%", 6)))
    nothing = replace_rows(path, make(), make(("a", "x", 0), ("b", "x", 0), ("f", "x", 0), ("e", "y=/%", 0)), ["file"], ["day"])
    assert nothing.columns == ["file", "day", "v"] and nothing.count() == 0


def test_a_merge_writes_only_the_buckets_of_its_keys(spark):
    path = fresh("t")
    order = lambda: [F.col("v")]
    upsert(spark, path, spark.range(1000).select(F.col("id").alias("k"), F.lit(5).alias("v")), ["k"], order, buckets=8)
    before = data_folders(path)
    got = upsert(spark, path, spark.createDataFrame([(7, 1), (7, 9)], "k bigint, v int"), ["k"], order, buckets=99)
    written = data_folders(path) - before
    assert len({f.split("_bucket=")[1].split("/")[0] for f in written}) == 1
    assert got.count() == 1000 and got.where("k = 7").first()["v"] == 1
    assert spark.read.parquet(*written).count() < 300


def test_readers_keep_the_old_table_until_a_write_is_complete(spark):
    path = fresh("t")
    replace_table(path, spark.createDataFrame([("a", 1)], "store string, v int"), ["store"])
    fails = spark.range(5).select(F.lit("b").alias("store"), F.raise_error(F.lit("stopped midway")).cast("int").alias("v"))
    with pytest.raises(Exception, match="stopped midway"):
        replace_table(path, fails, ["store"])
    assert rows(read_stored(spark, path)) == [("a", 1)]
    # A log file that was being written when its job died is no version either.
    with open(f"{path}/log/_{9:012d}.json-{uuid.uuid4().hex}", "w") as f:
        f.write("{")
    assert rows(read_stored(spark, path)) == [("a", 1)] and last_batch(spark, path) == 0
    assert rows(replace_table(path, spark.createDataFrame([("c", 3)], "store string, v int"), ["store"])) == [("c", 3)]


def line(item: str, price: int = 100) -> str:
    return f"{item}+T+A+https://shop.example/{item}+{price}"


def write_file(root: str, path: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", newline="") as f:
        f.write("".join(f"{x}\n" for x in lines))


def test_files_of_any_store_are_kept_and_replaced(spark):
    first, second, third, out = (fresh("feeds") for _ in range(4))
    write_file(first, "dt=2026-09-01/target.csv", line("T1"))
    write_file(first, "dt=2026-09-01/book barn.txt/part-00000", line("B1"), "cut short")
    write_file(first, "undated/target.csv", line("U1"))
    write_file(first, "dt=2026-09-04/walmart.csv.1", line("W1"))
    got = feeds.ingest_feed_folder(spark, first, out)
    assert {(r["path"], r["store"]) for r in got.collect()} == {
        ("dt=2026-09-01/target.csv", "target"), ("dt=2026-09-01/book barn.txt/part-00000", "book barn"),
        ("undated/target.csv", "target"), ("dt=2026-09-04/walmart.csv.1", "walmart")}
    # Further files of the same crawls, also of one without a date, leave the earlier files' rows.
    write_file(second, "dt=2026-09-01/target.txt/part-00000", line("T2"))
    write_file(second, "undated/target.txt/part-00000", line("U2"))
    feeds.ingest_feed_folder(spark, second, out)
    items = lambda: sorted(r["item_id"] for r in read_stored(spark, f"{out}/offers").collect())
    assert items() == ["B1", "T1", "T2", "U1", "U2", "W1"]
    # Delivered anew without a usable line, though the only file of its crawl.
    write_file(third, "dt=2026-09-04/walmart.csv.1", "cut short too")
    feeds.ingest_feed_folder(spark, third, out)
    assert items() == ["B1", "T1", "T2", "U1", "U2"]
    assert sorted(r["line"] for r in read_stored(spark, f"{out}/quarantine").collect()) == ["cut short", "cut short too"]


def test_alerts_that_a_corrected_feed_removes_disappear(spark):
    out, days = fresh("alerts"), [dt.date(2026, 9, 1), dt.date(2026, 9, 4)]
    for price, n in ((500, 1), (100, 0)):
        lines = [r for day, p in zip(days, (100, price)) for r in feed("amazon", [line("A1", p)], f"feeds/dt={day}/amazon.csv", day)]
        assert offers.price_alert_digest(spark, data_folder(spark, offer_lines=lines), out_dir=out).count() == n


def test_late_requests_join_their_day(spark):
    out = fresh("log")
    for i in (1, 2):
        log = data_folder(spark, search_requests=[(i, f" t{i}", "term", NOW)] * i)
        assert rows(searches.clean_search_log(spark, log, out)) == [(i, f"t{i}", "term", NOW, False, i)]
    assert rows(read_stored(spark, out).select("request_id", "n_copies")) == [(1, 1), (2, 2)]
