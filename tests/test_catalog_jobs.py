"""Catalog, summary and search-log jobs on small built tables."""

from __future__ import annotations

import datetime as dt

from offerlens.plans import catalog as C
from offerlens.plans import feeds as FJ
from offerlens.plans import searches as S
from tests.builders import data_folder, feed

T0 = dt.datetime(2026, 9, 1, 8, 0, 0)


def test_redelivered_files(spark):
    lines = feed("amazon", ["A", "B", "C"], written=T0)
    lines += feed("amazon", ["A", "B", "C"], path="feeds/dt=2026-09-01/amazon.csv.1", written=T0 + dt.timedelta(seconds=90.7))
    lines += feed("ebay", ["A", "B"], written=T0)
    lines += feed("ebay", ["A", "X"], path="feeds/dt=2026-09-01/ebay.csv.1", written=T0 + dt.timedelta(days=1))
    lines += feed("walmart", ["A"], written=T0)
    lines += feed("walmart", ["A"], path="feeds/dt=2026-09-01/walmart.csv.2", written=T0)
    folder = data_folder(spark, offer_lines=lines)
    got = {r["store"]: (r["copy_path"], r["n_lines_original"], r["n_lines_copy"], r["identical"], r["delay_seconds"])
           for r in FJ.feed_file_redeliveries(spark, folder).collect()}
    assert got == {
        "amazon": ("feeds/dt=2026-09-01/amazon.csv.1", 3, 3, True, 90),
        "ebay": ("feeds/dt=2026-09-01/ebay.csv.1", 2, 2, False, 86400),
    }


def test_late_files(spark):
    on_time = feed("amazon", ["x"], written=dt.datetime(2026, 9, 8, 0, 0, 0))
    late = feed("ebay", ["x", "y"], written=dt.datetime(2026, 9, 8, 0, 0, 1))
    folder = data_folder(spark, offer_lines=on_time + late)
    rows = FJ.late_feed_files(spark, folder).collect()
    assert [(r["store"], r["n_lines"]) for r in rows] == [("ebay", 2)]
    assert abs(rows[0]["lag_hours"] - (168 + 1 / 3600)) < 1e-9


def test_validate_book_records(spark):
    # Made-up ids and attributes for the checks.
    books = [
        ("0306406152", "T", "A", "u", T0),
        ("0306406153", "T", "A", "u", T0),
        ("080442957X", "T", "A", "u", T0),
        ("B00FSLJMX8", " ", None, "u", T0),
        ("B00fsljmx8", "T", "A", None, T0),
        ("12345", "T", "A", "u", T0),
    ]
    folder = data_folder(spark, books=books)
    got = {r["asin"]: list(r["reasons"]) for r in C.validate_book_records(spark, folder).collect()}
    assert got == {
        "0306406152": [],
        "0306406153": ["bad_asin"],
        "080442957X": [],
        "B00FSLJMX8": ["no_title", "no_author"],
        "B00fsljmx8": ["bad_asin", "no_url"],
        "12345": ["bad_asin"],
    }


def test_normalize_offer_summaries(spark):
    rows = [
        ("1", " New ", True, 500, T0),
        ("1", " New ", True, 500, T0),
        ("1", "new", True, 500, T0),
        ("2", "USED", None, 300, T0),
        ("3", "broken", True, 100, T0),
        ("4", None, True, 100, T0),
        ("5", "Collectible", True, None, T0),
    ]
    folder = data_folder(spark, offer_summaries=rows)
    got = sorted(tuple(r) for r in C.normalize_offer_summaries(spark, folder).collect())
    assert got == [("1", "New", True, 500, T0), ("1", "New", True, 500, T0), ("2", "Used", None, 300, T0)]
    assert C.lowest_new_price(spark, folder).collect()[0]["n_new"] == 3


def test_keyword_requests_and_catalog_search(spark):
    books = [
        ("0000000001", "The Decorated Lantern", "Ann", "u", T0),
        ("0000000002", "Lanterns", "Decorated Bo", "u", T0),
        ("0000000003", "The Decorated Lantern", "Cy", "u", T0),
        ("0000000004", "Lantern", "Di", "u", T0),
        ("0000000004", "Decorated Lantern", "Di", "u", T0 - dt.timedelta(days=1)),
    ]
    sums = [(a, "New", True, 100, T0) for a in ("0000000001", "0000000002", "0000000004")]
    sums += [("0000000003", "New", False, 100, T0)]
    reqs = [
        (1, "decorated LANTERN", "keywords", T0),
        (1, "decorated LANTERN", "keywords", T0),
        (2, "   ", "keywords", T0),
        (3, None, "keywords", T0),
        (4, "lantern", "keywords", T0),
        (5, "lantern", "term", T0),
    ]
    folder = data_folder(spark, books=books, offer_summaries=sums, search_requests=reqs)
    hits = [(r["rank"], r["asin"]) for r in S.search_catalog(spark, folder, "decorated lantern").orderBy("rank").collect()]
    assert hits == [(1, "0000000001"), (2, "0000000002")]
    answers = {r["request_id"]: (r["n_hits"], r["first_hit"]) for r in S.answer_keyword_requests(spark, folder).collect()}
    assert answers == {1: (2, "0000000001"), 2: (0, None), 3: (0, None), 4: (3, "0000000001")}


def test_count_matches_keeps_zero_counts(spark):
    lines = feed("amazon", ["0847847411+T+A+u+1", "0847847411+T+A+u+2", "0847858723+T+A+u+3"])
    lines += feed("ebay", ["0847847411+T+A+u+1"])
    reqs = [(1, " 08478 ", "term", T0), (2, "08478", "keywords", T0), (3, "47411", "term", T0), (4, "zz", "term", T0)]
    folder = data_folder(spark, offer_lines=lines, search_requests=reqs)
    got = {r["hit_id"]: (r["n_offers"], r["n_requests"]) for r in S.count_matches(spark, folder).collect()}
    assert got == {"08478": (3, 2), "47411": (2, 1), "zz": (0, 1)}
    exact = S.lookup_offers_exact(spark, folder).count()
    contains = S.lookup_offers_contains(spark, folder).count()
    assert (exact, contains) == (0, 7)


def test_redeliveries_match_sql(spark):
    from tests.conftest import rows_of, sql_rows

    lines = feed("amazon", ["A", "B", "C"], written=T0)
    lines += feed("amazon", ["A", "B", "C", "D"], path="feeds/dt=2026-09-01/amazon.csv.1", written=T0 + dt.timedelta(seconds=5))
    lines += feed("ebay", ["A", "B"], written=T0)
    lines += feed("ebay", ["A", "X"], path="feeds/dt=2026-09-01/ebay.csv.1", written=T0 + dt.timedelta(days=1))
    folder = data_folder(spark, offer_lines=lines)
    assert rows_of(FJ.feed_file_redeliveries(spark, folder)) == sql_rows(folder, FJ.FEED_FILE_REDELIVERIES_SQL)


def test_report_matches_sql(spark):
    from offerlens.plans import offers as P
    from tests.builders import golden_lines
    from tests.conftest import rows_of, sql_rows

    folder = data_folder(spark, offer_lines=golden_lines())
    assert rows_of(P.price_comparison_report(spark, folder)) == sql_rows(folder, P.PRICE_COMPARISON_REPORT_SQL)


def test_similar_books_brute_force(spark):
    import random
    from collections import Counter

    rng = random.Random(3)
    listings = []
    for node in range(6):
        positions = sorted(rng.sample(range(100), 12 + node * 3))
        for pos in positions:
            listings.append((node, f"{rng.randint(0, 14):010d}", pos))
    folder = data_folder(spark, category_books=listings)
    got = {(r["asin"], r["rank"]): (r["similar_asin"], r["score"]) for r in C.similar_books(spark, folder).collect()}

    by_node = {}
    for node, asin, pos in listings:
        by_node.setdefault(node, []).append((pos, asin))
    pairs = set()
    for node, rows in by_node.items():
        rows.sort()
        for i, (_, a) in enumerate(rows):
            for j in range(i + 1, min(i + 4, len(rows))):
                b = rows[j][1]
                if a != b:
                    pairs.add((node, a, b))
                    pairs.add((node, b, a))
    score = Counter((a, b) for _, a, b in pairs)
    want = {}
    for a in {a for a, _ in score}:
        ranked = sorted(((b, n) for (x, b), n in score.items() if x == a), key=lambda t: (-t[1], t[0]))[:5]
        for r, (b, n) in enumerate(ranked, 1):
            want[(a, r)] = (b, n)
    assert got == want
