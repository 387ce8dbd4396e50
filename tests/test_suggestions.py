"""Matching, ranking and suggesting by text, against plain comparisons of everything with everything.

All books, feed lines and searches here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from offerlens.plans import offers, relevance
from tests.builders import data_folder, feed
from tests.conftest import data_root, rows_of, sql_rows

NOW = dt.datetime(2026, 9, 2, 8, 0, 0)


@pytest.mark.parametrize("job, sql", [
    (relevance.match_offers_by_text, relevance.MATCH_OFFERS_BY_TEXT_SQL),
    (relevance.rank_catalog_hits, relevance.RANK_CATALOG_HITS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_plain_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert rows_of(job(spark, data_dir)) == sql_rows(data_dir, sql)


def word_set(*texts: str | None) -> set[str]:
    whole = unicodedata.normalize("NFC", " ".join(t or "" for t in texts)).lower()
    return set(re.findall(r"[^\W_]+", whole))


def test_offers_match_books_like_by_brute_force(spark):
    rng = random.Random(6)
    # "the" is in nearly every text and must pair nothing by itself.
    texts = [" ".join(["the"] * (rng.random() < 0.9) + rng.choices("ink oak elm fig ivy ash bay yew".split(), k=rng.randint(0, 7))) for _ in range(150)]
    books = [(f"B{i:03d}", t or None, rng.choice([None, "Ann Lee", "ANN  LEE"]), "u", NOW) for i, t in enumerate(texts)]
    asked = [rng.choice(texts).upper() + rng.choice(["", "!", " oak", " ivy elm"]) for _ in range(150)] + ["Cafe\u0301 oak", "the", "..."]
    books.append(("B900", "oak caf\u00e9", "", "u", NOW))
    lines = feed("ebay", [f"x{i}+{t}+Ann Lee+u+5" for i, t in enumerate(asked)]) + feed("ebay", ["y+Caf\u00e9 OAK++u+5", "y+...++u+5"], "feeds/2.csv")
    got = {(r["title"], r["author"]): (r["asin"], r["similarity"]) for r in relevance.match_offers_by_text(
        spark, data_folder(spark, books=books, offer_lines=lines)).collect()}
    assert len(got) == len(set(asked)) + 2
    for (title, author), found in got.items():
        mine, best = word_set(title, author), (0, None)
        for asin, t, a, *_ in books:
            other = word_set(t, a)
            near = len(mine & other) / len(mine | other) if mine | other else 0
            if near >= 0.7:
                best = min(best, (-near, asin))
        assert found == ((best[1], -best[0]) if best[1] else (None, None))


@pytest.mark.parametrize("least", [0.4, 0.7, 0.9])
def test_similar_sets_of_all_sizes_like_by_brute_force(spark, least):
    rng = random.Random(8)
    known = [f"w{i}" for i in range(170)]
    sets = {tuple(sorted(rng.sample(known[:n + 4], n))) for n in [1, 2, 3, 4, 5, 8, 15, 20, 21, 28, 70, 99, 101, 140] for _ in range(6)}
    # Up to a third of the words of each set go, and some others come in.
    asked = {tuple(sorted({w for w in s if rng.random() > i / 12} | set(rng.sample([*known, "new"], i % 3)))) for s in sets for i in range(5)} - {()}
    right = {s: f"B{i:03d}" for i, s in enumerate(sorted(sets))}
    got = {tuple(r["words"]): (r["id"], round(r["similarity"], 9)) for r in relevance.similar_sets(
        spark.createDataFrame([(list(s),) for s in asked], "words array<string>"),
        spark.createDataFrame([(list(s), i) for s, i in right.items()], "words array<string>, id string"), least).collect()}
    near = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    best = {s: min((-near(s, o), i) for o, i in right.items()) for s in asked}
    assert got == {s: (i, round(-far, 9)) for s, (far, i) in best.items() if -far >= least}


def test_texts_of_the_same_few_words_seldom_meet(spark):
    """Each word is in a fiftieth of the books at least, but few books meet an offer."""
    rng = random.Random(9)
    made = sorted({tuple(sorted({"the", *(f"{part}{rng.randrange(50)}" for part in ("red", "lake", "ann", "lee"))})) for _ in range(4000)})
    books = spark.createDataFrame([(list(s), f"B{i}") for i, s in enumerate(made[::2])], "words array<string>, id string")
    asked = spark.createDataFrame([(list(s), i) for i, s in enumerate(made[1::2])], "words array<string>, no bigint")
    counts = books.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    met = relevance.meeting_keys(asked, "no", counts, 0.7).join(relevance.meeting_keys(books, "id", counts, 0.7), "key")
    assert met.count() < 2 * len(made)


def test_forecasts_ignore_the_newest_crawl_and_beat_the_last_price(spark):
    rng, days = random.Random(1), [dt.date(2026, 9, 1) + dt.timedelta(days=3 * i) for i in range(7)]
    base = [rng.randint(500, 5000) for _ in range(150)]

    def folder(last: int) -> str:
        draw, rows = random.Random(2), []
        for n, day in enumerate(days):
            noisy = [b + draw.randint(-100, 100) for b in base]
            rows += feed("ebay", [f"i{i}+T+A+u+{p + last * (n == 6)}" for i, p in enumerate(noisy)], f"feeds/dt={day}/ebay.csv", day)
            rows += feed("amazon", [f"i{i}+T+A+u+{b}" for i, b in enumerate(base)], f"feeds/dt={day}/amazon.csv", day)
        rows += feed("ebay", ["new+T+A+u+7"], f"feeds/dt={days[6]}/ebay.txt/part-0", days[6])
        return data_folder(spark, offer_lines=rows)

    found, moved = ({(r["store"], r["item_id"]): r for r in offers.forecast_prices(spark, folder(n)).collect()} for n in (0, 999))
    assert len(found) == 300 and {k: r["forecast_cents"] for k, r in found.items()} == {k: r["forecast_cents"] for k, r in moved.items()}
    error = lambda column, store: sum(abs(r[column] - r["actual_cents"]) for r in found.values() if r["store"] == store)
    assert error("forecast_cents", "ebay") < 0.9 * error("previous_cents", "ebay")
    assert error("forecast_cents", "amazon") == 0


def test_common_words_bring_in_few_books(spark):
    """Of fifty books that are equally good for both words, a search looks at the first few only."""
    weights = spark.createDataFrame(
        [(w, f"A{i:02d}", 1.0) for i in range(50) for w in ("glass", "the")] + [("glass", "B", 1.5)], "word string, asin string, weight double")
    sets = spark.createDataFrame([(["glass", "the"],), (["glass"],)], "asked array<string>")
    found = {}
    for r in relevance.best_of_few_words(weights, sets, 2).collect():
        found.setdefault(tuple(r["asked"]), set()).add((r["asin"], r["score"]))
    assert found == {("glass", "the"): {("A00", 2.0), ("A01", 2.0), ("B", 1.5)}, ("glass",): {("B", 1.5), ("A00", 1.0)}}
