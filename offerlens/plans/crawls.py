"""Keeping crawls in order: suspect prices, faulty crawls, and what to fetch next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.text import WHITE_SPACE
from offerlens.operators.catalog import latest_books
from offerlens.operators.feeds import BASE_STORE
from offerlens.operators.pick import first_per_key, newest_first_order
from offerlens.operators.search import sets_by_rarest_words, substring_matches
from offerlens.plans.feeds import CURRENT_OFFER_COLUMNS, merge_current_offers
from offerlens.plans.offers import OK_OFFERS_SQL, offer_lines, offers
from offerlens.session import materialize, run_folder
from offerlens.sources.stored import read_stored, replace_rows, replace_table
from offerlens.sources.tables import read_table


def hold_back_suspect_prices(spark: SparkSession, data_dir: str, factor: int = 3, out_dir: str | None = None) -> DataFrame:
    """Publish the offers except those whose price is far out of line, and return the latter.

    A price is suspect if it is 0 or less, or if it and the median of all prices
    of the item differ by more than ``factor`` times.  The median counts each
    different price once per task before anything is shuffled, so a best-seller
    is no burden.  Suspect lines go to the quarantine table."""
    out = out_dir or run_folder(spark, "published_offers")
    o = offers(spark, data_dir)
    usual = o.groupBy("item_id").agg(F.median("price_cents").alias("usual_cents"))
    price = F.col("price_cents").cast("double")
    suspect = (price <= 0) | (price * factor < F.col("usual_cents")) | (price > F.col("usual_cents") * factor)
    checked = materialize(o.join(usual, "item_id").withColumn("suspect", suspect), "checked_prices")
    replace_table(f"{out}/offers", checked.where("NOT suspect").drop("suspect", "usual_cents"), ["store", "crawl_date"])
    return replace_table(f"{out}/quarantine", checked.where("suspect").drop("suspect"), ["store", "crawl_date"]).select(
        "path", "line_no", "store", "item_id", "price_cents", "usual_cents")


def withdraw_crawl(
    spark: SparkSession, data_dir: str, crawl_date: dt.date | None = None, table_dir: str | None = None
) -> DataFrame:
    """Take a crawl (by default the newest) back out of the stored current offers.

    Each current offer it supplied falls back to the next newest one or
    disappears, all in one step for readers.  Returned are these offers, with
    what they fell back to.  Withdrawing the same crawl again finds none.
    Without ``table_dir`` the table is built first."""
    o, keys = offers(spark, data_dir), ["store", "item_id"]
    crawl_date = crawl_date or offer_lines(spark, data_dir).agg(F.max("crawl_date")).first()[0]
    target = table_dir or run_folder(spark, "current_offers")
    current = read_stored(spark, target)
    current = merge_current_offers(spark, target, o) if current is None else current
    supplied = materialize(current.where(F.col("crawl_date") == F.lit(crawl_date)).select(
        *keys, F.col("price_cents").alias("withdrawn_cents")), "withdrawn_offers")
    others = o.where(F.col("crawl_date") != F.lit(crawl_date)).join(supplied, keys, "left_semi")
    values = [c for c in CURRENT_OFFER_COLUMNS if c not in keys]
    earlier = materialize(first_per_key(others, keys, values, order=newest_first_order()), "earlier_offers")
    replace_rows(target, earlier.select(*CURRENT_OFFER_COLUMNS), supplied, keys)
    return supplied.join(earlier, keys, "left").select(
        *keys, "withdrawn_cents", "price_cents", "url", "crawl_date", "path", "line_no")


def plan_next_crawl(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """The ``n`` books that the next limited crawl should fetch: the most searched
    of those that the newest crawl missed.

    A request asks for a book if all its words occur in the book's id, title or
    author.  Searches with the same words count together, and each takes the books
    that hold its two rarest words as candidates."""
    seen = offers(spark, data_dir).where(F.col("store") == BASE_STORE).groupBy(F.col("item_id").alias("asin")).agg(
        F.max("crawl_date").alias("last_crawl"))
    newest = offer_lines(spark, data_dir).agg(F.max("crawl_date")).first()[0]
    books = latest_books(read_table(spark, data_dir, "books")).where(
        F.col("title").isNotNull() & F.col("author").isNotNull() & F.col("detail_url").isNotNull())
    due = books.join(seen, "asin", "left").where(F.col("last_crawl").isNull() | (F.col("last_crawl") != F.lit(newest)))
    due = materialize(due.select("asin", "last_crawl", F.lower(F.concat_ws("\n", "asin", "title", "author")).alias("text")), "due_books")

    asked = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("term"), f"{WHITE_SPACE}+"), lambda w: w != "")))
    searches = read_table(spark, data_dir, "search_requests").select("request_id", asked.alias("asked")).where(F.size("asked") > 0)
    searches = materialize(searches.distinct().groupBy("asked").agg(F.count("*").alias("n")), "asked_words")
    words = searches.select("asked", F.explode("asked").alias("word"))
    held = materialize(substring_matches(due.select("asin", "text"), "text", words.select("word"), "word").select("word", "asin"), "held_words")
    candidates = sets_by_rarest_words(held, searches, "asked", "asin").join(searches, "asked")
    counts = candidates.join(due.select("asin", "text"), "asin").where(
        F.forall("asked", lambda w: F.col("text").contains(w))).groupBy("asin").agg(F.sum("n").alias("n_requests"))
    order = [F.desc("n_requests"), F.asc_nulls_first("last_crawl"), F.asc("asin")]
    first = due.join(counts, "asin", "left").select("asin", F.coalesce("n_requests", F.lit(0)).alias("n_requests"), "last_crawl")
    # The ranking window runs over at most n rows, after the top-n step.
    return first.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "asin", "n_requests", "last_crawl")


# ------------------------------------------------------------ DuckDB statements

HOLD_BACK_SUSPECT_PRICES_SQL = f"""
WITH {OK_OFFERS_SQL}, u AS (SELECT item_id, median(price_cents) AS usual_cents FROM ok_offers GROUP BY item_id)
SELECT path, line_no, store, item_id, price_cents, usual_cents FROM ok_offers JOIN u USING (item_id)
WHERE price_cents <= 0 OR 3 * price_cents < usual_cents OR price_cents > 3 * usual_cents
"""

WITHDRAW_CRAWL_SQL = f"""
WITH {OK_OFFERS_SQL}, w AS (SELECT max(crawl_date) AS w FROM offer_lines),
c AS (SELECT DISTINCT ON (store, item_id) * FROM ok_offers ORDER BY store, item_id, written_at DESC, crawl_date DESC, path, line_no),
e AS (SELECT DISTINCT ON (store, item_id) * FROM ok_offers, w WHERE crawl_date <> w
      ORDER BY store, item_id, written_at DESC, crawl_date DESC, path, line_no)
SELECT c.store, c.item_id, c.price_cents AS withdrawn_cents, e.price_cents, e.url, e.crawl_date, e.path, e.line_no
FROM c JOIN w ON c.crawl_date = w LEFT JOIN e ON c.store = e.store AND c.item_id = e.item_id
"""

PLAN_NEXT_CRAWL_SQL = f"""
WITH {OK_OFFERS_SQL}, s AS (SELECT item_id, max(crawl_date) AS last_crawl FROM ok_offers WHERE store = 'amazon' GROUP BY item_id),
l AS (SELECT DISTINCT ON (asin) * FROM books ORDER BY asin, fetched_at DESC),
d AS (SELECT asin, last_crawl, lower(asin || chr(10) || title || chr(10) || author) AS x FROM l LEFT JOIN s ON asin = item_id
      WHERE detail_url IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL
        AND last_crawl IS DISTINCT FROM (SELECT max(crawl_date) FROM offer_lines)),
q AS (SELECT w, count(DISTINCT request_id) AS n FROM (SELECT request_id, list_sort(list_distinct(list_filter(
        regexp_split_to_array(lower(term), '\\s+'), lambda y: y <> ''))) AS w FROM search_requests WHERE term IS NOT NULL) WHERE len(w) > 0 GROUP BY w),
n AS (SELECT asin, sum(n) AS n FROM d, q WHERE len(list_filter(w, lambda y: NOT contains(x, y))) = 0 GROUP BY asin),
r AS (SELECT asin, coalesce(n, 0)::BIGINT AS n_requests, last_crawl FROM d LEFT JOIN n USING (asin))
SELECT row_number() OVER (ORDER BY n_requests DESC, last_crawl NULLS FIRST, asin) AS rank, * FROM r ORDER BY rank LIMIT 5000
"""
