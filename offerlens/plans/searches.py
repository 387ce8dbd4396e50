"""Jobs over the search log: cleaning, volumes, top terms, and answering
every logged request in one job instead of one run per request."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.lines import offer_text
from offerlens.functions.text import WHITE_SPACE, trim_ws
from offerlens.functions.timeparts import utc_date
from offerlens.operators.catalog import latest_books, new_and_available
from offerlens.operators.compare import line_up_stores
from offerlens.operators.feeds import BASE_STORE, STORES, ok_offers
from offerlens.operators.ordering import feed_sequence, global_index
from offerlens.operators.search import id_fragment_matches, sets_by_rarest_words, substring_matches, terms_in_texts
from offerlens.plans.offers import OK_OFFERS_SQL
from offerlens.session import materialize, run_folder
from offerlens.sources.stored import replace_rows, upsert
from offerlens.sources.tables import read_table

DEFAULT_KEYWORDS = "decorated lantern"


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _norm_term(c):
    return F.lower(trim_ws(c))


# --------------------------------------------------------------- the log


def clean_search_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per request: trimmed term, blank flag, number of log copies.

    Written to a stored table partitioned by the UTC date of the request, where
    late requests join their day; returned are those of this log."""
    per_request = _requests(spark, data_dir).groupBy("request_id").agg(
        F.min("term").alias("term"), F.min("mode").alias("mode"), F.min("requested_at").alias("requested_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    clean = per_request.select(
        "request_id", trim_ws(F.col("term")).alias("term_clean"), "mode", "requested_at",
        F.coalesce(trim_ws(F.col("term")) == F.lit(""), F.lit(True)).alias("blank"), "n_copies",
    )
    days = clean.withColumn("day", utc_date(F.col("requested_at")))
    stored = replace_rows(out_dir or run_folder(spark, "search_log"), days, days, ["request_id"], ["day"]).select(*clean.columns)
    return stored.join(_requests(spark, data_dir).select("request_id").distinct(), "request_id", "left_semi") if out_dir else stored


def session_requests(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Every request of a known client with its ``session_no``: a pause of more
    than ``gap_minutes`` starts a new session.

    Requests are ordered within a client's day, and one row per client and day
    carries the last request and the session count over to the next day, so a
    busy client's requests spread over many tasks."""
    clients = read_table(spark, data_dir, "search_clients").where("client_id IS NOT NULL").groupBy("request_id").agg(
        F.min("client_id").alias("client_id"))
    asked = _requests(spark, data_dir).groupBy("request_id").agg(
        F.min(trim_ws(F.col("term"))).alias("term"), F.min("requested_at").alias("at"))
    asked = asked.join(clients, "request_id").withColumn("day", utc_date(F.col("at")))
    by_day, days = ["client_id", "day"], Window.partitionBy("client_id").orderBy("day")
    within = Window.partitionBy(*by_day).orderBy("at", "request_id")
    last = asked.groupBy(*by_day).agg(F.max("at").alias("last")).select(*by_day, F.lag("last").over(days).alias("day_before"))
    pause = F.unix_micros("at") - F.unix_micros(F.coalesce(F.lag("at").over(within), "day_before"))
    starts = materialize(asked.join(last, by_day).withColumn(
        "starts", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int")), "session_starts")
    earlier = starts.groupBy(*by_day).agg(F.sum("starts").alias("n")).select(
        *by_day, F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return starts.join(earlier, by_day).withColumn("session_no", F.col("before") + F.sum("starts").over(
        within.rowsBetween(Window.unboundedPreceding, 0))).select("client_id", "session_no", "request_id", "at", "term")


def search_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's requests in sessions, split at pauses of more than ``gap_minutes``."""
    return session_requests(spark, data_dir, gap_minutes).groupBy("client_id", "session_no").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("n_requests"),
        F.countDistinct(F.when(F.col("term") != "", F.col("term"))).alias("n_terms"))


def searches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, log rows and distinct trimmed terms per UTC day and mode."""
    r = _requests(spark, data_dir).withColumn("day", utc_date(F.col("requested_at")))
    return r.groupBy("day", "mode").agg(
        F.countDistinct("request_id").alias("n_requests"), F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(trim_ws(F.col("term"))).alias("n_terms"),
    )


def top_search_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms (trimmed, lower-cased) with the most distinct requests;
    ties by term in binary order."""
    r = _requests(spark, data_dir).select(_norm_term(F.col("term")).alias("term"), "request_id")
    counts = r.where(F.col("term") != "").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_requests"))
    order = [F.col("n_requests").desc(), F.col("term")]
    # The ranking window runs over at most k rows, after the top-k step.
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "n_requests"
    )


def approx_top_search_terms(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter terms: every normalized term with at least ``share`` of
    all log rows that carry a term, with its row count.

    One pass over the log: counts per term are combined on the map side and
    written once; the total is summed from those counts (a single number
    brought to the driver), so the counts are exact.
    """
    terms = _requests(spark, data_dir).select(_norm_term(F.col("term")).alias("term")).where(F.col("term") != "")
    counts = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_est")), "term_counts")
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return counts.where(F.col("n_est") >= F.lit(total * share)).select("term", "n_est")


def approx_distinct_terms_per_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct normalized terms per UTC day, from HLL sketches."""
    r = _requests(spark, data_dir).select(utc_date(F.col("requested_at")).alias("day"), _norm_term(F.col("term")).alias("t"))
    return r.where(F.col("t") != "").groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("t", lg_k)).alias("n_terms_est"))


# ------------------------------------------------------- term requests


def term_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-mode requests, one row per request id, with the trimmed term ``t``."""
    return (
        _requests(spark, data_dir).where(F.col("mode") == "term")
        .groupBy("request_id").agg(F.min("term").alias("term"), F.min("requested_at").alias("requested_at"))
        .withColumn("t", trim_ws(F.col("term")))
    )


def _searchable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's text, price and feed order ``seq``, an item's offers mostly
    in one task, so that its first matches are found there."""
    o = ok_offers(read_table(spark, data_dir, "offer_lines")).select(
        "store", "item_id", "path", "line_no", "price_cents", offer_text().alias("text")
    )
    # Rebalancing splits an item that has a large share of all offers.
    return feed_sequence(o).drop("path", "line_no").hint("rebalance", "item_id")


def comparisons_for_terms(offers_text: DataFrame, terms: DataFrame) -> DataFrame:
    """The flagship comparison for every term at once: (term, item_id) with
    each store's first matching price, for items with an amazon match.

    Per store, the first match is the least ``seq``; ``min_by`` over numbers
    is a hash aggregate with a map-side partial step."""
    terms = materialize(terms, "search_terms")
    matches = terms_in_texts(offers_text, "text", terms)
    aggs = []
    for s in STORES:
        in_store = F.col("store") == F.lit(s)
        aggs.append(F.min_by(F.when(in_store, F.col("price_cents")), F.when(in_store, F.col("seq"))).alias(f"{s}_price_cents"))
        aggs.append(F.min(F.when(in_store, F.col("seq"))).alias(f"_{s}"))
    aligned = matches.groupBy("term", "item_id").agg(*aggs).where(F.col(f"_{BASE_STORE}").isNotNull())
    return aligned.join(terms, "term", "left_semi").select(
        "term", "item_id", "amazon_price_cents", "walmart_price_cents", "ebay_price_cents")


def _logged_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_requests(spark, data_dir).where(F.col("t") != "").select(F.col("t").alias("term")).distinct()


def search_term_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship comparison for every distinct logged term, in one job."""
    return comparisons_for_terms(_searchable_offers(spark, data_dir), _logged_terms(spark, data_dir))


def _searchable_parts(offers: DataFrame, terms: DataFrame) -> DataFrame:
    """The different parts of each item's offer texts: a text up to its price, and
    its end with the price.  A term lies in a text if it lies in one of these parts.

    From crawl to crawl prices change, but titles and links mostly stay, so that far
    fewer long parts than texts are left to search."""
    # Only terms like "+12" reach from the other fields into the price.
    reach = terms.where(F.col("term").rlike(r"\+[-0-9]+\z")).agg(F.max(F.length("term"))).first()[0] or 0
    end = F.right(offer_text(), F.length(F.col("price_cents").cast("string")) + reach)
    parts = F.array(offer_text(price_cents=F.lit("")), end)
    return offers.select("store", "item_id", F.explode(parts).alias("text")).distinct()


def items_of_terms(spark: SparkSession, data_dir: str, stores: Sequence[str] = STORES) -> DataFrame:
    """(term, item_id) of the comparison of every logged term, and which of the
    ``stores`` have a match: all that counting needs, so no prices and no feed order
    are kept.  The base store must be among them, as it decides which items a
    comparison lists; it is enough for who only asks for these.

    On rare occasions ``term`` is a part of an offer that nobody searched (see
    ``terms_in_texts``); joining counts with requests drops it, which spares a
    join of all pairs."""
    lines = read_table(spark, data_dir, "offer_lines").where(F.col("store").isin(*stores))
    terms = materialize(_logged_terms(spark, data_dir), "search_terms")
    texts = _searchable_parts(ok_offers(lines), terms)
    if set(stores) == {BASE_STORE}:
        return terms_in_texts(texts, "text", terms).select("term", "item_id", F.lit(True).alias(BASE_STORE)).distinct()
    # Rebalancing brings an item's texts together, but splits an item that has a large share of all.
    found = terms_in_texts(texts.hint("rebalance", "item_id"), "text", terms)
    return found.groupBy("term", "item_id").agg(*[F.max(F.col("store") == s).alias(s) for s in stores]).where(BASE_STORE)


def answer_search_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per term request: items its comparison lists and how many have all
    three stores; stored by request id (a rerun replaces, never duplicates)."""
    every = reduce(Column.__and__, map(F.col, STORES))
    per_term = items_of_terms(spark, data_dir).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(every).alias("n_complete"))
    answers = answer_requests(term_requests(spark, data_dir), per_term)
    target = out_dir or run_folder(spark, "answers")
    # The stored table read back: the search runs once, for the write.
    stored = upsert(spark, target, answers, ["request_id"], lambda: [F.col("requested_at")], new_wins=True)
    return stored.select("request_id", "requested_at", "status", "n_items", "n_complete")


def answer_requests(requests: DataFrame, per_term: DataFrame) -> DataFrame:
    """Join per-term counts to requests; blank or NULL terms are rejected."""
    j = requests.join(per_term.withColumnRenamed("term", "t"), "t", "left")
    rejected = F.col("t").isNull() | (F.col("t") == "")
    return j.select(
        "request_id", "requested_at",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce("n_items", F.lit(0))).cast("bigint").alias("n_items"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce("n_complete", F.lit(0))).cast("bigint").alias("n_complete"),
    )


def zero_result_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged terms whose comparison is empty, with request counts and times."""
    reqs = term_requests(spark, data_dir).where(F.col("t") != "")
    hits = items_of_terms(spark, data_dir, [BASE_STORE]).select(F.col("term").alias("t")).distinct()
    return reqs.join(hits, "t", "left_anti").groupBy(F.col("t").alias("term")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )


# ------------------------------------------------------------ id lookups


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trim_ws(F.col("term"))
    return _requests(spark, data_dir).where(t != "").select(t.alias("hit_id")).distinct()


def lookup_offers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct searched term, the offers whose item id equals it."""
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    return o.join(_keys(spark, data_dir), o["item_id"] == F.col("hit_id")).select(
        "hit_id", "store", "path", "line_no", "item_id", "price_cents"
    )


def _id_matches(items: DataFrame, keys: DataFrame) -> DataFrame:
    """(item_id, hit_id) for every key contained in an item id."""
    return id_fragment_matches(items, "item_id", keys, "hit_id")


def lookup_offers_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct searched term, the offers whose item id contains it.

    Keys are matched against distinct item ids, then the matching ids are
    joined back to their offers.
    """
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    ids = materialize(o.select("item_id").distinct(), "item_ids")
    # An id can hold many keys, which Spark's size estimate leaves out: the pairs must not be taken for small.
    pairs = _id_matches(ids, _keys(spark, data_dir)).hint("merge")
    return o.join(pairs, "item_id").select("hit_id", "store", "path", "line_no", "item_id", "price_cents")


def count_matches(spark: SparkSession, data_dir: str, store: str = BASE_STORE) -> DataFrame:
    """Per searched fragment: base-store offers whose item id contains it
    (zero included) and log rows that searched it.  Offers are counted per
    item id before the match, so a best-seller costs one row."""
    o = ok_offers(read_table(spark, data_dir, "offer_lines")).where(F.col("store") == store)
    per_item = materialize(o.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), "item_counts")
    t = trim_ws(F.col("term"))
    keys = _requests(spark, data_dir).where(t != "").groupBy(t.alias("hit_id")).agg(F.count(F.lit(1)).alias("n_requests"))
    found = _id_matches(per_item, keys.select("hit_id")).groupBy("hit_id").agg(F.sum("n").alias("n_offers"))
    return keys.join(found, "hit_id", "left").select(
        "hit_id", F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"), "n_requests"
    )


# ------------------------------------------------------------- catalog search


def _tokens(keywords: str) -> list[str]:
    return [t.lower() for t in keywords.split()]


def catalog_hits(books: DataFrame, summaries: DataFrame, keywords: str) -> DataFrame:
    """Latest lookups whose title or author holds every keyword token
    (case ignored), for books with a new, available summary."""
    latest = latest_books(books)
    cond = F.lit(True)
    for tok in _tokens(keywords):
        cond = cond & (F.coalesce(F.lower("title").contains(tok), F.lit(False)) | F.coalesce(F.lower("author").contains(tok), F.lit(False)))
    return latest.where(cond).join(new_and_available(summaries), "asin", "left_semi")


def search_catalog(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Catalog keyword hits, ranked by asin (a global index, not one task)."""
    hits = catalog_hits(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "offer_summaries"), keywords)
    ranked = global_index(hits.select("asin", "title", "author"), ["asin"], "rank")
    return ranked.select((F.col("rank") + 1).alias("rank"), "asin", "title", "author")


def top_hits_comparison(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS, n: int = 10) -> DataFrame:
    """First ``n`` catalog hits by asin, then each store's first offer of each
    hit, for hits the base store offers (no backfill)."""
    hits = catalog_hits(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "offer_summaries"), keywords)
    order = [F.col("asin")]
    top = hits.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("hit_rank"), F.col("asin").alias("item_id")
    )
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    # At most n rows by construction, so broadcasting them is bounded.
    found = o.join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    wide = line_up_stores(found)
    return wide.join(F.broadcast(top), "item_id").select(
        "hit_rank", "item_id", "title", "author", "amazon_price_cents", "amazon_url",
        "walmart_price_cents", "walmart_url", "ebay_price_cents", "ebay_url",
    )


def all_offers_for_hits(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Every offer line of every catalog hit the base store offers.

    The ids of these hits are found and written first.  Then offers meet them in a
    single join, which Spark can split for an item that has many offers."""
    hits = catalog_hits(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "offer_summaries"), keywords)
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    in_base = o.where(F.col("store") == BASE_STORE).select("item_id").distinct()
    anchored = materialize(in_base.join(hits.select(F.col("asin").alias("item_id")), "item_id", "left_semi"), "offered_hits")
    return o.join(anchored, "item_id", "left_semi").select(
        F.col("item_id").alias("hit_asin"), "store", "path", "line_no", "title", "author", "url", "price_cents"
    )


def keyword_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-mode requests, one row per request id."""
    return (
        _requests(spark, data_dir).where(F.col("mode") == "keywords")
        .groupBy("request_id").agg(F.min("term").alias("term"), F.min("requested_at").alias("requested_at"))
    )


def answer_keyword_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword request: the number of catalog hits and the first hit.

    Tokens of all requests are matched against lower-cased titles and authors
    in one pass.  Each request then takes the books that hold its two rarest
    tokens as candidates and keeps those holding every token, so a common
    token never pairs every request that uses it with every book that has it.
    """
    reqs = keyword_requests(spark, data_dir)
    toks = F.array_distinct(F.filter(F.split(F.lower(trim_ws(F.col("term"))), f"{WHITE_SPACE}+"), lambda x: x != ""))
    terms = reqs.select("term").distinct().select("term", toks.alias("toks")).where(F.size("toks") > 0)
    term_tokens = terms.select("term", F.explode("toks").alias("tok"))
    books = read_table(spark, data_dir, "books")
    catalog = latest_books(books).join(new_and_available(read_table(spark, data_dir, "offer_summaries")), "asin", "left_semi")
    docs = catalog.select("asin", F.lower("title").alias("text")).unionByName(
        catalog.select("asin", F.lower("author").alias("text"))
    ).where(F.col("text").isNotNull())
    # One row per book and attribute.
    docs = materialize(docs, "catalog_text")
    tok_hits = materialize(
        substring_matches(docs, "text", term_tokens.select("tok").distinct(), "tok").select("tok", "asin").distinct(),
        "token_hits",
    )
    lowered = catalog.select("asin", F.lower("title").alias("lt"), F.lower("author").alias("la"))
    every = F.forall(
        F.col("toks"),
        lambda t: F.coalesce(F.col("lt").contains(t), F.lit(False)) | F.coalesce(F.col("la").contains(t), F.lit(False)),
    )
    hits = (
        sets_by_rarest_words(tok_hits, terms, "toks", "asin", "tok")
        .join(terms, "toks")
        .join(lowered, "asin")
        .where(every)
        .groupBy("term").agg(F.count(F.lit(1)).alias("n_hits"), F.min("asin").alias("first_hit"))
    )
    return reqs.join(hits, "term", "left").select(
        "request_id", "requested_at", F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"), "first_hit"
    )


# ------------------------------------------------------------ DuckDB statements
# DuckDB SQL over the tables (as views named after them) for some jobs above.
# Searched terms are matched by a plain nested-loop join here: fine for a
# check on small tables, which is exactly what the jobs above avoid.

TOP_SEARCH_TERMS_SQL = """WITH c AS (
  SELECT lower(trim(term)) AS term, count(DISTINCT request_id) AS n_requests FROM search_requests
  WHERE term IS NOT NULL AND trim(term) <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, term) AS INTEGER) AS rank, term, n_requests
FROM c ORDER BY n_requests DESC, term LIMIT 20"""

SEARCHES_PER_DAY_SQL = """SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, mode,
  count(DISTINCT request_id) AS n_requests, count(*) AS n_rows, count(DISTINCT trim(term)) AS n_terms
FROM search_requests GROUP BY 1, 2"""

CLEAN_SEARCH_LOG_SQL = """SELECT request_id, trim(min(term)) AS term_clean, min(mode) AS mode,
  min(requested_at) AS requested_at, coalesce(trim(min(term)) = '', true) AS blank, count(*) AS n_copies
FROM search_requests GROUP BY request_id"""

# Distinct trimmed non-empty terms of the whole log.
_KEYS_SQL = """keys AS (SELECT DISTINCT trim(term) AS hit_id FROM search_requests
  WHERE term IS NOT NULL AND trim(term) <> '')"""

LOOKUP_OFFERS_EXACT_SQL = "WITH " + OK_OFFERS_SQL + ", " + _KEYS_SQL + """
SELECT k.hit_id, o.store, o.path, o.line_no, o.item_id, o.price_cents
FROM ok_offers o JOIN keys k ON o.item_id = k.hit_id"""

LOOKUP_OFFERS_CONTAINS_SQL = "WITH " + OK_OFFERS_SQL + ", " + _KEYS_SQL + """
SELECT k.hit_id, o.store, o.path, o.line_no, o.item_id, o.price_cents
FROM ok_offers o JOIN keys k ON contains(o.item_id, k.hit_id)"""

COUNT_MATCHES_SQL = "WITH " + OK_OFFERS_SQL + """,
keys AS (SELECT trim(term) AS hit_id, count(*) AS n_requests FROM search_requests
  WHERE term IS NOT NULL AND trim(term) <> '' GROUP BY 1),
amazon AS (SELECT item_id FROM ok_offers WHERE store = 'amazon')
SELECT k.hit_id, count(a.item_id) AS n_offers, min(k.n_requests) AS n_requests
FROM keys k LEFT JOIN amazon a ON contains(a.item_id, k.hit_id) GROUP BY k.hit_id"""

# Every logged term's comparison, by nested loop.
_TERM_RESULTS_SQL = "WITH " + OK_OFFERS_SQL + """,
terms AS (SELECT DISTINCT trim(term) AS term FROM search_requests
  WHERE mode = 'term' AND term IS NOT NULL AND trim(term) <> ''),
m AS (SELECT t.term, o.* FROM ok_offers o JOIN terms t
  ON contains(concat_ws('+', o.item_id, o.title, o.author, o.url, CAST(o.price_cents AS VARCHAR)), t.term)),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY term, store, item_id ORDER BY path, line_no) = 1),
r AS (SELECT a.term, a.item_id, a.price_cents AS amazon_price_cents,
             w.price_cents AS walmart_price_cents, e.price_cents AS ebay_price_cents
      FROM f a
      LEFT JOIN f w ON w.term = a.term AND w.item_id = a.item_id AND w.store = 'walmart'
      LEFT JOIN f e ON e.term = a.term AND e.item_id = a.item_id AND e.store = 'ebay'
      WHERE a.store = 'amazon')"""

SEARCH_TERM_RESULTS_SQL = _TERM_RESULTS_SQL + " SELECT * FROM r"

ZERO_RESULT_SEARCHES_SQL = _TERM_RESULTS_SQL + """,
q AS (SELECT request_id, min(term) AS term, min(requested_at) AS requested_at FROM search_requests
      WHERE mode = 'term' GROUP BY request_id)
SELECT trim(term) AS term, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM q WHERE term IS NOT NULL AND trim(term) <> '' AND trim(term) NOT IN (SELECT term FROM r)
GROUP BY trim(term)"""

ANSWER_SEARCH_REQUESTS_SQL = _TERM_RESULTS_SQL + """,
per_term AS (SELECT term, count(*) AS n_items,
    count(*) FILTER (WHERE walmart_price_cents IS NOT NULL AND ebay_price_cents IS NOT NULL) AS n_complete
  FROM r GROUP BY term),
q AS (SELECT request_id, min(term) AS term, min(requested_at) AS requested_at FROM search_requests
      WHERE mode = 'term' GROUP BY request_id)
SELECT q.request_id, q.requested_at,
       CASE WHEN q.term IS NULL OR trim(q.term) = '' THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN q.term IS NULL OR trim(q.term) = '' THEN 0 ELSE coalesce(p.n_items, 0) END AS n_items,
       CASE WHEN q.term IS NULL OR trim(q.term) = '' THEN 0 ELSE coalesce(p.n_complete, 0) END AS n_complete
FROM q LEFT JOIN per_term p ON p.term = trim(q.term)"""

# Catalog hits for the default keywords 'decorated lantern'.
_HITS_SQL = """latest AS (
  SELECT * FROM books QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC) = 1),
hits AS (
  SELECT asin, title, author FROM latest
  WHERE (coalesce(contains(lower(title), 'decorated'), false) OR coalesce(contains(lower(author), 'decorated'), false))
    AND (coalesce(contains(lower(title), 'lantern'), false) OR coalesce(contains(lower(author), 'lantern'), false))
    AND asin IN (SELECT asin FROM offer_summaries WHERE lower(trim(item_condition)) = 'new' AND available))"""

SEARCH_CATALOG_SQL = "WITH " + _HITS_SQL + """
SELECT row_number() OVER (ORDER BY asin) AS rank, asin, title, author FROM hits"""

ALL_OFFERS_FOR_HITS_SQL = "WITH " + OK_OFFERS_SQL + ", " + _HITS_SQL + """
SELECT o.item_id AS hit_asin, o.store, o.path, o.line_no, o.title, o.author, o.url, o.price_cents
FROM ok_offers o JOIN hits h ON h.asin = o.item_id
WHERE o.item_id IN (SELECT item_id FROM ok_offers WHERE store = 'amazon')"""

ANSWER_KEYWORD_REQUESTS_SQL = """WITH latest AS (
  SELECT * FROM books QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC) = 1),
cat AS (SELECT * FROM latest WHERE asin IN (
  SELECT asin FROM offer_summaries WHERE lower(trim(item_condition)) = 'new' AND available)),
q AS (SELECT request_id, min(term) AS term, min(requested_at) AS requested_at FROM search_requests
      WHERE mode = 'keywords' GROUP BY request_id),
t AS (SELECT DISTINCT term, list_filter(string_split_regex(lower(trim(term)), '\\s+'), lambda x: x <> '') AS toks
      FROM q WHERE term IS NOT NULL),
h AS (SELECT t.term, c.asin FROM t JOIN cat c ON len(t.toks) > 0 AND list_bool_and(list_transform(t.toks,
        lambda k: coalesce(contains(lower(c.title), k), false) OR coalesce(contains(lower(c.author), k), false)))),
g AS (SELECT term, count(*) AS n_hits, min(asin) AS first_hit FROM h GROUP BY term)
SELECT q.request_id, q.requested_at, coalesce(g.n_hits, 0) AS n_hits, g.first_hit
FROM q LEFT JOIN g ON g.term = q.term"""

TOP_HITS_COMPARISON_SQL = "WITH " + OK_OFFERS_SQL + ", " + _HITS_SQL + """,
top AS (SELECT CAST(row_number() OVER (ORDER BY asin) AS INTEGER) AS hit_rank, asin FROM hits ORDER BY asin LIMIT 10),
f AS (SELECT * FROM ok_offers WHERE item_id IN (SELECT asin FROM top)
      QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY path, line_no) = 1)
SELECT t.hit_rank, a.item_id, a.title, a.author, a.price_cents AS amazon_price_cents, a.url AS amazon_url,
       w.price_cents AS walmart_price_cents, w.url AS walmart_url, e.price_cents AS ebay_price_cents, e.url AS ebay_url
FROM top t JOIN f a ON a.item_id = t.asin AND a.store = 'amazon'
LEFT JOIN f w ON w.item_id = t.asin AND w.store = 'walmart'
LEFT JOIN f e ON e.item_id = t.asin AND e.store = 'ebay'"""

STREAM_SEARCH_COUNTS_HOURLY_SQL = """SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start, mode,
  count(DISTINCT request_id) AS n_requests, count(DISTINCT request_id) FILTER (WHERE term IS NULL) AS n_null_terms
FROM search_requests GROUP BY 1, 2"""
