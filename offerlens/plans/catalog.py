"""Catalog and category jobs: traversal, listings, prices, limits, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.ids import asin_valid
from offerlens.functions.text import collapse_ws, nfc, trim_ws
from offerlens.operators.catalog import (
    CONDITIONS, ROOT, closure, edges, latest_books, listings_of_visits, lowest_new_prices, newest_fetch_order,
    second_level_visits,
)
from offerlens.operators.feeds import STORES, ok_offers
from offerlens.operators.ordering import global_index
from offerlens.plans.offers import OK_OFFERS_SQL
from offerlens.session import materialize, run_folder
from offerlens.sources.stored import upsert
from offerlens.sources.tables import read_table

LISTING_COLUMNS = ["node_id", "pos1", "pos2", "pos", "asin", "title", "author", "detail_url"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ categories


def expand_categories(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Categories exactly two edges below the root, one row per path."""
    return second_level_visits(_t(spark, data_dir, "categories"), root).select("node_id", "name", "parent_id", "pos1", "pos2")


def list_categories(spark: SparkSession, data_dir: str, root: int = ROOT, n: int = 500) -> DataFrame:
    """The first ``n`` second-level visits in traversal order, as 'name (id)'."""
    top = second_level_visits(_t(spark, data_dir, "categories"), root).orderBy("pos1", "pos2").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("pos1", "pos2")).cast("int").alias("rank"),
        "node_id", "name",
        F.concat(F.col("name"), F.lit(" ("), F.col("node_id").cast("string"), F.lit(")")).alias("label"),
    )


def category_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor-descendant pair at any depth, with the shortest distance."""
    return closure(_t(spark, data_dir, "categories"))


def category_paths(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Every path from the root to each reachable node, as ids and names.

    Grown one edge per round from the root; a path never revisits a node, so
    it ends even if the data holds a cycle.  Each round is written to the
    shared folder to cut the lineage.
    """
    cats = _t(spark, data_dir, "categories")
    e = edges(cats).select(F.col("parent_id").alias("_p"), F.col("node_id").alias("_c"), F.col("name").alias("_name")).distinct()
    root_name = cats.where(F.col("node_id") == F.lit(root)).select(F.min("name").alias("name"))
    start = root_name.select(
        F.lit(root).cast("bigint").alias("node_id"), F.lit(0).alias("depth"),
        F.array(F.lit(root).cast("bigint")).alias("path_ids"), F.array(F.col("name")).alias("path_names"),
    )
    start = materialize(start, "paths")
    paths, frontier = start, start
    while True:
        nxt = (
            frontier.join(e, F.col("node_id") == F.col("_p"))
            .where(~F.array_contains(F.col("path_ids"), F.col("_c")))
            .select(
                F.col("_c").alias("node_id"), (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("path_ids"), F.array(F.col("_c"))).alias("path_ids"),
                F.concat(F.col("path_names"), F.array(F.col("_name"))).alias("path_names"),
            )
        )
        nxt = materialize(nxt, "paths")
        if nxt.isEmpty():
            break
        paths = paths.unionByName(nxt)
        frontier = nxt
    return paths.select("node_id", F.col("depth").cast("int"), "path_ids", "path_names")


def category_book_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct books listed in each category directly and anywhere below it."""
    cats = _t(spark, data_dir, "categories")
    listings = _t(spark, data_dir, "category_books").select("node_id", "asin").distinct()
    nodes = cats.select("node_id").distinct()
    below = closure(cats).select(F.col("ancestor_id").alias("anc"), F.col("descendant_id").alias("node_id"))
    scope = nodes.select(F.col("node_id").alias("anc"), "node_id").unionByName(
        below.join(nodes, "node_id", "left_semi").join(nodes.select(F.col("node_id").alias("anc")), "anc", "left_semi")
    ).distinct()
    total = scope.join(listings, "node_id").select("anc", "asin").distinct().groupBy("anc").agg(F.count(F.lit(1)).alias("n_total"))
    direct = listings.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_direct"))
    return nodes.join(direct, "node_id", "left").join(total.withColumnRenamed("anc", "node_id"), "node_id", "left").select(
        "node_id", F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"),
        F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
    )


def _second_level_nodes(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    return second_level_visits(_t(spark, data_dir, "categories"), root).select("node_id").distinct()


def category_price_summary(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Lowest-new-price statistics of the distinct books each second-level
    category lists."""
    listed = _t(spark, data_dir, "category_books").join(_second_level_nodes(spark, data_dir, root), "node_id", "left_semi")
    books = listed.select("node_id", "asin").distinct()
    prices = lowest_new_prices(_t(spark, data_dir, "offer_summaries")).select("asin", "price_cents")
    return books.join(prices, "asin", "left").groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_books"), F.count("price_cents").alias("n_priced"),
        F.min("price_cents").alias("min_price_cents"), F.max("price_cents").alias("max_price_cents"),
        F.avg(F.col("price_cents").cast("double")).alias("mean_price_cents"),
    )


def category_store_coverage(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Per second-level category and store: listed books and how many the
    store offers in the newest crawl."""
    listed = (
        _t(spark, data_dir, "category_books").join(_second_level_nodes(spark, data_dir, root), "node_id", "left_semi")
        .select("node_id", "asin").distinct()
    )
    lines = read_table(spark, data_dir, "offer_lines")
    # One date, fetched first, so that the scan skips older crawls.
    newest = lines.agg(F.max("crawl_date")).first()[0]
    offered = (
        ok_offers(lines.where(F.col("crawl_date") == F.lit(newest)))
        .groupBy(F.col("item_id").alias("asin"))
        .agg(*[F.max((F.col("store") == s).cast("int")).alias(s) for s in STORES])
    )
    flags = listed.join(offered, "asin", "left")
    per_node = flags.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_listed"), *[F.count_if(F.col(s) == 1).alias(f"n_{s}") for s in STORES]
    )
    rows = F.array(*[F.struct(F.lit(s).alias("store"), F.col(f"n_{s}").alias("n_offered")) for s in STORES])
    return per_node.select("node_id", "n_listed", F.inline(rows)).select("node_id", "store", "n_listed", "n_offered")


# ------------------------------------------------------------- listings


def books_by_category(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Every listing of every second-level visit with the book's latest lookup."""
    visits = second_level_visits(_t(spark, data_dir, "categories"), root)
    return listings_of_visits(visits, _t(spark, data_dir, "category_books"), _t(spark, data_dir, "books"))


def lowest_new_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest price of a new copy per book over all offer summaries."""
    return lowest_new_prices(_t(spark, data_dir, "offer_summaries"))


def attach_prices(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Listings with each book's lowest new price (NULL when none)."""
    prices = lowest_new_prices(_t(spark, data_dir, "offer_summaries")).select("asin", "price_cents")
    return books_by_category(spark, data_dir, root).join(prices, "asin", "left").select(*LISTING_COLUMNS, "price_cents")


def keep_complete_books(spark: SparkSession, data_dir: str, root: int = ROOT) -> DataFrame:
    """Priced listings with every attribute the offer feed needs."""
    return attach_prices(spark, data_dir, root).dropna(subset=["asin", "title", "author", "detail_url", "price_cents"])


def limit_ordered_books(spark: SparkSession, data_dir: str, n: int = 5000, root: int = ROOT) -> DataFrame:
    """Hard limit: the first ``n`` complete listings in traversal order."""
    return keep_complete_books(spark, data_dir, root).orderBy("pos1", "pos2", "pos").limit(n)


def whole_visits_until(listings: DataFrame, n: int) -> DataFrame:
    """Soft limit: whole visits in (pos1, pos2) order while the rows of all
    earlier visits number below ``n``.  The running sum runs over one row per
    visit, never over listings."""
    per_visit = listings.groupBy("pos1", "pos2").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("pos1", "pos2").rowsBetween(Window.unboundedPreceding, -1)
    kept = per_visit.select("pos1", "pos2", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")).where(
        F.col("_before") < F.lit(n)
    )
    return listings.join(kept.select("pos1", "pos2"), ["pos1", "pos2"], "left_semi")


def limit_whole_categories(spark: SparkSession, data_dir: str, n: int = 5000, root: int = ROOT) -> DataFrame:
    """Soft limit over complete listings: whole visits until ``n`` is reached."""
    return whole_visits_until(keep_complete_books(spark, data_dir, root), n).select(*LISTING_COLUMNS, "price_cents")


# ------------------------------------------------------------------ books


def current_book_attributes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the latest lookup per asin into a stored table and return it.

    Each run reads all lookups, so its row replaces the stored one whole: the
    lookup count and first lookup time are those of the lookups there are."""
    books = _t(spark, data_dir, "books")
    batch = (
        latest_books(books)
        .join(books.groupBy("asin").agg(F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("n_lookups")), "asin")
        .select("asin", "title", "author", "detail_url", "fetched_at", "first_fetched_at", "n_lookups")
    )
    target = table_dir or run_folder(spark, "current_books")
    return upsert(spark, target, batch, ["asin"], newest_fetch_order, new_wins=True)


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per trimmed author value, with the most recent lookup time."""
    latest = latest_books(_t(spark, data_dir, "books")).where(F.col("author").isNotNull())
    return latest.groupBy(trim_ws(F.col("author")).alias("author")).agg(
        F.count(F.lit(1)).alias("n_books"), F.max("fetched_at").alias("last_fetched_at")
    )


def books_without_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog books no store feed has ever offered."""
    offered = ok_offers(read_table(spark, data_dir, "offer_lines")).select(F.col("item_id").alias("asin")).distinct()
    return latest_books(_t(spark, data_dir, "books")).join(offered, "asin", "left_anti").select("asin", "title", "author")


def _norm(c):
    return F.lower(collapse_ws(nfc(c)))


def duplicate_titles_across_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of asins whose normalized title and author are equal."""
    latest = latest_books(_t(spark, data_dir, "books")).where(F.col("title").isNotNull() & F.col("author").isNotNull())
    keyed = latest.select(_norm(F.col("title")).alias("norm_title"), _norm(F.col("author")).alias("norm_author"), "asin")
    return (
        keyed.groupBy("norm_title", "norm_author")
        .agg(F.array_sort(F.collect_set("asin")).alias("asins"))
        .where(F.size("asins") >= 2)
        .select("norm_title", "norm_author", F.size("asins").cast("int").alias("n_asins"), "asins")
    )


def _blank(c):
    return c.isNull() | (trim_ws(c) == F.lit(""))


def validate_book_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every lookup's id and attributes; write valid rows to the clean
    catalog and the rest, with reasons, to quarantine."""
    books = _t(spark, data_dir, "books")
    checks = [
        ("bad_asin", ~asin_valid(F.col("asin"))),
        ("no_title", _blank(F.col("title"))),
        ("no_author", _blank(F.col("author"))),
        ("no_url", _blank(F.col("detail_url"))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    out = out_dir or run_folder(spark, "validated_books")
    checked = books.select("*", reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)
    # Checked once; both tables and the result read that.
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("valid").drop("valid", "reasons").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where("not valid").drop("valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("asin", "fetched_at", "valid", "reasons")


def normalize_offer_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical condition names, exact repeats removed; dropped rows go to
    a quarantine table with their reason."""
    raw = _t(spark, data_dir, "offer_summaries")
    key = F.lower(trim_ws(F.col("item_condition")))
    canon = F.lit(None).cast("string")
    for c in reversed(CONDITIONS):
        canon = F.when(key == F.lit(c.lower()), F.lit(c)).otherwise(canon)
    tagged = raw.select(
        "*", canon.alias("condition"),
        F.when(F.col("item_condition").isNull(), F.lit("no_condition"))
        .when(canon.isNull(), F.lit("unknown_condition"))
        .when(F.col("price_cents").isNull(), F.lit("no_price")).alias("reason"),
    )
    out = out_dir or run_folder(spark, "summaries")
    # Tagged once; the quarantine and the result read that.
    tagged.write.mode("overwrite").parquet(f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    tagged.where(F.col("reason").isNotNull()).drop("condition").write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = tagged.where(F.col("reason").isNull()).select(
        "asin", "item_condition", "available", "price_cents", "fetched_at", "condition"
    ).distinct()
    return kept.select("asin", "condition", "available", "price_cents", "fetched_at")


def offer_catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and item of the feeds: absent from the catalog, title or
    author differing from the latest lookup (NFC, trimmed), or a match.

    Text is compared once per distinct (store, item, title, author), so the
    normalization runs on distinct values, not on every line.
    """
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    variants = o.groupBy("store", "item_id", "title", "author").agg(F.count(F.lit(1)).alias("n"))
    cat = latest_books(_t(spark, data_dir, "books")).select(
        F.col("asin").alias("item_id"), F.col("title").alias("c_title"), F.col("author").alias("c_author"), F.lit(True).alias("in_cat")
    )
    def norm(c):
        return trim_ws(nfc(c))
    j = variants.join(cat, "item_id", "left").select(
        "store", "item_id", "n", "in_cat",
        F.coalesce(norm(F.col("title")) == norm(F.col("c_title")), F.lit(False)).alias("t_ok"),
        F.coalesce(norm(F.col("author")) == norm(F.col("c_author")), F.lit(False)).alias("a_ok"),
    )
    g = j.groupBy("store", "item_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.max("in_cat").alias("in_cat"),
        F.min("t_ok").alias("t_ok"), F.min("a_ok").alias("a_ok"),
    )
    issue = (
        F.when(F.col("in_cat").isNull(), F.lit("not_in_catalog"))
        .when(~F.col("t_ok"), F.lit("title_mismatch"))
        .when(~F.col("a_ok"), F.lit("author_mismatch"))
        .otherwise(F.lit("match"))
    )
    return g.select("store", "item_id", "n_lines", issue.alias("issue"))


def similar_books(spark: SparkSession, data_dir: str, neighbours: int = 3, top: int = 5) -> DataFrame:
    """For each book, the books most often listed near it.

    Two books are related each time they stand within ``neighbours``
    positions of each other in a category listing; the score counts the
    distinct categories where that happens.  Positions come from a global
    index over (node_id, pos), so a huge category is spread over many tasks,
    and each listing entry yields at most ``2 * neighbours`` pairs: linear in
    the listings, never all pairs of a category.  The ``top`` best per book
    are kept (ties by asin), with the other book's latest title.
    """
    listings = _t(spark, data_dir, "category_books").select("node_id", "pos", "asin")
    indexed = global_index(listings, ["node_id", "pos"]).select("node_id", "asin", "idx")
    shifts = F.array(*[F.lit(j) for j in range(1, neighbours + 1)])
    probes = indexed.select("node_id", "asin", "idx", F.explode(shifts).alias("_j")).select(
        "node_id", "asin", (F.col("idx") + F.col("_j")).alias("idx")
    )
    other = indexed.select(F.col("node_id").alias("o_node"), F.col("asin").alias("o_asin"), "idx")
    near = probes.join(other, "idx").where((F.col("node_id") == F.col("o_node")) & (F.col("asin") != F.col("o_asin")))
    both = near.select("node_id", "asin", "o_asin").unionByName(
        near.select("node_id", F.col("o_asin").alias("asin"), F.col("asin").alias("o_asin"))
    )
    scored = both.groupBy("asin", F.col("o_asin").alias("similar_asin")).agg(F.countDistinct("node_id").alias("score"))
    w = Window.partitionBy("asin").orderBy(F.col("score").desc(), F.col("similar_asin"))
    ranked = scored.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= top)
    titles = latest_books(_t(spark, data_dir, "books")).select(F.col("asin").alias("similar_asin"), F.col("title").alias("similar_title"))
    return ranked.join(titles, "similar_asin", "left").select("asin", "rank", "similar_asin", "similar_title", "score")


# ------------------------------------------------------------ DuckDB statements
# DuckDB SQL over the tables (as views named after them) for some jobs above.

# Each asin's latest lookup.
LATEST_BOOKS_SQL = """latest AS (
  SELECT * FROM books QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC) = 1)"""

# Visits of the nodes two edges below root 1000.
VISITS_SQL = """visits AS (
  SELECT c2.node_id, c2.name, c2.parent_id, CAST(c1.pos AS INTEGER) AS pos1, CAST(c2.pos AS INTEGER) AS pos2
  FROM categories c1 JOIN categories c2 ON c2.parent_id = c1.node_id WHERE c1.parent_id = 1000)"""

# Lowest price of a new copy per asin.
LOWEST_NEW_SQL = """SELECT asin, min(price_cents) AS price_cents, count(*) AS n_new FROM offer_summaries
  WHERE lower(trim(item_condition)) = 'new' AND price_cents IS NOT NULL GROUP BY asin"""

EXPAND_CATEGORIES_SQL = "WITH " + VISITS_SQL + " SELECT node_id, name, parent_id, pos1, pos2 FROM visits"

LOWEST_NEW_PRICE_SQL = LOWEST_NEW_SQL

BOOKS_BY_CATEGORY_SQL = "WITH " + VISITS_SQL + ", " + LATEST_BOOKS_SQL + """
SELECT v.node_id, v.pos1, v.pos2, cb.pos, cb.asin, l.title, l.author, l.detail_url
FROM visits v JOIN category_books cb ON cb.node_id = v.node_id JOIN latest l ON l.asin = cb.asin"""

ATTACH_PRICES_SQL = "WITH b AS (" + BOOKS_BY_CATEGORY_SQL + "), p AS (" + LOWEST_NEW_SQL + """)
SELECT b.*, p.price_cents FROM b LEFT JOIN p ON p.asin = b.asin"""

KEEP_COMPLETE_BOOKS_SQL = "SELECT * FROM (" + ATTACH_PRICES_SQL + """)
WHERE asin IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL AND detail_url IS NOT NULL
  AND price_cents IS NOT NULL"""

LIMIT_ORDERED_BOOKS_SQL = "SELECT * FROM (" + KEEP_COMPLETE_BOOKS_SQL + ") ORDER BY pos1, pos2, pos LIMIT 5000"

LIMIT_WHOLE_CATEGORIES_SQL = "WITH k AS (" + KEEP_COMPLETE_BOOKS_SQL + """),
v AS (SELECT pos1, pos2, count(*) AS n FROM k GROUP BY pos1, pos2),
c AS (SELECT pos1, pos2, coalesce(sum(n) OVER (ORDER BY pos1, pos2 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM v)
SELECT k.* FROM k JOIN c USING (pos1, pos2) WHERE c.before < 5000"""

LIST_CATEGORIES_SQL = "WITH " + VISITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pos1, pos2) AS INTEGER) AS rank, node_id, name,
       name || ' (' || CAST(node_id AS VARCHAR) || ')' AS label
FROM visits ORDER BY pos1, pos2 LIMIT 500"""

CATEGORY_PRICE_SUMMARY_SQL = "WITH " + VISITS_SQL + ", p AS (" + LOWEST_NEW_SQL + """),
b AS (SELECT DISTINCT node_id, asin FROM category_books WHERE node_id IN (SELECT node_id FROM visits))
SELECT b.node_id, count(*) AS n_books, count(p.price_cents) AS n_priced, min(p.price_cents) AS min_price_cents,
       max(p.price_cents) AS max_price_cents, avg(p.price_cents) AS mean_price_cents
FROM b LEFT JOIN p ON p.asin = b.asin GROUP BY b.node_id"""

CATEGORY_DESCENDANTS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT parent_id AS a, node_id AS d FROM categories WHERE parent_id IS NOT NULL),
r(a, d, distance) AS (
  SELECT a, d, 1 FROM e
  UNION SELECT r.a, e.d, r.distance + 1 FROM r JOIN e ON r.d = e.a WHERE r.distance < 64)
SELECT a AS ancestor_id, d AS descendant_id, CAST(min(distance) AS INTEGER) AS distance
FROM r WHERE a <> d GROUP BY a, d"""

CATEGORY_PATHS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT parent_id, node_id, name FROM categories WHERE parent_id IS NOT NULL),
p(node_id, depth, path_ids, path_names) AS (
  SELECT CAST(1000 AS BIGINT), 0, [CAST(1000 AS BIGINT)], [min(name)] FROM categories WHERE node_id = 1000
  UNION ALL
  SELECT e.node_id, p.depth + 1, list_append(p.path_ids, e.node_id), list_append(p.path_names, e.name)
  FROM p JOIN e ON e.parent_id = p.node_id WHERE NOT list_contains(p.path_ids, e.node_id))
SELECT node_id, CAST(depth AS INTEGER) AS depth, path_ids, path_names FROM p"""

BOOKS_PER_AUTHOR_SQL = "WITH " + LATEST_BOOKS_SQL + """
SELECT trim(author) AS author, count(*) AS n_books, max(fetched_at) AS last_fetched_at
FROM latest WHERE author IS NOT NULL GROUP BY trim(author)"""

BOOKS_WITHOUT_OFFERS_SQL = "WITH " + LATEST_BOOKS_SQL + ", " + OK_OFFERS_SQL + """
SELECT asin, title, author FROM latest WHERE asin NOT IN (SELECT item_id FROM ok_offers)"""

CURRENT_BOOK_ATTRIBUTES_SQL = """SELECT asin, title, author, detail_url, fetched_at,
       min(fetched_at) OVER (PARTITION BY asin) AS first_fetched_at, count(*) OVER (PARTITION BY asin) AS n_lookups
FROM books QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched_at DESC) = 1"""

CATEGORY_BOOK_ROLLUP_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT parent_id AS a, node_id AS d FROM categories WHERE parent_id IS NOT NULL),
r(a, d, distance) AS (
  SELECT a, d, 1 FROM e
  UNION SELECT r.a, e.d, r.distance + 1 FROM r JOIN e ON r.d = e.a WHERE r.distance < 64),
nodes AS (SELECT DISTINCT node_id FROM categories),
scope AS (
  SELECT node_id AS anc, node_id FROM nodes
  UNION SELECT a, d FROM r WHERE a IN (SELECT node_id FROM nodes) AND d IN (SELECT node_id FROM nodes)),
l AS (SELECT DISTINCT node_id, asin FROM category_books)
SELECT n.node_id,
       (SELECT count(*) FROM l WHERE l.node_id = n.node_id) AS n_direct,
       (SELECT count(DISTINCT l.asin) FROM scope s JOIN l ON l.node_id = s.node_id WHERE s.anc = n.node_id) AS n_total
FROM nodes n"""

CATEGORY_STORE_COVERAGE_SQL = "WITH " + VISITS_SQL + ", " + OK_OFFERS_SQL + """,
l AS (SELECT DISTINCT node_id, asin FROM category_books WHERE node_id IN (SELECT node_id FROM visits)),
newest AS (SELECT DISTINCT store, item_id FROM ok_offers WHERE crawl_date = (SELECT max(crawl_date) FROM offer_lines)),
s AS (SELECT * FROM (VALUES ('amazon'), ('walmart'), ('ebay')) v(store))
SELECT l.node_id, s.store, count(*) AS n_listed, count(n.item_id) AS n_offered
FROM l CROSS JOIN s LEFT JOIN newest n ON n.store = s.store AND n.item_id = l.asin
GROUP BY l.node_id, s.store"""

DUPLICATE_TITLES_ACROSS_ASINS_SQL = "WITH " + LATEST_BOOKS_SQL + """,
k AS (SELECT asin, lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))) AS norm_title,
             lower(trim(regexp_replace(nfc_normalize(author), '\\s+', ' ', 'g'))) AS norm_author
      FROM latest WHERE title IS NOT NULL AND author IS NOT NULL)
SELECT norm_title, norm_author, CAST(count(DISTINCT asin) AS INTEGER) AS n_asins, list_sort(list(DISTINCT asin)) AS asins
FROM k GROUP BY norm_title, norm_author HAVING count(DISTINCT asin) >= 2"""

VALIDATE_BOOK_RECORDS_SQL = """WITH c AS (
  SELECT asin, fetched_at,
    NOT (
      (regexp_full_match(asin, '[0-9]{9}[0-9X]') AND
       (list_sum(list_transform(range(9), lambda i: TRY_CAST(substr(asin, CAST(i AS INTEGER) + 1, 1) AS INTEGER) * (10 - i)))
        + CASE WHEN substr(asin, 10, 1) = 'X' THEN 10 ELSE TRY_CAST(substr(asin, 10, 1) AS INTEGER) END) % 11 = 0)
      OR regexp_full_match(asin, 'B0[A-Z0-9]{8}')) AS bad_asin,
    title IS NULL OR trim(title) = '' AS no_title,
    author IS NULL OR trim(author) = '' AS no_author,
    detail_url IS NULL OR trim(detail_url) = '' AS no_url
  FROM books)
SELECT asin, fetched_at, NOT (bad_asin OR no_title OR no_author OR no_url) AS valid,
  list_filter([CASE WHEN bad_asin THEN 'bad_asin' END, CASE WHEN no_title THEN 'no_title' END,
               CASE WHEN no_author THEN 'no_author' END, CASE WHEN no_url THEN 'no_url' END],
              lambda x: x IS NOT NULL) AS reasons
FROM c"""

NORMALIZE_OFFER_SUMMARIES_SQL = """WITH d AS (SELECT DISTINCT * FROM offer_summaries),
c AS (SELECT *, CASE lower(trim(item_condition)) WHEN 'new' THEN 'New' WHEN 'used' THEN 'Used'
        WHEN 'collectible' THEN 'Collectible' WHEN 'refurbished' THEN 'Refurbished' END AS condition FROM d)
SELECT asin, condition, available, price_cents, fetched_at FROM c
WHERE condition IS NOT NULL AND price_cents IS NOT NULL"""

OFFER_CATALOG_RECONCILIATION_SQL = "WITH " + OK_OFFERS_SQL + ", " + LATEST_BOOKS_SQL + """,
g AS (
  SELECT o.store, o.item_id, count(*) AS n_lines, bool_or(l.asin IS NULL) AS missing,
         bool_or(NOT coalesce(trim(nfc_normalize(o.title)) = trim(nfc_normalize(l.title)), false)) AS t_bad,
         bool_or(NOT coalesce(trim(nfc_normalize(o.author)) = trim(nfc_normalize(l.author)), false)) AS a_bad
  FROM ok_offers o LEFT JOIN latest l ON l.asin = o.item_id GROUP BY o.store, o.item_id)
SELECT store, item_id, n_lines,
       CASE WHEN missing THEN 'not_in_catalog' WHEN t_bad THEN 'title_mismatch' WHEN a_bad THEN 'author_mismatch'
            ELSE 'match' END AS issue
FROM g"""
