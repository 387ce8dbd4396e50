"""Jobs over the offer feeds: search, deduplication, store comparison, history.

All read ``offer_lines`` (one row per feed line) and use only ok lines unless
they report on feed health.  "First" always means lowest ``(path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.lines import offer_text
from offerlens.functions.money import cents_to_dollars, dollar_text
from offerlens.functions.noise import row_hash, uniform_offset
from offerlens.operators.compare import line_up_stores
from offerlens.operators.feeds import BASE_STORE, STORES, ok_offers
from offerlens.operators.pick import first_per_key, newest_first_order
from offerlens.operators.search import prefilter_lines
from offerlens.operators.search import search_offers as filter_offers
from offerlens.session import materialize, run_folder
from offerlens.sources.stored import replace_table
from offerlens.sources.tables import read_table

DEFAULT_TERM = "Decorated"
DERIVED_STORES = ("walmart", "ebay")


def offer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed lines, one row per line of every feed file."""
    return read_table(spark, data_dir, "offer_lines")


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ok offers of every store."""
    return ok_offers(offer_lines(spark, data_dir))


# ---------------------------------------------------------------- search


def matching_offers(spark: SparkSession, data_dir: str, term: str) -> DataFrame:
    """Parsed offers whose rebuilt text contains ``term`` (raw lines are
    pre-filtered where that is exact, see ``prefilter_lines``)."""
    return filter_offers(ok_offers(prefilter_lines(offer_lines(spark, data_dir), term)), term)


def search_offers(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Every parsed offer whose rebuilt text contains ``term``, repeats kept."""
    return matching_offers(spark, data_dir, term).select(
        "store", "path", "line_no", "item_id", "title", "author", "url", "price_cents"
    )


def price_comparison(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Flagship search: offers matching ``term``, each store's first match per
    item, lined up per item the base store matched (other stores NULL)."""
    return line_up_stores(matching_offers(spark, data_dir, term))


def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's first offer per base-store item, over all offers."""
    return line_up_stores(offers(spark, data_dir))


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items all three stores offer, with each store's first offer."""
    return line_up_stores(offers(spark, data_dir), require=STORES)


def joined_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Join-first search: each store's first offer per item, items in all
    stores, kept when any store's surviving offer contains ``term``."""
    fields = ("price_cents", "url", "title", "author")
    wide = line_up_stores(offers(spark, data_dir), fields=fields, require=STORES)
    hit = None
    for s in STORES:
        m = offer_text(F.col("item_id"), f"{s}_title", f"{s}_author", f"{s}_url", f"{s}_price_cents").contains(F.lit(term))
        hit = m if hit is None else (hit | m)
    cols = ["item_id", "title", "author"] + [f"{s}_{f}" for s in STORES for f in ("price_cents", "url")]
    return wide.where(hit).select(*cols)


def require_anchor_store(spark: SparkSession, data_dir: str, anchor: str = BASE_STORE) -> DataFrame:
    """Offers of every store for items the anchor store also offers."""
    o = offers(spark, data_dir)
    anchor_items = o.where(F.col("store") == anchor).select("item_id").distinct()
    return o.join(anchor_items, "item_id", "left_semi").select("store", "path", "line_no", "item_id", "price_cents")


# ------------------------------------------------------- first offers


def first_offer_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One offer per store and item: the first in feed order, not the cheapest."""
    first = first_per_key(
        offers(spark, data_dir),
        ["store", "item_id"],
        ["title", "author", "url", "price_cents", "path", "line_no"],
        extra_aggs=[F.count(F.lit(1)).alias("n_offers"), F.min("price_cents").alias("_min_price")],
    )
    return first.select(
        "store", "item_id", "title", "author", "url", "price_cents", "path", "line_no", "n_offers",
        (F.col("price_cents") <= F.col("_min_price")).alias("first_is_cheapest"),
    )


def cheapest_store_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base-store item, the store whose first offer is cheapest (ties to
    amazon, then walmart, then ebay) and the saving against amazon."""
    wide = line_up_stores(offers(spark, data_dir), fields=("price_cents",))
    cands = F.array(*[
        F.when(F.col(f"{s}_price_cents").isNotNull(), F.struct(F.col(f"{s}_price_cents").alias("p"), F.lit(i).alias("r"), F.lit(s).alias("s")))
        for i, s in enumerate(STORES)
    ])
    best = F.array_min(F.filter(cands, lambda x: x.isNotNull()))
    return wide.select(
        "item_id",
        best["s"].alias("best_store"),
        best["p"].alias("best_price_cents"),
        F.col("amazon_price_cents"),
        F.try_subtract(F.col("amazon_price_cents"), best["p"]).alias("saving_cents"),
    )


def price_spread_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread between the highest and lowest first-offer price of each item."""
    wide = line_up_stores(offers(spark, data_dir), fields=("price_cents",), anchor=None)
    prices = [F.col(f"{s}_price_cents") for s in STORES]
    n = sum((p.isNotNull().cast("int") for p in prices), F.lit(0))
    lo, hi = F.least(*prices), F.greatest(*prices)
    return wide.select("item_id", n.cast("int").alias("n_stores"), lo.alias("min_price_cents"),
                       hi.alias("max_price_cents"), F.try_subtract(hi, lo).alias("spread_cents"))


def current_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's current offer (newest written) per base-store item."""
    return line_up_stores(
        offers(spark, data_dir), fields=("price_cents", "url", "crawl_date"), order=newest_first_order()
    )


# ------------------------------------------------------------- money


def price_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed offer with its dollar value and printed form."""
    return offers(spark, data_dir).select(
        "path", "line_no", "store", "item_id", "price_cents",
        cents_to_dollars(F.col("price_cents")).alias("price"),
        dollar_text(F.col("price_cents")).alias("price_text"),
    )


# Labels of the stores in the printed report, in print order.
REPORT_LABELS = (("amazon", "Amazon"), ("walmart", "Walmart"), ("ebay", "Ebay"))


def render_report(comparison: DataFrame) -> DataFrame:
    """The printed report of a comparison: per item, slot 0 '+++id', slot 1
    '***"title" by "author"', slots 2-4 a tab-separated store line each; a
    store without a price has no line."""
    lines = [
        F.struct(F.lit(0).alias("slot"), F.concat(F.lit("+++"), F.col("item_id")).alias("line")),
        F.struct(F.lit(1).alias("slot"), F.concat(F.lit('***"'), F.col("title"), F.lit('" by "'), F.col("author"), F.lit('"')).alias("line")),
    ]
    for i, (s, label) in enumerate(REPORT_LABELS):
        lines.append(F.struct(
            F.lit(2 + i).alias("slot"),
            F.when(F.col(f"{s}_price_cents").isNotNull(), F.concat(
                F.lit(f"\t{label}\t"), dollar_text(F.col(f"{s}_price_cents")), F.lit("\t"), F.coalesce(F.col(f"{s}_url"), F.lit("")),
            )).alias("line"),
        ))
    return (
        comparison.select("item_id", F.inline(F.array(*lines)))
        .where(F.col("line").isNotNull())
        .select("item_id", F.col("slot").cast("int").alias("slot"), "line")
    )


def price_comparison_report(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM, out_dir: str | None = None
) -> DataFrame:
    """The flagship comparison as its printed report, also written as a text
    table (one line per row, in item then slot order) to ``out_dir`` or a
    fresh folder under the shared folder."""
    report = render_report(price_comparison(spark, data_dir, term))
    target = out_dir or run_folder(spark, "report")
    report = materialize(report, "report_lines")
    report.orderBy("item_id", "slot").select("line").write.mode("overwrite").text(target)
    return report


# ----------------------------------------------------------- batches


def union_offer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ok offers with the 0-based index of their crawl among all crawls.

    Crawl dates are few (one per crawl), so they are ranked on their own and
    joined back; the offers are never sorted globally.
    """
    o = offers(spark, data_dir)
    crawls = o.select("crawl_date").distinct()
    ranked = crawls.select("crawl_date", (F.row_number().over(Window.orderBy("crawl_date")) - 1).cast("int").alias("batch_index"))
    return o.join(ranked, "crawl_date").select(
        "batch_index", "store", "path", "line_no", "item_id", "title", "author", "url", "price_cents"
    )


# ------------------------------------------------------------ derive


def derive_rows(base: DataFrame) -> DataFrame:
    """Three rows per base offer: amazon unchanged, walmart with every
    'amazon' in the url replaced, ebay with every 'walmart' of that replaced."""
    walmart_url = F.replace(F.col("url"), F.lit("amazon"), F.lit("walmart"))
    ebay_url = F.replace(walmart_url, F.lit("walmart"), F.lit("ebay"))
    rows = F.array(
        F.struct(F.lit("amazon").alias("store"), F.col("url").alias("url")),
        F.struct(F.lit("walmart").alias("store"), walmart_url.alias("url")),
        F.struct(F.lit("ebay").alias("store"), ebay_url.alias("url")),
    )
    return base.select("*", F.inline(rows).alias("_store", "_url")).drop("store", "url") \
        .withColumnRenamed("_store", "store").withColumnRenamed("_url", "url")


def derive_store_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base-store offer copied to the other stores, url rewritten."""
    base = offers(spark, data_dir).where(F.col("store") == BASE_STORE).select(
        "store", F.col("path").alias("source_path"), F.col("line_no").alias("source_line_no"),
        "item_id", "title", "author", "url", "price_cents",
    )
    return derive_rows(base).select(
        "store", "source_path", "source_line_no", "item_id", "title", "author", "url", "price_cents"
    )


def perturb(df: DataFrame, seed: int, spread: int, key_cols: list[str], base_store: str = BASE_STORE) -> DataFrame:
    """Derived stores get base price + a repeatable offset in [-spread, spread];
    NULL where that is no BIGINT."""
    offset = uniform_offset(seed, spread, F.col("store"), *[F.col(c) for c in key_cols])
    return df.withColumn(
        "price_cents",
        F.when(F.col("store") == base_store, F.col("price_cents")).otherwise(F.try_add(F.col("price_cents"), offset)),
    )


def perturb_prices(spark: SparkSession, data_dir: str, seed: int = 42, spread: int = 100) -> DataFrame:
    """Derived offers with repeatable random prices within ``spread`` cents."""
    d = derive_store_offers(spark, data_dir).withColumn("base_price_cents", F.col("price_cents"))
    return perturb(d, seed, spread, ["source_path", "source_line_no"]).select(
        "store", "source_path", "source_line_no", "item_id", "base_price_cents", "price_cents"
    )


# ----------------------------------------------------------- history


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, item and crawl: first offer's price, min, max and count."""
    return first_per_key(
        offers(spark, data_dir), ["store", "item_id", "crawl_date"], ["price_cents"],
        extra_aggs=[F.min("price_cents").alias("min_price_cents"), F.max("price_cents").alias("max_price_cents"),
                    F.count(F.lit(1)).alias("n_lines")],
    ).select("store", "item_id", "crawl_date", F.col("price_cents").alias("first_price_cents"),
             "min_price_cents", "max_price_cents", "n_lines")


def price_changes(history: DataFrame) -> DataFrame:
    """Consecutive crawls of a store's item whose first prices differ.

    The window holds one row per crawl of one item, bounded by the number of
    crawls, however many lines the item has.
    """
    w = Window.partitionBy("store", "item_id").orderBy("crawl_date")
    return (
        history.select(
            "store", "item_id", "crawl_date", "first_price_cents",
            F.lag("crawl_date").over(w).alias("prev_crawl_date"),
            F.lag("first_price_cents").over(w).alias("old_price_cents"),
        )
        .where(F.col("prev_crawl_date").isNotNull() & (F.col("old_price_cents") != F.col("first_price_cents")))
        .select("store", "item_id", "prev_crawl_date", "crawl_date", "old_price_cents",
                F.col("first_price_cents").alias("new_price_cents"),
                F.try_subtract("first_price_cents", "old_price_cents").alias("change_cents"))
    )


def price_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of each store's item from one crawl it appears in to the next."""
    return price_changes(price_history(spark, data_dir))


def price_alert_digest(
    spark: SparkSession, data_dir: str, share: str = "0.10", out_dir: str | None = None
) -> DataFrame:
    """For a daily review mail: items whose first price in a store moved by
    more than ``share`` since the crawl that last had them.

    Compared exactly, in decimals; from 0, any change counts.  Each crawl day's
    digest is a partition of its own in the stored table ``out_dir``, which a
    later run replaces, days that have no alerts any more included."""
    firsts = first_per_key(offers(spark, data_dir), ["store", "item_id", "crawl_date"], ["price_cents", "title", "author"])
    w = Window.partitionBy("store", "item_id").orderBy("crawl_date")
    old, new = (F.col(c).cast("decimal(20,0)") for c in ("old_price_cents", "price_cents"))
    moved = firsts.select(
        "*", F.lag("crawl_date").over(w).alias("prev_crawl_date"), F.lag("price_cents").over(w).alias("old_price_cents"),
    ).where(F.col("prev_crawl_date").isNotNull() & (F.abs(new - old) > F.abs(old) * F.lit(share).cast("decimal(9,6)")))
    digest = moved.select(
        "crawl_date", "store", "item_id", "title", "author", "prev_crawl_date", "old_price_cents",
        F.col("price_cents").alias("new_price_cents"),
        F.when(old != 0, (new - old).cast("double") / F.abs(old).cast("double")).alias("change_share"))
    return replace_table(out_dir or run_folder(spark, "price_alerts"), digest, ["crawl_date"])


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's first price of an item in the newest crawl from
    earlier crawls, beside the actual one.

    A forecast lies between the item's last price and the mean of its earlier
    ones.  How far, is learned per store: of eleven weights, the one with the
    least total error over all earlier crawls is taken, 0 (the last price) being
    one of them.  The errors are plain sums, so one row per store is all that
    leaves the aggregation.  Prices of the newest crawl play no part."""
    firsts = first_per_key(offers(spark, data_dir), ["store", "item_id", "crawl_date"], ["price_cents"])
    newest = offer_lines(spark, data_dir).agg(F.max("crawl_date")).first()[0]
    crawls = Window.partitionBy("store", "item_id").orderBy("crawl_date")
    known = materialize(firsts.select(
        "store", "item_id", "crawl_date", "price_cents", F.lag("price_cents").over(crawls).alias("previous_cents"),
        F.avg(F.col("price_cents").cast("double")).over(crawls.rowsBetween(Window.unboundedPreceding, -1)).alias("mean"),
    ).where(F.col("previous_cents").isNotNull()), "price_forecasts")
    previous = F.col("previous_cents").cast("double")
    forecast = lambda weight: previous + (F.col("mean") - previous) * weight
    error = lambda weight: F.sum(F.abs(F.col("price_cents").cast("double") - forecast(weight)))
    weights = known.where(F.col("crawl_date") < F.lit(newest)).groupBy("store").agg(
        F.array_min(F.array(*[F.struct(error(F.lit(i / 10)).alias("error"), F.lit(i / 10).alias("weight")) for i in range(11)])).alias("best"))
    return known.where(F.col("crawl_date") == F.lit(newest)).join(
        weights.select("store", "best.weight"), "store", "left"
    ).select("store", "item_id", "previous_cents", forecast(F.coalesce("weight", F.lit(0.0))).alias("forecast_cents"),
             F.col("price_cents").alias("actual_cents"))


def items_added_and_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and crawl: item count, items new since and gone since the
    store's previous crawl.

    One window per (store, item) over the crawls the item appears in (a
    handful of rows per key) gives its previous and next appearance; an item
    is added in a crawl when its previous appearance is not the store's
    previous crawl, and dropped after a crawl when its next appearance is
    not the store's next crawl.  The store's crawl sequence is one small
    table, broadcast by Spark's size check.
    """
    sets = offers(spark, data_dir).select("store", "crawl_date", "item_id").distinct()
    w_item = Window.partitionBy("store", "item_id").orderBy("crawl_date")
    seen = sets.select(
        "store", "crawl_date", "item_id",
        F.lag("crawl_date").over(w_item).alias("prev_seen"), F.lead("crawl_date").over(w_item).alias("next_seen"),
    )
    w_store = Window.partitionBy("store").orderBy("crawl_date")
    steps = sets.select("store", "crawl_date").distinct().select(
        "store", "crawl_date", F.lag("crawl_date").over(w_store).alias("prev_date"),
        F.lead("crawl_date").over(w_store).alias("next_date"),
    )
    j = seen.join(steps, ["store", "crawl_date"])
    added = j.groupBy("store", "crawl_date").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("prev_date").isNull() | ~F.coalesce(F.col("prev_seen") == F.col("prev_date"), F.lit(False))).alias("n_added"),
    )
    dropped = (
        j.where(F.col("next_date").isNotNull() & ~F.coalesce(F.col("next_seen") == F.col("next_date"), F.lit(False)))
        .groupBy("store", F.col("next_date").alias("crawl_date"))
        .agg(F.count(F.lit(1)).alias("n_dropped"))
    )
    return added.join(dropped, ["store", "crawl_date"], "left").select(
        "store", "crawl_date", "n_items", "n_added", F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")
    )


def _per_crawl_item(o: DataFrame, aggs: list) -> DataFrame:
    return o.groupBy("crawl_date", "item_id").agg(*aggs)


def store_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and derived store: base-store items and how many it lacks."""
    flags = _per_crawl_item(offers(spark, data_dir), [
        F.max((F.col("store") == s).cast("int")).alias(s) for s in STORES
    ]).where(F.col(BASE_STORE) == 1)
    per_crawl = flags.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_base"), *[F.count_if(F.col(s) == 0).alias(f"miss_{s}") for s in DERIVED_STORES]
    )
    rows = F.array(*[F.struct(F.lit(s).alias("store"), F.col(f"miss_{s}").alias("n_missing")) for s in DERIVED_STORES])
    return per_crawl.select("crawl_date", "n_base", F.inline(rows)).select("crawl_date", "store", "n_base", "n_missing")


def store_price_difference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and derived store, first-price differences against amazon
    on items both offer: count, mean difference, items cheaper."""
    firsts = _per_crawl_item(offers(spark, data_dir), [
        F.min(F.when(F.col("store") == s, F.struct("path", "line_no", "price_cents")))["price_cents"].alias(s)
        for s in STORES
    ])
    rows = F.array(*[F.struct(F.lit(s).alias("store"), (F.col(s).cast("decimal(20,0)") - F.col(BASE_STORE)).alias("diff")) for s in DERIVED_STORES])
    return (
        firsts.select("crawl_date", F.inline(rows))
        .where(F.col("diff").isNotNull())
        .groupBy("crawl_date", "store")
        .agg(F.count(F.lit(1)).alias("n_items"), F.avg(F.col("diff").cast("double")).alias("mean_diff_cents"),
             F.count_if(F.col("diff") < 0).alias("n_cheaper"))
    )


def cheapest_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, how often each store is the cheapest on items at least two
    stores offer in that crawl, comparing each store's first offer of the
    crawl; ties go to amazon, then walmart, then ebay."""
    firsts = _per_crawl_item(offers(spark, data_dir), [
        F.min(F.when(F.col("store") == s, F.struct("path", "line_no", "price_cents")))["price_cents"].alias(s)
        for s in STORES
    ])
    cands = F.filter(F.array(*[
        F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("p"), F.lit(i).alias("r"), F.lit(s).alias("s")))
        for i, s in enumerate(STORES)
    ]), lambda x: x.isNotNull())
    compared = firsts.select("crawl_date", cands.alias("c")).where(F.size("c") >= 2)
    best = compared.select("crawl_date", F.array_min("c")["s"].alias("store"))
    per_crawl = best.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("n_items"))
    wins = best.groupBy("crawl_date", "store").agg(F.count(F.lit(1)).alias("n_cheapest"))
    stores = per_crawl.select("crawl_date", "n_items", F.explode(F.array(*[F.lit(s) for s in STORES])).alias("store"))
    return stores.join(wins, ["crawl_date", "store"], "left").select(
        "crawl_date", "store", "n_items", F.coalesce("n_cheapest", F.lit(0)).cast("bigint").alias("n_cheapest"),
        (F.coalesce("n_cheapest", F.lit(0)) / F.col("n_items")).alias("share"),
    )


def derived_price_audit(spark: SparkSession, data_dir: str, spread: int = 100) -> DataFrame:
    """Derived-store price ranges per crawl and item against the base range;
    ``within`` is false when a derived price is over ``spread`` cents out."""
    r = _per_crawl_item(offers(spark, data_dir), [
        agg(F.when(F.col("store") == s, F.col("price_cents"))).alias(f"{name}_{s}")
        for s in STORES for name, agg in (("lo", F.min), ("hi", F.max))
    ]).where(F.col(f"lo_{BASE_STORE}").isNotNull())
    rows = F.array(*[F.struct(F.lit(s).alias("store"), F.col(f"lo_{s}").alias("min_price_cents"),
                              F.col(f"hi_{s}").alias("max_price_cents")) for s in DERIVED_STORES])
    return (
        r.select("crawl_date", "item_id", F.col(f"lo_{BASE_STORE}").alias("base_min_cents"),
                 F.col(f"hi_{BASE_STORE}").alias("base_max_cents"), F.inline(rows))
        .where(F.col("min_price_cents").isNotNull())
        .select("crawl_date", "item_id", "store", "base_min_cents", "base_max_cents", "min_price_cents", "max_price_cents",
                ((F.col("base_min_cents").cast("decimal(20,0)") - spread <= F.col("min_price_cents"))
                 & (F.col("max_price_cents") <= F.col("base_max_cents").cast("decimal(20,0)") + spread)).alias("within"))
    )


# ----------------------------------------------------------- samples and sketches


def sample_offers_per_store(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of ok offers: each line is kept when a
    hash of (seed, path, line_no) falls in the lowest ``fraction`` of the
    hash range, so the sample is the same at any partitioning."""
    threshold = int(fraction * (1 << 62))
    return (
        offers(spark, data_dir)
        .where(row_hash(seed, F.col("path"), F.col("line_no")) < F.lit(threshold))
        .select("store", "path", "line_no", "item_id", "price_cents")
    )


def approx_distinct_items_per_store(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct items per store and crawl from mergeable HLL
    sketches (exact for small groups, about 1 % error at lg_k 14)."""
    return offers(spark, data_dir).groupBy("store", "crawl_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_k)).alias("n_items_est")
    )


def approx_price_quantiles_per_store(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile offer price per store (rank error
    about 1/accuracy of the count), with the exact line count."""
    q = F.percentile_approx("price_cents", [0.5, 0.9, 0.99], accuracy)
    return offers(spark, data_dir).groupBy("store").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "store", "n_lines", F.col("_q")[0].alias("p50_cents"), F.col("_q")[1].alias("p90_cents"), F.col("_q")[2].alias("p99_cents")
    )


# ------------------------------------------------------------ DuckDB statements
# DuckDB SQL over the tables (as views named after them) that states what
# some jobs above return; the tests compare each job with its statement.

# Parsed ok offers: not the header, five '+' fields, an integer price.
OK_OFFERS_SQL = r"""ok_offers AS (
  SELECT store, path, line_no, crawl_date, written_at,
         p[1] AS item_id, p[2] AS title, p[3] AS author, p[4] AS url,
         TRY_CAST(regexp_replace(p[5], '^[ \r]+|[ \r]+$', '', 'g') AS BIGINT) AS price_cents
  FROM (SELECT *, string_split(line, '+') AS p FROM offer_lines)
  WHERE regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '[ \r]+$', '') <> 'ID+TITLE+AUTHOR+URL+PRICE'
    AND len(p) = 5
    AND regexp_full_match(regexp_replace(p[5], '^[ \r]+|[ \r]+$', '', 'g'), '-?[0-9]+')
    AND TRY_CAST(regexp_replace(p[5], '^[ \r]+|[ \r]+$', '', 'g') AS BIGINT) IS NOT NULL)"""

# Each store's first offer per item, lined up per amazon item.
_LINE_UP_SQL = """,
firsts AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY path, line_no) = 1)
SELECT a.item_id, a.title, a.author,
       a.price_cents AS amazon_price_cents, a.url AS amazon_url,
       w.price_cents AS walmart_price_cents, w.url AS walmart_url,
       e.price_cents AS ebay_price_cents, e.url AS ebay_url
FROM firsts a
LEFT JOIN firsts w ON w.item_id = a.item_id AND w.store = 'walmart'
LEFT JOIN firsts e ON e.item_id = a.item_id AND e.store = 'ebay'
WHERE a.store = 'amazon'"""

PRICE_COMPARISON_SQL = "WITH " + OK_OFFERS_SQL + """,
matching AS (
  SELECT * FROM ok_offers
  WHERE contains(concat_ws('+', item_id, title, author, url, CAST(price_cents AS VARCHAR)), 'Decorated'))""" \
    + _LINE_UP_SQL.format(source="matching")

SEARCH_OFFERS_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, path, line_no, item_id, title, author, url, price_cents FROM ok_offers
WHERE contains(concat_ws('+', item_id, title, author, url, CAST(price_cents AS VARCHAR)), 'Decorated')"""

COMPARE_STORES_SQL = "WITH " + OK_OFFERS_SQL + _LINE_UP_SQL.format(source="ok_offers")

JOIN_STORES_SQL = "SELECT * FROM (" + COMPARE_STORES_SQL + ") WHERE walmart_url IS NOT NULL AND ebay_url IS NOT NULL"

FIRST_OFFER_PER_ITEM_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, item_id, title, author, url, price_cents, path, line_no,
       count(*) OVER (PARTITION BY store, item_id) AS n_offers,
       price_cents <= min(price_cents) OVER (PARTITION BY store, item_id) AS first_is_cheapest
FROM ok_offers
QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY path, line_no) = 1"""

REQUIRE_ANCHOR_STORE_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, path, line_no, item_id, price_cents FROM ok_offers
WHERE item_id IN (SELECT item_id FROM ok_offers WHERE store = 'amazon')"""

PRICE_IN_DOLLARS_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT path, line_no, store, item_id, price_cents, price_cents / 100.0 AS price,
       '$' || CASE WHEN price_cents < 0 THEN '-' ELSE '' END || CAST(abs(price_cents) // 100 AS VARCHAR) || '.'
           || lpad(CAST(abs(price_cents) % 100 AS VARCHAR), 2, '0') AS price_text
FROM ok_offers"""

PRICE_HISTORY_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, item_id, crawl_date,
       arg_min(price_cents, path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_price_cents,
       min(price_cents) AS min_price_cents, max(price_cents) AS max_price_cents, count(*) AS n_lines
FROM ok_offers GROUP BY store, item_id, crawl_date"""

PRICE_CHANGES_BETWEEN_CRAWLS_SQL = "WITH h AS (" + PRICE_HISTORY_SQL + """),
l AS (SELECT *, lag(crawl_date) OVER (PARTITION BY store, item_id ORDER BY crawl_date) AS prev_crawl_date,
             lag(first_price_cents) OVER (PARTITION BY store, item_id ORDER BY crawl_date) AS old_price_cents
      FROM h)
SELECT store, item_id, prev_crawl_date, crawl_date, old_price_cents, first_price_cents AS new_price_cents,
       first_price_cents - old_price_cents AS change_cents
FROM l WHERE prev_crawl_date IS NOT NULL AND old_price_cents <> first_price_cents"""

CHEAPEST_STORE_PER_ITEM_SQL = "WITH c AS (" + COMPARE_STORES_SQL + """),
best AS (
  SELECT item_id, amazon_price_cents,
         CASE WHEN (walmart_price_cents IS NULL OR amazon_price_cents <= walmart_price_cents)
                   AND (ebay_price_cents IS NULL OR amazon_price_cents <= ebay_price_cents) THEN 'amazon'
              WHEN walmart_price_cents IS NOT NULL
                   AND (ebay_price_cents IS NULL OR walmart_price_cents <= ebay_price_cents) THEN 'walmart'
              ELSE 'ebay' END AS best_store,
         walmart_price_cents, ebay_price_cents
  FROM c)
SELECT item_id, best_store,
       CASE best_store WHEN 'amazon' THEN amazon_price_cents WHEN 'walmart' THEN walmart_price_cents
                       ELSE ebay_price_cents END AS best_price_cents,
       amazon_price_cents,
       amazon_price_cents - CASE best_store WHEN 'amazon' THEN amazon_price_cents
                                            WHEN 'walmart' THEN walmart_price_cents
                                            ELSE ebay_price_cents END AS saving_cents
FROM best"""

PRICE_SPREAD_PER_ITEM_SQL = "WITH " + OK_OFFERS_SQL + """,
f AS (SELECT * FROM ok_offers QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY path, line_no) = 1)
SELECT item_id, CAST(count(*) AS INTEGER) AS n_stores, min(price_cents) AS min_price_cents,
       max(price_cents) AS max_price_cents, max(price_cents) - min(price_cents) AS spread_cents
FROM f GROUP BY item_id"""

STORE_COVERAGE_GAPS_SQL = "WITH " + OK_OFFERS_SQL + """,
items AS (SELECT DISTINCT crawl_date, store, item_id FROM ok_offers),
base AS (SELECT crawl_date, item_id FROM items WHERE store = 'amazon'),
s AS (SELECT * FROM (VALUES ('walmart'), ('ebay')) v(store))
SELECT b.crawl_date, s.store, count(*) AS n_base,
       count(*) FILTER (WHERE i.item_id IS NULL) AS n_missing
FROM base b CROSS JOIN s
LEFT JOIN items i ON i.crawl_date = b.crawl_date AND i.item_id = b.item_id AND i.store = s.store
GROUP BY b.crawl_date, s.store"""

JOINED_SEARCH_SQL = "WITH " + OK_OFFERS_SQL + """,
f AS (SELECT *, concat_ws('+', item_id, title, author, url, CAST(price_cents AS VARCHAR)) AS text FROM ok_offers
      QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY path, line_no) = 1)
SELECT a.item_id, a.title, a.author, a.price_cents AS amazon_price_cents, a.url AS amazon_url,
       w.price_cents AS walmart_price_cents, w.url AS walmart_url, e.price_cents AS ebay_price_cents, e.url AS ebay_url
FROM f a JOIN f w ON w.item_id = a.item_id AND w.store = 'walmart'
         JOIN f e ON e.item_id = a.item_id AND e.store = 'ebay'
WHERE a.store = 'amazon'
  AND (contains(a.text, 'Decorated') OR contains(w.text, 'Decorated') OR contains(e.text, 'Decorated'))"""

CURRENT_PRICE_COMPARISON_SQL = "WITH " + OK_OFFERS_SQL + """,
f AS (SELECT * FROM ok_offers QUALIFY row_number() OVER (
        PARTITION BY store, item_id ORDER BY written_at DESC, crawl_date DESC, path, line_no) = 1)
SELECT a.item_id, a.title, a.author, a.price_cents AS amazon_price_cents, a.url AS amazon_url,
       a.crawl_date AS amazon_crawl_date, w.price_cents AS walmart_price_cents, w.url AS walmart_url,
       w.crawl_date AS walmart_crawl_date, e.price_cents AS ebay_price_cents, e.url AS ebay_url,
       e.crawl_date AS ebay_crawl_date
FROM f a LEFT JOIN f w ON w.item_id = a.item_id AND w.store = 'walmart'
         LEFT JOIN f e ON e.item_id = a.item_id AND e.store = 'ebay'
WHERE a.store = 'amazon'"""

DERIVE_STORE_OFFERS_SQL = "WITH " + OK_OFFERS_SQL + """,
base AS (SELECT * FROM ok_offers WHERE store = 'amazon')
SELECT 'amazon' AS store, path AS source_path, line_no AS source_line_no, item_id, title, author, url, price_cents FROM base
UNION ALL
SELECT 'walmart', path, line_no, item_id, title, author, replace(url, 'amazon', 'walmart'), price_cents FROM base
UNION ALL
SELECT 'ebay', path, line_no, item_id, title, author, replace(replace(url, 'amazon', 'walmart'), 'walmart', 'ebay'),
       price_cents FROM base"""

UNION_OFFER_BATCHES_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT CAST(dense_rank() OVER (ORDER BY crawl_date) - 1 AS INTEGER) AS batch_index, store, path, line_no,
       item_id, title, author, url, price_cents
FROM ok_offers"""

ITEMS_ADDED_AND_DROPPED_SQL = "WITH " + OK_OFFERS_SQL + """,
s AS (SELECT DISTINCT store, crawl_date, item_id FROM ok_offers),
c AS (SELECT store, crawl_date, lag(crawl_date) OVER (PARTITION BY store ORDER BY crawl_date) AS prev_date
      FROM (SELECT DISTINCT store, crawl_date FROM s))
SELECT c.store, c.crawl_date,
       (SELECT count(*) FROM s x WHERE x.store = c.store AND x.crawl_date = c.crawl_date) AS n_items,
       (SELECT count(*) FROM s x WHERE x.store = c.store AND x.crawl_date = c.crawl_date
          AND NOT EXISTS (SELECT 1 FROM s y WHERE y.store = c.store AND y.crawl_date = c.prev_date
                          AND y.item_id = x.item_id)) AS n_added,
       (SELECT count(*) FROM s y WHERE y.store = c.store AND y.crawl_date = c.prev_date
          AND NOT EXISTS (SELECT 1 FROM s x WHERE x.store = c.store AND x.crawl_date = c.crawl_date
                          AND x.item_id = y.item_id)) AS n_dropped
FROM c"""

STORE_PRICE_DIFFERENCE_SUMMARY_SQL = "WITH h AS (" + PRICE_HISTORY_SQL + """),
a AS (SELECT * FROM h WHERE store = 'amazon')
SELECT d.crawl_date, d.store, count(*) AS n_items,
       avg(CAST(d.first_price_cents - a.first_price_cents AS DOUBLE)) AS mean_diff_cents,
       count(*) FILTER (WHERE d.first_price_cents < a.first_price_cents) AS n_cheaper
FROM h d JOIN a ON a.crawl_date = d.crawl_date AND a.item_id = d.item_id
WHERE d.store IN ('walmart', 'ebay')
GROUP BY d.crawl_date, d.store"""

DERIVED_PRICE_AUDIT_SQL = "WITH " + OK_OFFERS_SQL + """,
r AS (SELECT crawl_date, item_id, store, min(price_cents) AS lo, max(price_cents) AS hi FROM ok_offers
      GROUP BY ALL)
SELECT d.crawl_date, d.item_id, d.store, a.lo AS base_min_cents, a.hi AS base_max_cents,
       d.lo AS min_price_cents, d.hi AS max_price_cents,
       a.lo - 100 <= d.lo AND d.hi <= a.hi + 100 AS within
FROM r d JOIN r a ON a.crawl_date = d.crawl_date AND a.item_id = d.item_id AND a.store = 'amazon'
WHERE d.store IN ('walmart', 'ebay')"""

PRICE_COMPARISON_REPORT_SQL = "WITH c AS (" + PRICE_COMPARISON_SQL + """),
dollars AS (SELECT *,
  '$' || CASE WHEN amazon_price_cents < 0 THEN '-' ELSE '' END || CAST(abs(amazon_price_cents) // 100 AS VARCHAR) || '.'
      || lpad(CAST(abs(amazon_price_cents) % 100 AS VARCHAR), 2, '0') AS a_txt,
  '$' || CASE WHEN walmart_price_cents < 0 THEN '-' ELSE '' END || CAST(abs(walmart_price_cents) // 100 AS VARCHAR) || '.'
      || lpad(CAST(abs(walmart_price_cents) % 100 AS VARCHAR), 2, '0') AS w_txt,
  '$' || CASE WHEN ebay_price_cents < 0 THEN '-' ELSE '' END || CAST(abs(ebay_price_cents) // 100 AS VARCHAR) || '.'
      || lpad(CAST(abs(ebay_price_cents) % 100 AS VARCHAR), 2, '0') AS e_txt
  FROM c)
SELECT item_id, 0 AS slot, '+++' || item_id AS line FROM dollars
UNION ALL SELECT item_id, 1, '***"' || title || '" by "' || author || '"' FROM dollars
UNION ALL SELECT item_id, 2, chr(9) || 'Amazon' || chr(9) || a_txt || chr(9) || amazon_url FROM dollars
  WHERE amazon_price_cents IS NOT NULL
UNION ALL SELECT item_id, 3, chr(9) || 'Walmart' || chr(9) || w_txt || chr(9) || walmart_url FROM dollars
  WHERE walmart_price_cents IS NOT NULL
UNION ALL SELECT item_id, 4, chr(9) || 'Ebay' || chr(9) || e_txt || chr(9) || ebay_url FROM dollars
  WHERE ebay_price_cents IS NOT NULL"""

CHEAPEST_STORE_SHARE_SQL = "WITH h AS (" + PRICE_HISTORY_SQL + """),
w AS (SELECT crawl_date, item_id,
        max(first_price_cents) FILTER (WHERE store = 'amazon') AS a,
        max(first_price_cents) FILTER (WHERE store = 'walmart') AS m,
        max(first_price_cents) FILTER (WHERE store = 'ebay') AS e
      FROM h GROUP BY crawl_date, item_id),
c AS (SELECT crawl_date,
        CASE WHEN a IS NOT NULL AND (m IS NULL OR a <= m) AND (e IS NULL OR a <= e) THEN 'amazon'
             WHEN m IS NOT NULL AND (e IS NULL OR m <= e) THEN 'walmart' ELSE 'ebay' END AS store
      FROM w WHERE (a IS NOT NULL)::INT + (m IS NOT NULL)::INT + (e IS NOT NULL)::INT >= 2),
n AS (SELECT crawl_date, count(*) AS n_items FROM c GROUP BY crawl_date),
s AS (SELECT * FROM (VALUES ('amazon'), ('walmart'), ('ebay')) v(store))
SELECT n.crawl_date, s.store, n.n_items, count(c.store) AS n_cheapest, count(c.store) / n.n_items AS share
FROM n CROSS JOIN s LEFT JOIN c ON c.crawl_date = n.crawl_date AND c.store = s.store
GROUP BY n.crawl_date, s.store, n.n_items"""
