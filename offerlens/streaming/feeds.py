"""Streaming jobs over landing feed-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.timeparts import MICROS_PER_DAY, utc_midnight
from offerlens.operators.feeds import label_lines, ok_offers
from offerlens.operators.pick import FEED_ORDER, first_per_key, newest_first_order
from offerlens.plans.feeds import CURRENT_OFFER_COLUMNS, LABELLED_COLUMNS, QUARANTINED, labelled_lines, merge_current_offers
from offerlens.plans.offers import price_changes
from offerlens.sources.stored import read_stored, replace_rows, upsert
from offerlens.streaming.common import OFFER_LINES_SCHEMA, batch_folder, file_stream, run_merging, run_until_idle


def ingest_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 0) -> DataFrame:
    """Label every landed line; ok rows go to ``offers``, malformed rows to
    ``quarantine``, every labelled row to ``labelled``.  Each micro-batch
    writes its own folder, so a replay after a restart overwrites instead of
    appending twice.  Returns the labelled table after the run."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read back from the written rows, which Spark splits over tasks however large a landed file is.
        folder = batch_folder(f"{out_dir}/labelled", batch_id)
        labelled_lines(batch).select(*LABELLED_COLUMNS, "line", "written_at").write.mode("overwrite").parquet(folder)
        labelled = spark.read.parquet(folder)
        labelled.where(F.col("status") == "ok").select(
            "store", "crawl_date", "path", "line_no", "item_id", "title", "author", "url", "price_cents", "written_at"
        ).write.mode("overwrite").partitionBy("store", "crawl_date").parquet(batch_folder(f"{out_dir}/offers", batch_id))
        labelled.where(F.col("status").isin(*QUARANTINED)).select(
            "store", "crawl_date", "path", "line_no", "line", "status"
        ).write.mode("overwrite").parquet(batch_folder(f"{out_dir}/quarantine", batch_id))

    run_until_idle(file_stream(spark, landing, OFFER_LINES_SCHEMA, files_per_batch), handle, checkpoint, "ingest_feeds")
    return spark.read.parquet(f"{out_dir}/labelled").select(*LABELLED_COLUMNS)


def current_offers_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 0) -> DataFrame:
    """Upsert the micro-batches' ok offers into the current-offer table (the
    newest written line per store and item wins), several small ones at a time;
    returns the table."""
    def newest(batch: DataFrame) -> DataFrame:
        values = [c for c in CURRENT_OFFER_COLUMNS if c not in ("store", "item_id")]
        return first_per_key(ok_offers(batch), ["store", "item_id"], values, newest_first_order())

    run_merging(file_stream(spark, landing, OFFER_LINES_SCHEMA, files_per_batch), newest,
                lambda rows, batch_id: merge_current_offers(spark, table, rows, batch_id=batch_id),
                table, f"{table}/waiting", checkpoint, "current_offers")
    return read_stored(spark, table).select(*CURRENT_OFFER_COLUMNS)


def offer_counts_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, allowed_lag_days: int = 7, files_per_batch: int = 0
) -> DataFrame:
    """Running ok-line counts per store and crawl, leaving out lines of files
    written more than ``allowed_lag_days`` after the crawl date; late lines
    are counted apart and written to a side table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros("written_at") - F.unix_micros(utc_midnight(F.col("crawl_date")))
        labelled = label_lines(batch).withColumn("late", lag > F.lit(allowed_lag_days * MICROS_PER_DAY))
        labelled.where("late").select("store", "crawl_date", "path", "line_no", "line", "written_at") \
            .write.mode("overwrite").parquet(batch_folder(f"{out_dir}/late_lines", batch_id))
        counts = labelled.groupBy("store", "crawl_date").agg(
            F.count_if(~F.col("late") & (F.col("status") == "ok")).alias("n_ok"), F.count_if("late").alias("n_late")
        )
        upsert(spark, f"{out_dir}/counts", counts, ["store", "crawl_date"], lambda: [F.lit(0)],
               combine={"n_ok": lambda c: F.sum(c).cast("bigint"), "n_late": lambda c: F.sum(c).cast("bigint")},
               batch_id=batch_id)

    run_until_idle(file_stream(spark, landing, OFFER_LINES_SCHEMA, files_per_batch), handle, checkpoint, "offer_counts")
    return read_stored(spark, f"{out_dir}/counts").select("store", "crawl_date", "n_ok", "n_late")


ALERT_COLUMNS = ["store", "item_id", "prev_crawl_date", "crawl_date", "old_price_cents", "new_price_cents", "change_cents"]


def price_alerts_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 0) -> DataFrame:
    """Keep the alerts table equal to the price changes between consecutive
    crawls of every store's item, as files arrive.

    The first prices per (store, item, crawl) of each micro-batch (lowest path
    and line number wins, so a late file can change an earlier crawl's first
    price) are merged into a table, several small batches at a time.  Each merge
    recomputes the alerts of just the items it touched and replaces theirs in the
    alerts table.
    """
    firsts_path, alerts_path = f"{out_dir}/first_prices", f"{out_dir}/alerts"
    crawl = ["store", "item_id", "crawl_date"]

    def first_prices(batch: DataFrame) -> DataFrame:
        return first_per_key(ok_offers(batch), crawl, [*FEED_ORDER, "price_cents"]).withColumnRenamed("price_cents", "first_price_cents")

    def merge(rows: DataFrame, batch_id: int) -> None:
        firsts = upsert(spark, firsts_path, rows, crawl, lambda: [F.col("path"), F.col("line_no")], batch_id=batch_id)
        touched = rows.select("store", "item_id").distinct()
        fresh = price_changes(firsts.join(touched, ["store", "item_id"], "left_semi")).select(*ALERT_COLUMNS)
        replace_rows(alerts_path, fresh, touched, ["store", "item_id"], batch_id=batch_id)

    run_merging(file_stream(spark, landing, OFFER_LINES_SCHEMA, files_per_batch), first_prices, merge,
                alerts_path, f"{out_dir}/waiting", checkpoint, "price_alerts")
    alerts = read_stored(spark, alerts_path)
    if alerts is None:
        return spark.createDataFrame([], "store string, item_id string, prev_crawl_date date, crawl_date date, "
                                         "old_price_cents bigint, new_price_cents bigint, change_cents bigint")
    return alerts.select(*ALERT_COLUMNS)
