"""Feed ingestion, publishing and feed-health jobs.

Health jobs look at every line, including headers, blanks and malformed
lines; ingestion splits lines into the offers table and a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.lines import is_header
from offerlens.functions.timeparts import MICROS_PER_DAY, utc_midnight
from offerlens.operators.feeds import label_lines, ok_offers
from offerlens.operators.pick import first_per_key, newest_first_order
from offerlens.plans.offers import OK_OFFERS_SQL, offer_lines
from offerlens.session import run_folder
from offerlens.sources.feeds import read_feed_files, write_store_feeds
from offerlens.sources.stored import qualified, replace_rows, replace_table, upsert

LABELLED_COLUMNS = ["store", "path", "line_no", "crawl_date", "status", "item_id", "title", "author", "url", "price_cents"]
# Statuses that go to quarantine; headers and blank lines are dropped.
QUARANTINED = ("bad_field_count", "bad_price")


def write_ingested(labelled: DataFrame, offers_dir: str, quarantine_dir: str) -> None:
    """Write ok rows to the stored offers table and malformed rows, with the raw
    line and status, to the quarantine table; both partitioned by store and
    crawl_date.

    A late file joins its crawl, and a file delivered anew replaces its own rows
    in both tables, even if it has no usable line any more.  Only the partitions
    of the delivered files are written.
    """
    ok = labelled.where(F.col("status") == "ok").select(
        "store", "crawl_date", "path", "line_no", "item_id", "title", "author", "url", "price_cents", "written_at"
    )
    bad = labelled.where(F.col("status").isin(*QUARANTINED)).select(
        "store", "crawl_date", "path", "line_no", "line", "status", "written_at"
    )
    for rows, target in ((ok, offers_dir), (bad, quarantine_dir)):
        replace_rows(target, rows, labelled, ["path"], ["store", "crawl_date"])


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Labelled ``lines`` as they are stored: the raw line only where it goes to
    quarantine, as the fields of an ok line hold its text."""
    return label_lines(lines).withColumn("line", F.when(F.col("status").isin(*QUARANTINED), F.col("line")))


def _ingest(lines: DataFrame, out: str) -> DataFrame:
    """Label ``lines`` once into ``labelled`` (overwritten on a rerun), write the
    offers and quarantine tables from it and return it."""
    labelled_lines(lines).write.mode("overwrite").parquet(f"{out}/labelled")
    labelled = lines.sparkSession.read.parquet(f"{out}/labelled")
    write_ingested(labelled, f"{out}/offers", f"{out}/quarantine")
    return labelled.select(*LABELLED_COLUMNS)


def ingest_offer_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every feed line, write ok offers and quarantined lines, and
    return one labelled row per line (parsed fields NULL unless ok)."""
    return _ingest(offer_lines(spark, data_dir), out_dir or run_folder(spark, "ingest"))


def ingest_feed_folder(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw feed files as delivered: single ``.csv`` files and folders of
    part files anywhere under ``feed_dir``.

    Lines may end in LF, CR or both, and a byte-order mark that opens a file is
    dropped.  Same tables and result as ``ingest_offer_feeds``."""
    lines = read_feed_files(spark, feed_dir, any_line_end=True)
    opening = (F.col("line_no") == 0) & F.col("line").startswith("\ufeff")
    lines = lines.withColumn("line", F.when(opening, F.expr("substring(line, 2)")).otherwise(F.col("line")))
    return _ingest(lines, out_dir or run_folder(spark, "ingest_folder"))


def publish_snapshot(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Replace the published snapshot with the parsed offers of the newest
    crawl and return the published table as read back.

    The whole stored table is replaced in one step, so stores absent from the new
    crawl disappear too, and readers see the old snapshot until the new one is
    complete.  A ``publish_dir`` that lies in the input folder or holds it is refused.
    """
    target = publish_dir or run_folder(spark, "published")
    source, goal = (qualified(spark, p).rstrip("/") + "/" for p in (data_dir, target))
    if source.startswith(goal) or goal.startswith(source):
        raise ValueError("the published table and the input folder must not contain each other")
    lines = offer_lines(spark, data_dir)
    # One date, fetched first, so that the scan skips older crawls.
    newest = lines.agg(F.max("crawl_date")).first()[0]
    snap = ok_offers(lines.where(F.col("crawl_date") == F.lit(newest))).select(
        "store", "path", "line_no", "item_id", "title", "author", "url", "price_cents"
    )
    return replace_table(target, snap, ["store"])


CURRENT_OFFER_COLUMNS = ["store", "item_id", "title", "author", "url", "price_cents", "crawl_date", "written_at", "path", "line_no"]


def merge_current_offers(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Upsert ok offers into the current-offer table: per store and item the
    newest written line wins (then newest crawl, then first in feed order)."""
    return upsert(spark, table_dir, batch.select(*CURRENT_OFFER_COLUMNS), ["store", "item_id"],
                  newest_first_order, batch_id=batch_id)


def current_offers_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, n_batches: int = 1
) -> DataFrame:
    """Maintain the current-offer table from the feeds, merging files in
    ``n_batches`` groups in written_at order, and return the stored table.
    Merging a file again changes nothing, so a later run may bring old and new
    files together."""
    target = table_dir or run_folder(spark, "current_offers")
    o = ok_offers(offer_lines(spark, data_dir))
    if n_batches <= 1:
        return merge_current_offers(spark, target, o)
    # Batches are ranges of write time; file times are few, so bounds come from them.
    bounds = (
        o.select(F.percentile_approx(F.unix_micros("written_at"), [i / n_batches for i in range(1, n_batches)], 10_000).alias("q"))
        .first()["q"]
    )
    edges = [None, *bounds, None]
    result = None
    for i in range(n_batches):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("written_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("written_at") <= F.lit(edges[i + 1]))
        result = merge_current_offers(spark, target, o.where(cond))
    return result


def export_offer_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Republish the parsed offers as clean '+' text feeds and scan them back.

    One dataset per crawl and store (``dt=<date>/store=<store>/``), header
    first, lines in feed order, prices as plain integers; offers whose fields
    cannot be written unescaped (a carriage return) go to a rejects table.
    The result is the republished feeds read back as feed lines, so every
    consumer that reads feed files can be checked against the offers table.
    """
    o = ok_offers(offer_lines(spark, data_dir)).withColumn("dt", F.col("crawl_date").cast("string"))
    target = out_dir or run_folder(spark, "export")
    rejects = write_store_feeds(o, f"{target}/feeds", ["path", "line_no"], datasets=("dt", "store"))
    rejects.drop("dt").write.mode("overwrite").parquet(f"{target}/rejects")
    return read_feed_files(spark, f"{target}/feeds")


# ------------------------------------------------------------- health


def _file_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("path").agg(
        F.min("store").alias("store"), F.min("crawl_date").alias("crawl_date"), F.min("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("max_line_no"),
    )


def crawl_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed file: store, crawl, write time, line counts, header."""
    labelled = label_lines(offer_lines(spark, data_dir))
    return labelled.groupBy("path").agg(
        F.min("store").alias("store"), F.min("crawl_date").alias("crawl_date"), F.min("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("max_line_no"),
        F.coalesce(F.max((F.col("line_no") == 0) & is_header("line")), F.lit(False)).alias("has_header"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and files per store, crawl and parse status."""
    per_file = label_lines(offer_lines(spark, data_dir)).groupBy("store", "crawl_date", "status", "path").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("store", "crawl_date", "status").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


def feed_file_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered twice (a copy at the same path plus '.1'), whether the
    copy matches line for line, and how much later it was written."""
    lines = offer_lines(spark, data_dir)
    stats = _file_stats(lines)
    copies = stats.where(F.col("path").endswith(".1")).select(
        F.expr("substring(path, 1, length(path) - 2)").alias("path"), F.col("path").alias("copy_path"),
        F.col("n_lines").alias("n_lines_copy"), F.col("written_at").alias("copy_written_at"),
    )
    pairs = stats.join(copies, "path")
    orig_lines = lines.join(pairs.select("path"), "path", "left_semi").select("path", "line_no", F.col("line").alias("a"))
    copy_lines = lines.join(pairs.select(F.col("copy_path").alias("path"), F.col("path").alias("orig")), "path").select(
        F.col("orig").alias("path"), "line_no", F.col("line").alias("b")
    )
    diffs = (
        orig_lines.join(copy_lines, ["path", "line_no"], "full")
        .groupBy("path")
        .agg(F.count_if(~F.coalesce(F.col("a") == F.col("b"), F.lit(False))).alias("n_diff"))
    )
    return pairs.join(diffs, "path", "left").select(
        "path", "copy_path", "store", "crawl_date", F.col("n_lines").alias("n_lines_original"), "n_lines_copy",
        ((F.col("n_lines") == F.col("n_lines_copy")) & (F.coalesce(F.col("n_diff"), F.lit(0)) == 0)).alias("identical"),
        F.floor((F.unix_micros("copy_written_at") - F.unix_micros("written_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def late_feed_files(spark: SparkSession, data_dir: str, allowed_lag_days: int = 7) -> DataFrame:
    """Files written more than ``allowed_lag_days`` after their crawl date's
    midnight UTC, with their lag in hours."""
    stats = _file_stats(offer_lines(spark, data_dir))
    lag_micros = F.unix_micros("written_at") - F.unix_micros(utc_midnight(F.col("crawl_date")))
    return stats.where(lag_micros > F.lit(allowed_lag_days * MICROS_PER_DAY)).select(
        "path", "store", "crawl_date", "written_at", "n_lines", (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours")
    )


def dedupe_offer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store and exact line text: occurrences, crawls, first place.

    Counted per crawl first, then per line, so repeated lines collapse on the
    map side before either shuffle.
    """
    per_crawl = first_per_key(
        offer_lines(spark, data_dir), ["store", "line", "crawl_date"], ["path", "line_no"],
        extra_aggs=[F.count(F.lit(1)).alias("n")],
    )
    return first_per_key(
        per_crawl, ["store", "line"], ["path", "line_no"],
        extra_aggs=[F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_crawls")],
    ).select("store", "line", "n", "n_crawls", F.col("path").alias("first_path"), F.col("line_no").alias("first_line_no"))


# ------------------------------------------------------------ DuckDB statements
# DuckDB SQL over the tables (as views named after them) for some jobs above.

# Line status by the rules of offerlens.functions.lines, as a CASE expression.
LINE_STATUS_SQL = r"""CASE
  WHEN regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '[ \r]+$', '') = 'ID+TITLE+AUTHOR+URL+PRICE' THEN 'header'
  WHEN regexp_full_match(line, '[ \r]*') THEN 'blank'
  WHEN len(string_split(line, '+')) <> 5 THEN 'bad_field_count'
  WHEN NOT regexp_full_match(regexp_replace(string_split(line, '+')[5], '^[ \r]+|[ \r]+$', '', 'g'), '-?[0-9]+')
       OR TRY_CAST(regexp_replace(string_split(line, '+')[5], '^[ \r]+|[ \r]+$', '', 'g') AS BIGINT) IS NULL
    THEN 'bad_price'
  ELSE 'ok' END"""

DEDUPE_OFFER_LINES_SQL = """SELECT store, line, count(*) AS n, count(DISTINCT crawl_date) AS n_crawls,
       arg_min(path, path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_path,
       arg_min(line_no, path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_line_no
FROM offer_lines GROUP BY store, line"""

FEED_QUALITY_REPORT_SQL = "SELECT store, crawl_date, " + LINE_STATUS_SQL + """ AS status,
  count(*) AS n_lines, count(DISTINCT path) AS n_files
FROM offer_lines GROUP BY ALL"""

CRAWL_FILE_MANIFEST_SQL = """SELECT path, min(store) AS store, min(crawl_date) AS crawl_date,
  min(written_at) AS written_at, count(*) AS n_lines, max(line_no) AS max_line_no,
  coalesce(bool_or(line_no = 0 AND """ + LINE_STATUS_SQL + """ = 'header'), false) AS has_header,
  count(*) FILTER (WHERE """ + LINE_STATUS_SQL + """ = 'ok') AS n_ok
FROM offer_lines GROUP BY path"""

LATE_FEED_FILES_SQL = """SELECT path, min(store) AS store, min(crawl_date) AS crawl_date,
  min(written_at) AS written_at, count(*) AS n_lines,
  (epoch_us(min(written_at)) - epoch_us(CAST(min(crawl_date) AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM offer_lines GROUP BY path
HAVING epoch_us(min(written_at)) - epoch_us(CAST(min(crawl_date) AS TIMESTAMP)) > 7 * 86400000000"""

INGEST_OFFER_FEEDS_SQL = "WITH l AS (SELECT *, " + LINE_STATUS_SQL + """ AS status, string_split(line, '+') AS p
  FROM offer_lines)
SELECT store, path, line_no, crawl_date, status,
       CASE WHEN status = 'ok' THEN p[1] END AS item_id, CASE WHEN status = 'ok' THEN p[2] END AS title,
       CASE WHEN status = 'ok' THEN p[3] END AS author, CASE WHEN status = 'ok' THEN p[4] END AS url,
       CASE WHEN status = 'ok' THEN TRY_CAST(regexp_replace(p[5], '^[ \\r]+|[ \\r]+$', '', 'g') AS BIGINT) END
         AS price_cents
FROM l"""

PUBLISH_SNAPSHOT_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, path, line_no, item_id, title, author, url, price_cents FROM ok_offers
WHERE crawl_date = (SELECT max(crawl_date) FROM offer_lines)"""

CURRENT_OFFERS_UPSERT_SQL = "WITH " + OK_OFFERS_SQL + """
SELECT store, item_id, title, author, url, price_cents, crawl_date, written_at, path, line_no FROM ok_offers
QUALIFY row_number() OVER (PARTITION BY store, item_id ORDER BY written_at DESC, crawl_date DESC, path, line_no) = 1"""

FEED_FILE_REDELIVERIES_SQL = """WITH f AS (
  SELECT path, min(store) AS store, min(crawl_date) AS crawl_date, min(written_at) AS written_at, count(*) AS n
  FROM offer_lines GROUP BY path),
p AS (SELECT o.path, c.path AS copy_path, o.store, o.crawl_date, o.n AS n_lines_original, c.n AS n_lines_copy,
             o.written_at AS w0, c.written_at AS w1
      FROM f o JOIN f c ON c.path = o.path || '.1'),
a AS (SELECT path, line_no, line FROM offer_lines WHERE path IN (SELECT path FROM p)),
b AS (SELECT p.path, l.line_no, l.line FROM offer_lines l JOIN p ON l.path = p.copy_path),
d AS (SELECT coalesce(a.path, b.path) AS path, count(*) FILTER (WHERE a.line IS DISTINCT FROM b.line) AS n_diff
      FROM a FULL JOIN b ON a.path = b.path AND a.line_no = b.line_no GROUP BY 1)
SELECT p.path, p.copy_path, p.store, p.crawl_date, p.n_lines_original, p.n_lines_copy,
       p.n_lines_original = p.n_lines_copy AND coalesce(d.n_diff, 0) = 0 AS identical,
       CAST(floor((epoch_us(p.w1) - epoch_us(p.w0)) / 1000000) AS BIGINT) AS delay_seconds
FROM p LEFT JOIN d ON d.path = p.path"""

STREAM_OFFER_COUNTS_BY_CRAWL_SQL = """SELECT store, crawl_date,
  count(*) FILTER (WHERE NOT late AND status = 'ok') AS n_ok, count(*) FILTER (WHERE late) AS n_late
FROM (SELECT *, """ + LINE_STATUS_SQL + """ AS status,
        epoch_us(written_at) - epoch_us(CAST(crawl_date AS TIMESTAMP)) > 7 * 86400000000 AS late
      FROM offer_lines)
GROUP BY store, crawl_date"""
