"""The '+'-separated text feed format: reading feed files, writing feeds.

A store's feed is a single ``<store>.csv`` file or a ``<store>.txt`` folder of
part files, each line ``ID+TITLE+AUTHOR+URL+PRICE``, with that header first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.lines import FEED_HEADER, offer_text
from offerlens.session import materialize
from offerlens.sources.stored import qualified

# A store's feed: <store>.csv, <store>.txt/part-NNNNN, or a store=<store> folder.
STORE_FROM_PATH = r"(?:^|/)(?:store=(?=[^/]+/)|(?=[^/]+\.(?:csv|txt)(?:[./]|$)))([^/]+?)(?:\.csv|\.txt|/)"
CRAWL_FROM_PATH = r"dt=(\d{4}-\d{2}-\d{2})"
BLOCK_LIMIT = 200_000  # file blocks that a task can hold


def read_feed_files(spark: SparkSession, root: str, any_line_end: bool = False) -> DataFrame:
    """Every line of every feed file under ``root`` in the ``offer_lines``
    shape: store, path (relative to root), line_no, line, crawl_date,
    written_at (file modification time).

    Files are split like any text input; a line's number is its position
    within its file block plus the line count of the file's earlier blocks,
    so a large file is read by many tasks.  Lines end at '\\n' only, so a
    trailing carriage return stays part of the line; with ``any_line_end``
    they end at '\\r' and '\\r\\n' too.  The store and the crawl date are null if
    the path names none.
    """
    reader = spark.read if any_line_end else spark.read.option("lineSep", "\n")
    raw = (
        reader.option("recursiveFileLookup", "true").text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file block: the running sum per file is over blocks, not lines.
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # File names come URL-encoded and qualified; below the root they are compared by length, not by pattern.
    decoded = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    scheme = r"^[A-Za-z0-9+.-]+:(//[^/]*)?"
    depth = len(re.sub(scheme, "", qualified(spark, root)).rstrip("/"))
    rel = F.substring(F.regexp_replace(decoded, scheme, ""), F.lit(depth + 2), F.length(decoded))
    day = F.regexp_extract("path", CRAWL_FROM_PATH, 1)
    # What a path says is worked out here, once per block and not per line.
    blocks = blocks.select(
        "_file", "_block", (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first")).alias("_shift"), rel.alias("path")
    ).select(
        "*", F.nullif(F.regexp_extract("path", STORE_FROM_PATH, 1), F.lit("")).alias("store"),
        F.when(day != "", F.to_date(day)).alias("crawl_date"))
    # Written first, so that their true size is known: few enough blocks go to every task, and no line is shuffled.
    blocks = materialize(blocks, "file_blocks")
    blocks = F.broadcast(blocks) if blocks.count() <= BLOCK_LIMIT else blocks
    return raw.join(blocks, ["_file", "_block"]).select(
        "store", "path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line", "crawl_date", "written_at")


def exportable(c: Column) -> Column:
    """A field can be written when it is present and holds no '+' or line break."""
    return c.isNotNull() & ~c.rlike("[+\\r\\n]")


def split_exportable(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that can be written, rejected rows with a ``reason``)."""
    ok = exportable(F.col("item_id")) & exportable(F.col("title")) & exportable(F.col("author")) \
        & exportable(F.col("url")) & F.col("price_cents").isNotNull()
    good = offers.where(ok)
    bad = offers.where(~ok).withColumn("reason", F.lit("field_not_exportable"))
    return good, bad


def write_store_feeds(
    offers: DataFrame, out_dir: str, order: list[str], single_file: bool = False, datasets: tuple[str, ...] = ("store",)
) -> DataFrame:
    """Write one text dataset per value of ``datasets`` (folders
    ``out_dir/<col>=<value>/``), header first, rows in ``order``; return the
    rows that were rejected instead of written.

    The rows are range-partitioned on (datasets, header flag, order) and
    sorted within partitions, so each dataset's first part file starts with
    the header and its part files follow the order.  ``single_file`` writes
    one file per dataset instead (for bounded outputs such as a hard limit).
    """
    good, bad = split_exportable(offers)
    keys = list(datasets)
    headers = offers.select(*keys).distinct().select(
        *keys, F.lit(0).alias("_h"), F.lit(FEED_HEADER).alias("line"), *[F.lit(None).alias(c) for c in order]
    )
    body = good.select(
        *keys, F.lit(1).alias("_h"),
        offer_text("item_id", "title", "author", "url", "price_cents").alias("line"), *order,
    )
    rows = headers.unionByName(body)
    sort_cols = [*keys, "_h", *order]
    if single_file:
        rows = rows.repartition(*keys).sortWithinPartitions(*sort_cols)
    else:
        rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    rows.select(*keys, "line").write.mode("overwrite").partitionBy(*keys).text(out_dir)
    return bad
