"""Labelling and parsing of raw offer feed lines.

Input is a DataFrame shaped like ``offer_lines``: one row per feed line with
``store``, ``path``, ``line_no``, ``line``, ``crawl_date`` and ``written_at``.
``(path, line_no)`` orders lines: the first line of a store for an item is the
one with the lowest path (binary string order), then the lowest line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.lines import is_ok, line_fields, line_status, ok_price

STORES = ("amazon", "walmart", "ebay")
BASE_STORE = "amazon"


def label_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` and, for ok lines, the parsed fields.

    Non-ok lines carry NULL fields.  Columns of the input are kept.
    """
    parts = line_fields("line")
    status = line_status("line")
    ok = status == F.lit("ok")
    return lines.select(
        "*",
        status.alias("status"),
        F.when(ok, F.get(parts, 0)).alias("item_id"),
        F.when(ok, F.get(parts, 1)).alias("title"),
        F.when(ok, F.get(parts, 2)).alias("author"),
        F.when(ok, F.get(parts, 3)).alias("url"),
        F.when(ok, ok_price("line")).alias("price_cents"),
    )


def ok_offers(lines: DataFrame) -> DataFrame:
    """Parsed offers: only ok lines, with ``item_id`` .. ``price_cents``.

    Keeps ``store``, ``path``, ``line_no``, ``crawl_date`` and ``written_at``.
    The status test is one anchored pattern plus the overflow check, a
    filter in the same code-generated stage as the read.
    """
    parts = line_fields("line")
    price = ok_price("line")
    keep = [c for c in ("store", "path", "line_no", "crawl_date", "written_at") if c in lines.columns]
    return (
        lines.where(is_ok("line"))
        .select(
            *keep,
            F.get(parts, 0).alias("item_id"),
            F.get(parts, 1).alias("title"),
            F.get(parts, 2).alias("author"),
            F.get(parts, 3).alias("url"),
            price.alias("price_cents"),
        )
    )
