"""Small tables built inside tests, written as a data folder for the jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

OFFER_LINES_SCHEMA = "store string, path string, line_no bigint, line string, crawl_date date, written_at timestamp"
BOOKS_SCHEMA = "asin string, title string, author string, detail_url string, fetched_at timestamp"
CATEGORIES_SCHEMA = "node_id bigint, parent_id bigint, name string, pos int"
CATEGORY_BOOKS_SCHEMA = "node_id bigint, asin string, pos bigint"
SUMMARIES_SCHEMA = "asin string, item_condition string, available boolean, price_cents bigint, fetched_at timestamp"
REQUESTS_SCHEMA = "request_id bigint, term string, mode string, requested_at timestamp"

SCHEMAS = {
    "offer_lines": OFFER_LINES_SCHEMA,
    "books": BOOKS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "category_books": CATEGORY_BOOKS_SCHEMA,
    "offer_summaries": SUMMARIES_SCHEMA,
    "search_requests": REQUESTS_SCHEMA,
}

DAY = dt.date(2026, 9, 1)
WRITTEN = dt.datetime(2026, 9, 1, 6, 0, 0)


def data_folder(spark, **tables) -> str:
    """Write each given table (a list of row tuples) to a fresh folder; tables
    not given are written empty."""
    folder = tempfile.mkdtemp(prefix="offerlens-data-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def feed(store: str, lines: list[str], path: str | None = None, day: dt.date = DAY, written: dt.datetime = WRITTEN):
    """offer_lines rows for one feed file, header first if given."""
    p = path or f"feeds/dt={day.isoformat()}/{store}.csv"
    return [(store, p, i, line, day, written) for i, line in enumerate(lines)]


# Two complete comparisons in the printed report format, with example URLs.
GOLDEN = [
    ("0847847411", "How They Decorated: Inspiration from Great Women of the Twentieth Century", "P. Gaye Tapp",
     {"amazon": 3153, "walmart": 3166, "ebay": 3211}),
    ("0847858723", "The Decorated Home: Living with Style and Joy", "Meg Braff",
     {"amazon": 2846, "walmart": 2851, "ebay": 2893}),
]


def golden_lines() -> list[tuple]:
    rows = []
    for store in ("amazon", "walmart", "ebay"):
        lines = ["ID+TITLE+AUTHOR+URL+PRICE"]
        for item, title, author, prices in GOLDEN:
            lines.append(f"{item}+{title}+{author}+https://www.{store}.example/dp/{item}+{prices[store]}")
        rows += feed(store, lines)
    return rows
