"""Catalog jobs against their DuckDB statements, on sf0.01 and odd rows."""

from __future__ import annotations

import os

import pytest

from offerlens.plans import catalog as C
from tests.conftest import rows_of, sql_rows

CASES = [
    (C.expand_categories, C.EXPAND_CATEGORIES_SQL),
    (C.lowest_new_price, C.LOWEST_NEW_PRICE_SQL),
    (C.books_by_category, C.BOOKS_BY_CATEGORY_SQL),
    (C.attach_prices, C.ATTACH_PRICES_SQL),
    (C.keep_complete_books, C.KEEP_COMPLETE_BOOKS_SQL),
    (C.limit_ordered_books, C.LIMIT_ORDERED_BOOKS_SQL),
    (C.limit_whole_categories, C.LIMIT_WHOLE_CATEGORIES_SQL),
    (C.list_categories, C.LIST_CATEGORIES_SQL),
    (C.category_price_summary, C.CATEGORY_PRICE_SUMMARY_SQL),
    (C.category_descendants, C.CATEGORY_DESCENDANTS_SQL),
    (C.category_paths, C.CATEGORY_PATHS_SQL),
    (C.books_per_author, C.BOOKS_PER_AUTHOR_SQL),
    (C.books_without_offers, C.BOOKS_WITHOUT_OFFERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of(job(spark, data_dir))
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
