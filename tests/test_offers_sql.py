"""Offer-feed jobs against their DuckDB statements, on sf0.01 and odd rows."""

from __future__ import annotations

import pytest

from offerlens.plans import feeds as F
from offerlens.plans import offers as P
from tests.conftest import rows_of, sql_rows

CASES = [
    (P.price_comparison, P.PRICE_COMPARISON_SQL),
    (P.search_offers, P.SEARCH_OFFERS_SQL),
    (P.compare_stores, P.COMPARE_STORES_SQL),
    (P.join_stores, P.JOIN_STORES_SQL),
    (P.first_offer_per_item, P.FIRST_OFFER_PER_ITEM_SQL),
    (P.require_anchor_store, P.REQUIRE_ANCHOR_STORE_SQL),
    (P.price_in_dollars, P.PRICE_IN_DOLLARS_SQL),
    (P.price_history, P.PRICE_HISTORY_SQL),
    (P.price_changes_between_crawls, P.PRICE_CHANGES_BETWEEN_CRAWLS_SQL),
    (P.cheapest_store_per_item, P.CHEAPEST_STORE_PER_ITEM_SQL),
    (P.price_spread_per_item, P.PRICE_SPREAD_PER_ITEM_SQL),
    (P.store_coverage_gaps, P.STORE_COVERAGE_GAPS_SQL),
    (F.dedupe_offer_lines, F.DEDUPE_OFFER_LINES_SQL),
    (F.feed_quality_report, F.FEED_QUALITY_REPORT_SQL),
    (F.crawl_file_manifest, F.CRAWL_FILE_MANIFEST_SQL),
    (F.late_feed_files, F.LATE_FEED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of(job(spark, data_dir))
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
