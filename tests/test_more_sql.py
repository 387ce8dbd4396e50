"""More jobs against their DuckDB statements, on sf0.01 and odd rows."""

from __future__ import annotations

import os

import pytest

from offerlens.plans import catalog as C
from offerlens.plans import feeds as FJ
from offerlens.plans import offers as P
from offerlens.plans import searches as S
from tests.conftest import rows_of, sql_rows

CASES = [
    (P.joined_search, P.JOINED_SEARCH_SQL),
    (P.current_price_comparison, P.CURRENT_PRICE_COMPARISON_SQL),
    (P.derive_store_offers, P.DERIVE_STORE_OFFERS_SQL),
    (P.union_offer_batches, P.UNION_OFFER_BATCHES_SQL),
    (P.items_added_and_dropped, P.ITEMS_ADDED_AND_DROPPED_SQL),
    (P.store_price_difference_summary, P.STORE_PRICE_DIFFERENCE_SUMMARY_SQL),
    (P.derived_price_audit, P.DERIVED_PRICE_AUDIT_SQL),
    (P.cheapest_store_share, P.CHEAPEST_STORE_SHARE_SQL),
    (FJ.ingest_offer_feeds, FJ.INGEST_OFFER_FEEDS_SQL),
    (FJ.publish_snapshot, FJ.PUBLISH_SNAPSHOT_SQL),
    (FJ.current_offers_upsert, FJ.CURRENT_OFFERS_UPSERT_SQL),
    (C.current_book_attributes, C.CURRENT_BOOK_ATTRIBUTES_SQL),
    (C.category_book_rollup, C.CATEGORY_BOOK_ROLLUP_SQL),
    (C.category_store_coverage, C.CATEGORY_STORE_COVERAGE_SQL),
    (C.duplicate_titles_across_asins, C.DUPLICATE_TITLES_ACROSS_ASINS_SQL),
    (C.validate_book_records, C.VALIDATE_BOOK_RECORDS_SQL),
    (C.normalize_offer_summaries, C.NORMALIZE_OFFER_SUMMARIES_SQL),
    (C.offer_catalog_reconciliation, C.OFFER_CATALOG_RECONCILIATION_SQL),
    (S.answer_keyword_requests, S.ANSWER_KEYWORD_REQUESTS_SQL),
    (S.top_hits_comparison, S.TOP_HITS_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of(job(spark, data_dir))
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
