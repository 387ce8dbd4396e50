"""Search-log jobs against their DuckDB statements, on sf0.01 and odd rows."""

from __future__ import annotations

import os

import pytest

from offerlens.plans import searches as S
from tests.conftest import rows_of, sql_rows

CASES = [
    (S.top_search_terms, S.TOP_SEARCH_TERMS_SQL),
    (S.searches_per_day, S.SEARCHES_PER_DAY_SQL),
    (S.clean_search_log, S.CLEAN_SEARCH_LOG_SQL),
    (S.lookup_offers_exact, S.LOOKUP_OFFERS_EXACT_SQL),
    (S.lookup_offers_contains, S.LOOKUP_OFFERS_CONTAINS_SQL),
    (S.count_matches, S.COUNT_MATCHES_SQL),
    (S.search_term_results, S.SEARCH_TERM_RESULTS_SQL),
    (S.zero_result_searches, S.ZERO_RESULT_SEARCHES_SQL),
    (S.answer_search_requests, S.ANSWER_SEARCH_REQUESTS_SQL),
    (S.search_catalog, S.SEARCH_CATALOG_SQL),
    (S.all_offers_for_hits, S.ALL_OFFERS_FOR_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = rows_of(job(spark, data_dir))
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
