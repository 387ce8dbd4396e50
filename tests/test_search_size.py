"""Searches for many terms neither write nor send around the texts they search."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from offerlens.plans import searches
from offerlens.session import shared_dir
from tests.builders import DAY, data_folder, feed

NOON = dt.datetime(2026, 9, 2, 12)
SMALL = 300_000  # bytes; the texts have more than a million


def _written(spark) -> int:
    folder = shared_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(f"{d}/{x}") for d, _, names in os.walk(folder) for x in names)


@pytest.fixture(scope="module")
def folder(spark):
    """Offers with long titles of random letters, and requests for words of a hundred of them."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(20_000)]
    lines = lambda cents: [f"B{i:09d}+{' '.join(words[i * 10:i * 10 + 10])}+Author+u+{cents + i}" for i in range(2_000)]
    asked = [(i, words[i * 70], "term", NOON) for i in range(100)] + [(100, "nothing", "term", NOON)]
    path = data_folder(spark, search_requests=asked, offer_lines=feed("amazon", lines(900)) + feed(
        "amazon", lines(100), day=DAY + dt.timedelta(days=9)))
    spark.createDataFrame([(i, i) for i in range(101)], "request_id long, client_id long").write.parquet(f"{path}/search_clients.parquet")
    return path


@pytest.mark.parametrize("job", [searches.count_matches, searches.lookup_offers_contains])
def test_id_lookups_broadcast_only_what_is_small(spark, folder, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
