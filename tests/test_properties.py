"""Results do not depend on partitioning, and first picks are idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators.feeds import ok_offers
from offerlens.operators.pick import first_per_key
from offerlens.plans import catalog as C
from offerlens.plans import offers as P
from offerlens.plans import searches as S
from offerlens.sources.tables import read_table

JOBS = [P.price_comparison, P.first_offer_per_item, P.current_price_comparison, P.price_history,
        C.similar_books, S.search_catalog, S.count_matches]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_at_any_partition_count(spark, job):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    base = sorted(map(tuple, job(spark, data_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = sorted(map(tuple, job(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert other == base


def test_first_pick_is_idempotent(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    o = ok_offers(read_table(spark, data_dir, "offer_lines"))
    values = ["title", "author", "url", "price_cents", "path", "line_no"]
    once = first_per_key(o, ["store", "item_id"], values)
    twice = first_per_key(once, ["store", "item_id"], values)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == o.select("store", "item_id").distinct().count()
    assert once.where(F.col("path").isNull()).count() == 0


def _jobs():
    import inspect

    from offerlens.plans import build, feeds

    found = []
    for module in (P, feeds, C, S, build):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]
                ):
                    found.append(fn)
    return found


# Jobs that normalize Unicode (NFC) through an Arrow-batched pandas UDF.
USES_PYTHON = {"duplicate_titles_across_asins", "offer_catalog_reconciliation"}
