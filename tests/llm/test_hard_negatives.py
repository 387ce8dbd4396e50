"""Hard negatives against scoring every pair.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, anchor_id int, score int"


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in whole.items():
        if a % 5:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in whole.items() if i != a)
        for best, p in [r for r in ranked if whole[r[1]][0] == label][:5]:
            fits = [r for r in ranked if whole[r[1]][0] != label and 50 * -best <= 100 * -r[0] <= 95 * -best]
            out += [(a, p, n + 1, i, -best, -s) for n, (s, i) in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [32 << 20, 4000])
def test_negatives_match_scoring_every_pair(spark, block_bytes):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 20)) / 3
    rows = [(i, (centres[i % 6] + rng.normal(size=20) / 9).tolist(), int(rng.integers(0, 3))) for i in range(160)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    rows += [(1000 + i, rows[12][1], i % 2) for i in range(30)]  # copies, whose scores tie
    rows += [(2000, [0.0] * 20, 1), (2005, [], 1), (2010, [1.0, -0.5], 2), (2015, rows[3][1], 77),  # short, and alone in its label
             (2020, None, 1), (2025, rows[4][1], None), (2030, [float("nan")] * 20, 1), (2035, [None] + [1.0] * 19, 1),
             (2040, [float("-inf")] * 20, 0), (None, rows[5][1], 1)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in [*rows, rows[10]]], SCHEMA)
    found = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 5 == 0, block_bytes=block_bytes)
    order = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.select(order).collect()) == plain_negatives(rows)


def test_empty_table_and_no_anchor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") > 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", 1, 1)], SCHEMA)
    assert hard_negatives.mine(one, F.col("vec_id") > 5).count() == 0
    assert hard_negatives.mine(one, F.col("vec_id") > 0).count() == 0


def test_pairs_above_a_threshold():
    rng = np.random.default_rng(3)
    a, rows = np.floor(rng.normal(size=(9, 37)) * 50), np.floor(rng.normal(size=(200, 37)) * np.linspace(90, 1, 37))
    for share in (-1.0, 0.0, 0.2, 0.6):
        least = share * (a * a).sum(axis=1)
        i, j, score = hard_negatives.score_pairs(a, least, rows)
        whole = a @ rows.T
        assert sorted(zip(i, j)) == sorted(zip(*np.nonzero(whole >= least[:, None])))
        assert (whole[i, j] == score).all()
