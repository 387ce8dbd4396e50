"""Picking one row per key by an ordering, as a grouped aggregate.

``min(struct(order..., values...))`` per key is a Catalyst aggregate with a
map-side partial step: every task reduces its rows to one candidate per key
before the shuffle, so a key holding a large share of all rows (a best-seller)
costs one row per task, not one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order of "first in feed order": lowest path in binary order, then line number.
FEED_ORDER = ("path", "line_no")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str | Column] = FEED_ORDER,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row lowest in ``order``.

    ``order`` columns may be expressions; they are named ``_o0``, ``_o1``...
    inside the struct and dropped from the result unless also in ``values``.
    """
    order_cols = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]
    packed = F.struct(*order_cols, *[F.col(v) for v in values])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_w"), *extra_aggs)
    return out.select(*keys, *[F.col("_w")[v].alias(v) for v in values],
                      *[c for c in out.columns if c not in (*keys, "_w")])


def newest_first_order() -> list[Column]:
    """Order of "current offer": newest written_at, then newest crawl_date,
    then lowest (path, line_no)."""
    return [
        -F.unix_micros(F.col("written_at")),
        -F.unix_date(F.col("crawl_date")),
        F.col("path"),
        F.col("line_no"),
    ]
