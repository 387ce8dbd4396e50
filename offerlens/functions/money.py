"""Money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_dollars(cents: Column) -> Column:
    return cents.cast("double") / F.lit(100.0)


def dollar_text(cents: Column) -> Column:
    """'$' and the amount with two decimals, no thousands separator: -5 -> '$-0.05'.

    Built from the digits, so it is exact for every BIGINT and NULL stays NULL.
    """
    digits = F.ltrim(cents.cast("string"), F.lit("-"))
    digits = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("$"), sign, F.regexp_replace(digits, "(..)$", ".$1"))
