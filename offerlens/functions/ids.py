"""Item id checks: ISBN-10 and store-specific B0 ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def isbn10_valid(asin: Column) -> Column:
    """Ten characters: nine ASCII digits, then a digit or 'X' that makes the
    weighted sum (weights 10 down to 1, X = 10) divisible by 11."""
    shape = asin.rlike("^[0-9]{9}[0-9X]\\z")

    def digit(i: int) -> Column:
        return F.substring(asin, i + 1, 1).try_cast("int")

    last = F.when(F.substring(asin, 10, 1) == "X", F.lit(10)).otherwise(digit(9))
    total = sum((digit(i) * (10 - i) for i in range(9)), F.lit(0)) + last
    return F.when(shape, (total % 11) == 0).otherwise(F.lit(False))


def store_id_valid(asin: Column) -> Column:
    """'B0' followed by eight characters from A-Z and 0-9."""
    return asin.rlike("^B0[A-Z0-9]{8}\\z")


def asin_valid(asin: Column) -> Column:
    return F.coalesce(isbn10_valid(asin) | store_id_valid(asin), F.lit(False))
