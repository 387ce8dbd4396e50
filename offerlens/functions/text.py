"""Text normalization helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters Python's str.strip() treats as white space, as a Java regex class.
WHITE_SPACE = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\u001c-\\u001f\\u0085]"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), NULL stays NULL."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")


def collapse_ws(c: Column) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return trim_ws(F.regexp_replace(c, f"{WHITE_SPACE}+", " "))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization, batched through Arrow (Spark has no built-in)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def words(c: Column) -> Column:
    """The words of a text in order, repeats kept: maximal runs of letters, marks
    and numbers after NFC and lower-casing.  NULL has none."""
    return F.regexp_extract_all(F.lower(nfc(F.coalesce(c, F.lit("")))), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
