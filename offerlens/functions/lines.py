"""Parsing of '+'-separated offer feed lines.

A feed line is ``ID+TITLE+AUTHOR+URL+PRICE``: unquoted, unescaped, price in
integer cents.  Every file of a feed may start with that header line, possibly
after a byte-order mark.  A line is labelled with the first rule that applies:

- ``header``: the header text, after dropping one leading U+FEFF and any
  trailing spaces and carriage returns;
- ``blank``: empty, or only spaces and carriage returns;
- ``bad_field_count``: splitting on '+' does not give exactly five fields
  (empty fields count);
- ``bad_price``: the fifth field, trimmed of spaces and carriage returns, is
  not an optional '-' and ASCII digits, or does not fit a BIGINT;
- ``ok``: a parsed offer.  The first four fields are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line every feed file may start with.
FEED_HEADER = "ID+TITLE+AUTHOR+URL+PRICE"
# Line labels, in the order their rules are tried.
STATUSES = ("header", "blank", "bad_field_count", "bad_price", "ok")

_BOM = "﻿"
# An ok line as one pattern: four fields without '+', then a price field that
# is an optional '-' and digits between spaces and carriage returns.  The
# header and blank lines never match it.  Possessive quantifiers keep the
# match linear.
OK_LINE = "^[^+]*+\\+[^+]*+\\+[^+]*+\\+[^+]*+\\+[ \\r]*+(-?[0-9]++)[ \\r]*+\\z"
HEADER_LINE = "^" + _BOM + "?ID\\+TITLE\\+AUTHOR\\+URL\\+PRICE[ \\r]*+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: Column | str) -> Column:
    """True for the header line, after one leading BOM and trailing spaces/CR."""
    return _col(line).rlike(HEADER_LINE)


def is_blank(line: Column | str) -> Column:
    return _col(line).rlike("^[ \\r]*\\z")


def line_fields(line: Column | str) -> Column:
    """All '+'-separated fields of a line, trailing empty fields kept.

    The escaped single-character pattern takes Java's split fast path, which
    compiles no regex per row."""
    return F.split(_col(line), "\\+", -1)


def is_ok(line: Column | str) -> Column:
    """True for an ok line: the ok pattern, and a price that fits a BIGINT."""
    return _col(line).rlike(OK_LINE) & ok_price(line).isNotNull()


def ok_price(line: Column | str) -> Column:
    """The price of a line shaped like an ok line (NULL when it overflows)."""
    return F.regexp_extract(_col(line), OK_LINE, 1).try_cast("bigint")


def line_status(line: Column | str) -> Column:
    """The label of a feed line (see module docstring).

    A line matching the ok pattern with a price that fits has exactly five
    fields and a valid price, so testing it before the field count gives the
    same labels with one pattern match for most lines."""
    return (
        F.when(is_header(line), F.lit("header"))
        .when(is_blank(line), F.lit("blank"))
        .when(ok_price(line).isNotNull(), F.lit("ok"))
        .when(F.size(line_fields(line)) != 5, F.lit("bad_field_count"))
        .otherwise(F.lit("bad_price"))
    )


def offer_text(
    item_id: Column | str = "item_id",
    title: Column | str = "title",
    author: Column | str = "author",
    url: Column | str = "url",
    price_cents: Column | str = "price_cents",
) -> Column:
    """An offer rebuilt as one line, with the price as a plain integer.

    Term search matches against this text, so a match may span fields.
    """
    return F.concat_ws(
        "+", _col(item_id), _col(title), _col(author), _col(url), _col(price_cents).cast("string")
    )
