"""Text codecs of trip messages: field joining, quoting, splitting, UTF-8."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_fields(cols: list[Column], sep: str = ",") -> Column:
    """Join fields with ``sep``, unquoted; a NULL field is written as ''.

    ``concat_ws`` skips NULLs, which would shift later fields, so each field is
    coalesced to '' first.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def csv_quote(col: Column) -> Column:
    """One CSV field: wrapped in quotes, inner quotes doubled, when it holds a
    comma, quote, carriage return or newline; NULL becomes ''."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(text)


def utf8_text(value: Column) -> Column:
    """Binary message body to text, or NULL when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty trailing fields."""
    return F.split(text, F.lit(re.escape(sep)), -1)
