"""Text helpers: sentinel values and names built from data."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import defaults


def blank_to_null(text: Column, *sentinels: str) -> Column:
    """Null for empty text and for any of the given sentinel values; otherwise verbatim."""
    cond = text == F.lit("")
    for s in sentinels:
        cond = cond | (text == F.lit(s))
    return F.when(cond, F.lit(None).cast("string")).otherwise(text)


def is_filled(text: Column) -> Column:
    """Neither null nor empty text; blanks and other content are kept verbatim."""
    return text.isNotNull() & (text != F.lit(""))


def count_metric_name(event_type_name: Column) -> Column:
    return F.concat(F.lit(defaults.COUNT_METRIC_PREFIX), event_type_name)


def safe_file_part(name: str) -> str:
    """A file-name part for a data value: anything outside ``[A-Za-z0-9._-]`` becomes %XX.

    Distinct names stay distinct, so reports of ``a/b`` and ``a_b`` never collide.
    """
    out = []
    for ch in name:
        if re.fullmatch(r"[A-Za-z0-9._-]", ch):
            out.append(ch)
        else:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8")))
    part = "".join(out)
    return part if part not in ("", ".", "..") else "%" + part.encode("utf-8").hex()


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots and quotes in it are literal."""
    return "`" + name.replace("`", "``") + "`"
