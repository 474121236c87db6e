"""Lenient number and flag conversion from JSON value text.

Vendor payloads write integers as whole-valued decimals (``12.0``) or as
numeric strings (``"253393342"``).  Fields are therefore parsed as text and
converted here: anything non-numeric becomes null, and a fractional value
for an integer column becomes null rather than being truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlake.functions.time import col

DECIMAL_TYPE = "decimal(38,10)"


def to_double(c: str | Column) -> Column:
    return col(c).try_cast("double")


def to_decimal(c: str | Column) -> Column:
    """Exact decimal with 10 fractional digits (balances)."""
    return col(c).try_cast(DECIMAL_TYPE)


def _whole(c: str | Column) -> Column:
    d = col(c).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d)


def to_long(c: str | Column) -> Column:
    """Whole number text or whole-valued decimal to bigint; else null."""
    return _whole(c).try_cast("bigint")


def to_int(c: str | Column) -> Column:
    return _whole(c).try_cast("int")


def to_short(c: str | Column) -> Column:
    return _whole(c).try_cast("smallint")


def to_bool(c: str | Column) -> Column:
    """JSON ``true``/``false`` (any case) to boolean; anything else null."""
    s = F.lower(col(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
