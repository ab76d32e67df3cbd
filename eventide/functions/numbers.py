"""Strict integer parsing of text: digits only, no spaces, no junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int64(text: Column) -> Column:
    """A decimal 64-bit integer with an optional minus sign, else null."""
    return F.when(text.rlike("^-?[0-9]+\\z"), text.try_cast("bigint"))


def parse_int32(text: Column) -> Column:
    """A decimal 32-bit integer with an optional minus sign, else null."""
    return F.when(text.rlike("^-?[0-9]+\\z"), text.try_cast("int"))


def parse_signed_int32(text: Column) -> Column:
    """A decimal 32-bit integer with an optional '+' or '-' sign, else null."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))
