"""Tokenizers and text measures.

The jobs split text the way a Java ``String.split`` does: an empty string
gives one empty token, trailing empty tokens are dropped, and leading or
doubled separators give empty tokens.  Spark's ``split`` keeps trailing empty
tokens, so trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not ASCII word characters (the Java \W class).
NON_WORD = "[^A-Za-z0-9_]"


def _java_split(text: Column, separator: str, sep_regex: str) -> Column:
    """``separator`` is the class of separating characters, ``sep_regex`` one separation."""
    # Tried only where a run begins, and without backtracking, so the time follows the length.
    stripped = F.regexp_replace(text, f"(?<!{separator}){separator}++\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, sep_regex, -1)))


def by_space(text: Column) -> Column:
    """Split on the single space character, Java style."""
    return _java_split(text, "[ ]", " ")


def by_non_word(text: Column) -> Column:
    """Split on runs of characters other than ASCII letters, digits, underscore."""
    return _java_split(text, NON_WORD, NON_WORD + "+")


def non_empty_pieces(text: Column, sep_regex: str = " ") -> Column:
    """Split on a separator and drop every empty piece."""
    return F.array_remove(F.split(text, sep_regex, -1), "")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
