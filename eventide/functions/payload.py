"""Cutting the JSON payload out of log lines, and record formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_MARKER = "[{"


def payload_suffix(line: Column, marker: str = PAYLOAD_MARKER) -> Column:
    """Text from the first ``marker`` to the end of the line; null without one."""
    pos = F.instr(line, marker)
    return F.when(pos > 0, line.substr(pos, F.length(line)))


def format_record(template: str, *cols: Column) -> Column:
    """printf-style text where a null argument prints as the word 'null'."""
    return F.format_string(template, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


# Strict JSON: no single quotes, no NaN/Infinity, no comments.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowComments": "false", "allowUnquotedFieldNames": "false"}

# Second element appended after the payload; the parse is exact unless the
# payload's own trailing text reproduces this JSON-escaped marker.
_END_MARKER_JSON = '["\\u0001eventide-end"]'
_END_MARKER = "\u0001eventide-end"

SOURCE_SCHEMA = "array<struct<source: struct<app: string, mode: string>>>"
ELEMENT_SCHEMA = "struct<source: struct<app: string, mode: string>>"


def json_array_elements(payload: Column) -> Column:
    """Raw JSON text of each element when ``payload`` is exactly one JSON array.

    Null when the payload is null, is not valid JSON, is not an array or has
    text after the closing bracket.  ``from_json`` alone stops at the end of
    the first value, so the payload is wrapped as the first element of an
    outer array followed by a marker: trailing text then either breaks the
    parse or changes the outer array.
    """
    wrapped = F.from_json(F.concat(F.lit("["), payload, F.lit("," + _END_MARKER_JSON + "]")),
                          "array<array<string>>", STRICT_JSON)
    ok = (F.size(wrapped) == 2) & (F.get(wrapped, 1) == F.array(F.lit(_END_MARKER)))
    return F.when(payload.isNotNull() & F.coalesce(ok, F.lit(False)), F.get(wrapped, 0))


def all_objects(payload: Column) -> Column:
    """True when every element of a JSON array is an object; a text that looks like one isn't."""
    return F.coalesce(F.forall(F.from_json(payload, "array<map<string, string>>", STRICT_JSON),
                               lambda e: e.isNotNull()), F.lit(False))


# Everything up to a number outside of texts, then the number.
_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def numbers_as_text(payload: Column) -> Column:
    """JSON with its numbers quoted, so that parsing keeps them as written (``1.50``, ``1e5``)."""
    odd = payload.rlike(r'"(?:app|mode)"\s*:[^",}]*\d[.eE]')
    return F.when(odd, F.regexp_replace(payload, _NUMBER, '$1"$2"')).otherwise(payload)


def element_sources(payload: Column, elements: Column) -> Column:
    """Per element, its ``source`` struct (app and mode as JSON text), or null.

    The whole payload is parsed once under the nested schema; when some
    element's source is not an object that parse fails as a whole, and the
    elements are then parsed one by one so only the odd element reads null.
    """
    whole = F.from_json(numbers_as_text(payload), SOURCE_SCHEMA, STRICT_JSON)
    per_element = F.transform(elements, lambda e: F.from_json(e, ELEMENT_SCHEMA, STRICT_JSON))
    return F.transform(F.coalesce(whole, per_element), lambda x: x["source"])
