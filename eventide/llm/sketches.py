"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

Sketches of one share are comparable whatever the documents' lengths, and the
sketch of a union is the union of sketches.  Documents too short to have
enough such hashes keep their smallest ones, which merges in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One in so many hashes is kept.
SCALE = 8
# At least so many are kept, or all.
LEAST = 32
# Words in a shingle.
WORDS = 5

_RANGE = 1 << 32


def sketch(text: Column, words: int = WORDS, scale: int = SCALE, least: int = LEAST) -> Column:
    """Sorted distinct 32-bit shingle hashes of a text (array of long): those below 1 / ``scale``, or the smallest.

    Words are lower-cased and end at ASCII white space.  A text with fewer than
    ``words`` words is one shingle; a null, empty or blank text has none.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(1)))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(hashes, i, words)), 32)))

    def keep(hashes: Column) -> Column:
        low = F.size(F.filter(hashes, lambda h: h < _RANGE // scale))
        return F.slice(hashes, 1, F.greatest(low, F.lit(least)))

    return _let(F.sort_array(F.array_distinct(_let(F.transform(tokens, lambda w: F.xxhash64(w)), shingles))), keep)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def to_text(hashes: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def _common_limit(a: Column, b: Column, scale: int, least: int) -> Column:
    """Largest hash up to which both sketches are complete."""
    def limit(x: Column) -> Column:
        return F.when(F.size(x) < least, F.lit(_RANGE)).otherwise(
            F.greatest(F.element_at(x, -1), F.lit(_RANGE // scale - 1)))
    return F.least(limit(a), limit(b))


def _estimate(a: Column, b: Column, whole, scale: int, least: int) -> Column:
    def below(x: Column, limit: Column) -> Column:
        return F.filter(x, lambda h: h <= limit)

    def share(limit: Column) -> Column:
        x, y = below(a, limit), below(b, limit)
        both = F.size(F.array_intersect(x, y))
        return F.coalesce(F.try_divide(both.cast("double"), whole(F.size(x), F.size(y), both)), F.lit(0.0))

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        _let(_common_limit(a, b, scale, least), share))


def resemblance(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Estimated Jaccard similarity of two documents from their sketches; 1 if both are empty."""
    return _estimate(a, b, lambda x, y, both: x + y - both, scale, least)


def containment(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has; 1 if both are empty."""
    return _estimate(a, b, lambda x, y, both: x, scale, least)


def merge(a: Column, b: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """The sketch of two documents' shingles together."""
    def keep(hashes: Column) -> Column:
        low = F.size(F.filter(hashes, lambda h: h < _RANGE // scale))
        return F.slice(hashes, 1, F.greatest(low, F.lit(least)))
    return _let(F.sort_array(F.array_union(a, b)), keep)
