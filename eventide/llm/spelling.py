"""Group spelling variants: words one edit apart, with the far more common one as the right form.

Words form a trie that is stored as a table of edges.  A frontier of states
(word, what is left of it, node, edits) walks down the trie by joins.  Each word
starts without an edit at the nodes of its own second half.  There it branches
into the edges that its own letter doesn't take, by replacing that letter or by
inserting another one.  The branches then follow what is left of the word, and
those that end where another word ends are its neighbours.  Edits in the first
half are found in the same way on reversed words, where they come late and few
branches remain.  A deletion is an insertion seen from the other word.

Besides single letters, edges lead along 2, 4, 8, ... letters at once, and a
branch takes the longest ones first.  The number of levels is thus the logarithm
of the longest word's length, and most wrong branches end at the first level.

All these tables grow with the corpus but are small as files, since their hashes
repeat.  Joins by merging keep Spark from sending one whole to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shingles import mix
from eventide.llm.storage import saved

# Runs of these letters are words.
RUN = "[A-Za-zÀ-ÿ]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of every text: ``(doc_id, word)``, with A-Z in small letters.  A null text has none."""
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text_col, F.lit(f"({RUN})"), F.lit(1))).alias("run"))
    small = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", _CAPITALS, _SMALL)).otherwise(F.col("run"))
    return runs.select("doc_id", small.alias("word"))


class Paths:
    """Hashes of any letters within a column of words.  That of a word's first letters is a node of the trie."""

    def __init__(self, words: pa.Array):
        words = words.to_pylist()
        letters = mix(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.begin = np.cumsum(self.length) - self.length
        up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(len(letters), x, np.uint64))) for x in (_BASE, _INVERSE))
        self.sums = np.append(np.uint64(0), np.cumsum(letters * up[:-1]))

    def along(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hash of ``length`` letters from ``start``, the same wherever they stand."""
        total = (self.sums[start + length] - self.sums[start]) * self.down[start]
        return mix(total + mix(length.astype(np.uint64) + np.uint64(1))).view(np.int64)

    def places(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``count`` places of each word from ``first`` on, and the word that each belongs to."""
        word = np.repeat(np.arange(len(count)), count)
        return first[word] + np.arange(len(word)) - (np.cumsum(count) - count)[word], word

    def rest(self, start: np.ndarray, left: np.ndarray) -> pa.Array:
        """For each start, the edges along the ``left`` letters ahead, longest first."""
        bits = np.arange(int(left.max(initial=0)).bit_length())[::-1]
        taken = (left[:, None] >> bits & 1).astype(bool)
        before = left[:, None] >> (bits + 1) << (bits + 1)
        step = np.broadcast_to(1 << bits, taken.shape)[taken]
        edges = self.along((start[:, None] + before)[taken], step)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken.sum(1))).astype(np.int32)), pa.array(edges))


def _keyed(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with the node at which the word ends in the trie, and in that of reversed words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [x.along(x.begin, x.length) for x in map(Paths, (batch.column("word"), batch.column("back")))]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *map(pa.array, ends)], ["word", "n", "ahead", "back"])

    return words.select("word", "n", F.reverse("word").alias("back")).mapInArrow(run, "word string, n long, ahead long, back long")


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges ``(node, along, child, single)`` of the trie of ``words(word)``: from each node along 1, 2, 4, ... letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, step = Paths(batch.column("word")), 1
            while step <= paths.length.max(initial=0):
                at, word = paths.places(paths.begin, np.maximum(paths.length - step + 1, 0))
                begin, size = paths.begin[word], np.full(len(at), step)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (paths.along(begin, at - begin), paths.along(at, size), paths.along(begin, at - begin + step), size == 1)],
                    ["node", "along", "child", "single"])
                step *= 2

    return words.select("word").mapInArrow(run, "node long, along long, child long, single boolean").distinct()


def _starts(words: DataFrame) -> DataFrame:
    """States without an edit: each word at the nodes of its second half.

    ``own`` is the edge of its next letter (null at the end), ``rest`` leads to
    the word's end from here and ``after`` from behind the next letter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = Paths(batch.column("word"))
            half = paths.length // 2
            at, word = paths.places(paths.begin + half, paths.length - half + 1)
            begin = paths.begin[word]
            left = begin + paths.length[word] - at
            more = np.minimum(left, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths.along(begin, paths.length[word])), pa.array(paths.along(begin, at - begin)),
                 pa.array(paths.along(at, more), mask=more == 0), paths.rest(at, left), paths.rest(at + more, left - more)],
                ["word", "node", "own", "rest", "after"])

    return words.select("word").mapInArrow(run, "word long, node long, own long, rest array<long>, after array<long>")


def _late_neighbours(words: DataFrame) -> DataFrame:
    """End nodes ``(a, b)`` of words: b is a with one letter replaced or inserted in its second half.

    Of two words that differ by a replaced letter, only one finds the other.
    """
    edges = saved(trie_edges(words), "trie-edges")
    branches = _starts(words).join(edges.where("single").select("node", "along", "child").hint("merge"), "node").where("own is null or along <> own")
    ways = F.when(F.col("along") > F.col("own"), F.array("rest", "after")).otherwise(F.array("rest"))
    states = branches.select("word", F.col("child").alias("node"), F.explode(ways).alias("rest"))
    ended = []
    while True:
        # All states are read twice, so they are written first.
        ended.append(states.where("size(rest) = 0"))
        ahead = states.where("size(rest) > 0").withColumn("along", F.element_at("rest", 1))
        states = saved(ahead.join(edges.select("node", "along", "child").hint("merge"), ["node", "along"]).select(
            "word", F.col("child").alias("node"), F.slice("rest", 2, F.size("rest")).alias("rest")), "frontier")
        if states.isEmpty():
            break
    found = ended[0]
    for more in ended[1:]:
        found = found.unionByName(more)
    return found.select(F.col("word").alias("a"), F.col("node").alias("b"))


def near_words(words: DataFrame) -> DataFrame:
    """Rows ``(word, n, other, other_n)`` for all distinct ``words(word, n)`` that differ by exactly one letter.

    One letter is inserted, deleted or replaced.  Each pair comes in both directions.
    """
    words = saved(_keyed(words), "words")
    pairs = []
    for end, spelled in (("ahead", F.col("word")), ("back", F.reverse("word"))):
        a, b = (words.select(F.col(end).alias(side), F.struct("word", "n").alias(f"word_{side}")) for side in "ab")
        pairs.append(_late_neighbours(words.select(spelled.alias("word"))).join(b.hint("merge"), "b").join(a.hint("merge"), "a").select("word_a", "word_b"))
    # Hashes only propose; the words themselves decide.
    found = pairs[0].unionByName(pairs[1]).where(F.levenshtein("word_a.word", "word_b.word", 1) == 1)
    ways = F.explode(F.array(F.struct(F.col("word_a").alias("x"), F.col("word_b").alias("y")),
                             F.struct(F.col("word_b").alias("x"), F.col("word_a").alias("y")))).alias("way")
    return found.select(ways).select("way.x.word", "way.x.n", F.col("way.y.word").alias("other"), F.col("way.y.n").alias("other_n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``forms(word, form)``: the last word reached from form to form.  Each round doubles the steps."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(further.hint("merge"), "root", "left"), "roots")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings in ``words(word)``, a row for each occurrence.

    Returns one row for each distinct word with ``least_letters`` letters and
    ``least_count`` occurrences or more: ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``.  ``n`` counts occurrences and ``n_near`` the words
    one letter apart.  The most frequent of these is the word's ``form`` if it
    occurs ``ratio`` times as often as the word (ties: the first in code-point
    order); otherwise ``form`` is null.  ``root`` follows the forms to the last.

    Null words don't count, other columns are ignored, and an empty table gives
    an empty result.
    """
    counts = saved(words.groupBy("word").agg(F.count("*").alias("n")).where(
        (F.length("word") >= least_letters) & (F.col("n") >= least_count)), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= ratio * F.col("n")
    formed = saved(counts.join(near.hint("merge"), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
