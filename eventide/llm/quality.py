"""Document quality from text statistics, by gradient-boosted trees on histograms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.annotate import annotate
from eventide.llm.pieces import slices
from eventide.llm.shingles import word_hashes

# At most so many labelled documents are used for training: those with the smallest id hashes.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2

# Bytes counted together: each string is a group; then capitals, small letters, digits, others.
_GROUPS = ["\n", " \t\r", ".", ",", "!", "?", "|", "$%&*#@^~", "<>{}[]=\\/_"]


def _byte_groups() -> np.ndarray:
    group = np.full(256, len(_GROUPS) + 3)
    for i, span in enumerate(((65, 91), (97, 123), (48, 58))):
        group[span[0]:span[1]] = len(_GROUPS) + i
    for i, text in enumerate(_GROUPS):
        group[list(text.encode())] = i
    group[128:] = len(_GROUPS) + 4
    return group


_MEMBERS = np.eye(len(_GROUPS) + 5)[_byte_groups()]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: length, words, shares of kinds of bytes, repetition."""
    words, bounds = word_hashes(texts)
    out = np.zeros((len(texts), 6 + _MEMBERS.shape[1]), np.float32)
    for i, (text, a, b) in enumerate(zip(texts, bounds[:-1], bounds[1:])):
        data, own = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8), words[a:b]
        if not len(own):
            continue
        count = np.zeros(256)
        for at in range(0, len(data), 1 << 20):
            count += np.bincount(data[at:at + (1 << 20)], minlength=256)
        ordered = np.sort(own)
        pairs = np.sort(own[1:] * np.uint64(3) + own[:-1])
        out[i, :6] = (np.log(len(data)), np.log(len(own)), len(data) / len(own), np.mean(own[1:] == own[:-1]) if b - a > 1 else 0,
                      np.mean(ordered[1:] == ordered[:-1]) if b - a > 1 else 0,
                      np.mean(pairs[1:] == pairs[:-1]) if b - a > 2 else 0)
        out[i, 6:] = count @ _MEMBERS / len(data)
    return out


@dataclass
class Forest:
    """Complete binary trees in arrays: ``feature`` and ``limit`` by (tree, inner node), ``value`` by (tree, leaf)."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1.  All rows go down a tree together, a level at a time."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit a forest.  Without rows every score is 0.5; with one label only, nearly that label."""
    n, inner = len(rows), 2 ** DEPTH - 1
    base = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    forest = Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if n == 0 or labels.min() == labels.max():
        return forest
    features = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(rows.dtype).T
    bins = np.stack([np.searchsorted(c, rows[:, i]) for i, c in enumerate(cuts)], 1)
    cell = bins + np.arange(features) * BINS
    total, trees = np.full(n, base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node, feature, limit = np.zeros(n, np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * features * BINS + cell).ravel()
            g, h = (np.bincount(at, np.repeat(x, features), width * features * BINS).reshape(width, features, BINS).cumsum(2)
                    for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-6
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[first:first + width] = f
            limit[first:first + width] = np.where(split, cuts[f, b], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > limit[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += value[leaf]
        trees.append((feature, limit, value))
    return Forest(base, *(np.stack(x) for x in zip(*trees)))


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Fit on labelled documents: ``labels(doc_id, quality)``.

    Null ids and labels are left out.  Several labels of one document count by
    their mean.  At most ``rows`` documents are used.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.round(F.avg("quality")).alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array([x.tobytes() for x in text_statistics(part.column(0))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(1), found], ["quality", "row"])

    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality").mapInArrow(
        run, "quality double, row binary").collect()
    # Arrival order varies; the result must not.
    found = sorted((x["row"], x["quality"]) for x in found)
    return train(np.frombuffer(b"".join(x[0] for x in found), np.float32).reshape(len(found), -1) if found
                 else np.zeros((0, 1), np.float32), np.array([x[1] for x in found]))


def score_quality(docs: DataFrame, forest: Forest, keep_text: bool = False) -> DataFrame:
    """``docs``, without ``text`` unless it is kept, and ``score``: the chance that the text is good.

    Null, empty and blank texts are scored alike.  A column named ``score`` is replaced.
    """
    return annotate(docs, "score double", lambda x: [pa.array(forest.scores(text_statistics(x)))], keep_text)


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of a number's text, modulo ``divisor``: splits documents for training and testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, train_on_labels(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
