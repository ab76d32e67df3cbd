"""Exact Jaccard join of documents on word shingles, by partitioning the universe.

Two sets of sizes a and b with Jaccard similarity t or more differ in at most
``(1 - t) / (1 + t) * (a + b)`` elements.  Shingle hashes are dealt into more
segments than that, separately for each band of set sizes.  Some segment then
agrees in both sets, or differs by one element if half as many segments are
used and each is also indexed with any one element left out.  The cheaper of
the two is chosen for each band from the number of documents in it.  Sets that
share an indexed segment are candidates, and candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shingles import mix, set_keys, shingle_hashes
from eventide.llm.storage import saved
from eventide.operators.joins import broadcast_if_small

# Ratio of the largest to the smallest set size within a band.
BAND_RATIO = 1.5
# Segments with fewer elements say little; others are indexed in their place.
STRONG = 3
# Smaller segments, on average, match too often by shared passages: deletions then allow larger ones.
LEAST_LOAD = 5
# Assumed chance that a shingle of one document occurs in an unrelated one.
COMMON = 0.05
# Shingles that one comparison task holds on either side.
BLOCK_SHINGLES = 1_000_000
# Largest number of candidate documents whose ids are broadcast.
BROADCAST_IDS = 500_000


class Bands:
    """Size bands and how each one is indexed, for a similarity of ``percent`` / 100.

    ``counts`` has the number of documents by the binary logarithm of their set size.
    """

    def __init__(self, percent: int, counts: dict[int, int]):
        self.percent = percent
        self.edges, self.plans = [1], []
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * BAND_RATIO)))
        for low, end in zip(self.edges, self.edges[1:]):
            differ = self.most_different(end - 1, end - 1)
            near = sum(counts.get(k, 0) for k in range(low.bit_length() - 1, end.bit_length()))
            self.plans.append(min((self._plan(end - 1, differ, deletions, near) for deletions in (0, 1)))[1:])

    def most_different(self, size: int, most: int) -> int:
        """Most elements in which a set of ``size`` differs from a similar one of up to ``most``."""
        partner = min(most, size * 100 // self.percent)
        return (100 - self.percent) * (size + partner) // (100 + self.percent)

    @staticmethod
    def _plan(size: int, differ: int, deletions: int, near: int) -> tuple[float, int, int]:
        """Cost per document (entries and expected false candidates), deletions, segments."""
        need = (differ + 1 + deletions) // (1 + deletions)
        segments = need + (need + 7) // 8 if need > 1 else 1
        load = size / segments
        if need > 1 and not deletions and load < LEAST_LOAD:
            return math.inf, deletions, segments
        chance = math.exp(-load * (1 - COMMON)) - sum(
            math.exp(-load) * (load * COMMON) ** k / math.factorial(k) for k in range(STRONG))
        return segments + deletions * size + near * segments * max(chance, 0.0), deletions, segments

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Index entries of a set: any two similar, different sets share one at least.

        Segments are taken in order until enough strong ones are covered.  In
        the shorter of two such runs, one strong segment must agree.  A set
        without enough strong segments enters all it has.
        """
        size, out = len(hashes), []
        band = int(np.searchsorted(self.edges, size, "right")) - 1
        mixed = mix(hashes)
        for k in (band, band + 1):
            if size * 100 // self.percent < self.edges[k] or not (
                    differ := self.most_different(size, self.edges[k + 1] - 1)):
                continue
            deletions, segments = self.plans[k]
            segment = (hashes >> np.uint64(7)) % np.uint64(segments)
            segment = segment.astype(np.int64)
            load = np.bincount(segment, minlength=segments)
            total = mix(np.arange(segments, dtype=np.uint64) + np.uint64(k << 40))
            np.add.at(total, segment, mixed)
            strong = np.cumsum(load >= STRONG)
            need = (differ + 1 + deletions) // (1 + deletions)
            if strong[-1] >= need:
                end = int(np.searchsorted(strong, need)) + 1
                out.append(total[:end][load[:end] >= STRONG - deletions])
                part = (segment < end) & (load[segment] >= STRONG)
            else:
                out.append(total)
                part = slice(None)
            if deletions:
                out.append(total[segment[part]] - mixed[part])
        # 48 bits tell entries apart well enough for candidates, and compress better.
        return (mix(np.concatenate(out)) >> np.uint64(16)).view(np.int64) if out else np.zeros(0, np.int64)


def _merge(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with ``side``, only pairs across both sides.

    A pair already connected isn't compared again.  The parity of 2,048 hash
    buckets gives a lower bound of the difference, which spares most others.
    """
    n = len(sets)
    size = np.array([len(x) for x in sets])
    parity = np.zeros((n, 32), np.uint64)
    for i, x in enumerate(sets):
        odd = np.bincount((x & np.uint64(2047)).astype(np.int64), minlength=2048).astype(np.uint8) & 1
        parity[i] = np.packbits(odd).view(np.uint64)
    root, links = np.arange(n), []
    for i in range(n - 1):
        a, b = size[i], size[i + 1:]
        ok = (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (root[i + 1:] != root[i])
        if side is not None:
            ok &= side[i + 1:] != side[i]
        near = i + 1 + np.flatnonzero(ok)
        if not len(near):
            continue
        apart = np.bitwise_count(parity[near] ^ parity[i]).sum(1)
        for j in near[apart * (100 + percent) <= (100 - percent) * (a + size[near])]:
            if root[i] == root[j]:
                continue
            both = np.searchsorted(sets[i], sets[j])
            both = int((sets[i][np.minimum(both, a - 1)] == sets[j]).sum())
            if 100 * both >= percent * (a + size[j] - both):
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def _compare(percent: int):
    """Verify the candidates of one task: groups in full, or two blocks of a large one."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.drop_duplicates(["grp", "node"]).groupby("grp", sort=False):
            nodes = group["node"].to_numpy()
            side = group["block"].to_numpy()
            across = len(nodes) > 1 and group["first"].iat[0] != group["second"].iat[0]
            sets = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
            found += [(nodes[i], nodes[j]) for i, j in _merge(sets, percent, side if across else None)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def shingle_sets(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, hash of the text, number of distinct shingles, key of their set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = shingle_hashes(batch.column(2), words)
            size = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size), pa.array(set_keys(hashes, bounds), mask=size == 0)],
                ["doc_id", "text_hash", "n_shingles", "node"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, node long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links), ``text_hash`` and
    ``root`` (a key of the component, null for texts without words).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated ids are separate documents; a null id takes part, but is never the
    component's id unless no other exists.  Other columns of ``docs`` are
    ignored.  An empty table gives an empty result.
    """
    sets = saved(shingle_sets(docs, words, id_col, text_col), "shingle-sets")
    sized = sets.where("n_shingles > 0")
    counts = {int(r[0]): r[1] for r in sized.groupBy(F.floor(F.log2("n_shingles")).alias("k")).count().collect()}
    bands = Bands(percent, counts)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = shingle_hashes(batch.column(0), words)
            keys = [bands.entries(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            nodes = np.repeat(set_keys(hashes, bounds), [len(x) for x in keys])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *keys])), pa.array(nodes)], ["entry", "node"])

    text = docs.select(F.col(text_col).alias("text"))
    # Copies have equal sets, thus equal rows here: those of a group of copies shrink to one.
    entries = text.mapInArrow(index, "entry long, node long")
    first = F.first("node").over(Window.partitionBy("entry").orderBy("node"))
    shared = entries.select("node", first.alias("hub")).where("node <> hub").distinct()
    groups = connected_components(shared.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = _verified(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                      sized, groups, words, percent)
    roots = connected_components(links)
    nodes = sized.groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = nodes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("node", "root", "component_id")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "root")


def _verified(docs: DataFrame, sized: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` between sets of the same candidate group that are truly similar.

    Groups too large for one task are cut into blocks, and each pair of blocks
    is a task of its own.  Tasks return only as many links as connect their sets.
    """
    members = groups.select("node", F.col("root").alias("grp")).unionByName(
        groups.select(F.col("root").alias("node"), F.col("root").alias("grp")).distinct())
    # One text stands for all with its set. Its hash finds it even without an id.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    one = sized.groupBy("node").agg(first.alias("one"), F.min("n_shingles").alias("n_shingles"))
    members = saved(members.join(one, "node").select(
        "node", "grp", "n_shingles", "one.doc_id", "one.text_hash"), "candidates")
    total = members.groupBy("grp").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    members = members.join(total, "grp").select(
        "doc_id", "text_hash", "node", "grp", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            # Rows that repeat id and text bring in the same set.
            new = [x not in seen and not seen.add(x) for x in batch.column("node").to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            hashes, bounds = shingle_hashes(batch.column("text"), words)
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "grp", "blocks", "block")), sets],
                ["node", "grp", "blocks", "block", "hashes"])

    found = docs["doc_id"].eqNullSafe(members["doc_id"]) & (F.xxhash64(docs["text"]) == members["text_hash"])
    sets = docs.join(broadcast_if_small(members, BROADCAST_IDS), found).select(
        "text", "node", "grp", "blocks", "block").mapInArrow(
        fetch, "node long, grp long, blocks int, block int, hashes binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    # Small groups share tasks; a large one has a task for each pair of blocks.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("grp"), F.lit(4096))).otherwise(F.col("grp"))
    return pairs.withColumn("task", task).groupBy("task", "first", "second").applyInPandas(_compare(percent), "a long, b long")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs(doc_id, text, ...)`` without near copies: of each group, the one with the smallest doc_id.

    Texts without words are all kept.  Rows that repeat id and text are copies too.
    """
    grouped = similar_documents(docs, words, percent).where("root is not null").groupBy("root", "doc_id", "text_hash").count()
    grouped = saved(grouped, "grouped")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = grouped.groupBy("root").agg(F.min(place).alias("first"), F.sum("count").alias("size")).where("size > 1")
    copies = grouped.join(first, "root").withColumn("kept", place == F.col("first")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept", "count").where("not kept or count > 1")
    copies = saved(copies, "copies")

    def matched(rows: DataFrame, how: str) -> DataFrame:
        rows = broadcast_if_small(rows.select("_id", "_hash"), BROADCAST_IDS)
        return docs.join(rows, docs["doc_id"].eqNullSafe(rows["_id"]) & (F.xxhash64(docs["text"]) == rows["_hash"]), how)

    return matched(copies, "left_anti").unionByName(
        matched(copies.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 or more on four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id")
