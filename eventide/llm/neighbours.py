"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Both halves of the vectors are quantised separately, and each pair of centroids
is a cell.  A query visits cells in order of their summed distance until it has
seen a fixed share of all vectors.  Their exact cosines decide.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import saved

# Vectors that the centroids are fitted on: those with the smallest id hashes.
SAMPLE_ROWS = 10_000
CENTROIDS = 32
# Share of all vectors that a query is compared with, at least.
VISITED = 0.5
# Vectors or queries of one cell that one task compares.
BLOCK_ROWS = 4_096


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Cluster centres by Lloyd's method."""
    random = np.random.default_rng(0)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = _distances(points, centres).argmin(1)
        for i in np.unique(own):
            centres[i] = points[own == i].mean(0)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(-1, size)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells by ascending ``first[i] + second[j]``, until their ``counts`` add up to ``enough``.

    A heap holds the border of the visited part: the next cell is always there.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, out, total = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and total < enough:
        _, i, j = heapq.heappop(heap)
        if counts[a[i], b[j]]:
            out.append(int(a[i] * len(b) + b[j]))
            total += counts[a[i], b[j]]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return out


def _nearest(k: int, size: int):
    """Best ``k`` of a block of vectors for each query of a block."""

    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(entries):
            q, e = _matrix(queries["vector"], size), _matrix(entries["vector"], size)
            own, ids = queries["query_id"].to_numpy(), entries["vec_id"].to_numpy()
            lengths = np.sqrt((q ** 2).sum(1)), np.sqrt((e ** 2).sum(1))
            for at in range(0, len(q), 256):
                rough = (q[at:at + 256] / lengths[0][at:at + 256, None]) @ (e / lengths[1][:, None]).T
                rough[own[at:at + 256, None] == ids] = -np.inf
                limit = np.partition(rough, max(0, len(e) - k), axis=1)[:, max(0, len(e) - k)]
                i, j = np.nonzero((rough >= limit[:, None] - 1e-9) & (rough > -np.inf))
                # Equal vectors must have equal scores, so each is summed in the same order.
                score = (q[at + i] * e[j]).sum(1) / (lengths[0][at + i] * lengths[1][j])
                order = np.lexsort((ids[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                rank = np.arange(len(i)) - np.searchsorted(i, i)
                top = rank < k
                for column, x in zip(range(3), (own[at + i], ids[j], score)):
                    out[column] = np.append(out[column], x[top])
        return pa.table({"query_id": out[0], "vec_id": out[1], "score": out[2]})

    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, visited: float = VISITED,
                       centroids: int = CENTROIDS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision.  Ties go to the smaller ``vec_id``.  Rows with the
    query's own id are no candidates.  Rows take no part if their id or vector
    is null, if the vector is zero or has null or non-finite components, or if
    its length isn't the commonest one.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, half = sizes["size"], sizes["size"] // 2
    rows = rows.where(F.size("vector") == size)
    # More equal vectors than are asked for, besides the query itself, never matter.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = rows.withColumn("place", place).where(F.col("place") <= k + 1).select("vec_id", "vector").distinct()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = _unit(_matrix(sample["vector"], size))
    books = [_centroids(x, centroids) for x in (points[:, :half], points[:, half:])]
    del sample, points

    def cells(batches):
        for batch in batches:
            unit = _unit(_matrix(batch.column(1), size))
            own = [_distances(x, b).argmin(1) for x, b in zip((unit[:, :half], unit[:, half:]), books)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((own[0] * len(books[1]) + own[1]).astype(np.int32))], ["vec_id", "vector", "cell"])

    entries = saved(entries.mapInArrow(cells, "vec_id long, vector array<double>, cell int"), "cells")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most a row per pair of centroids
        counts[divmod(cell, len(books[1]))] = n
    enough = max(k + 1, int(np.ceil(visited * counts.sum())))

    def probes(batches):
        for batch in batches:
            unit = _unit(_matrix(batch.column(1), size))
            first, second = (_distances(x, b) for x, b in zip((unit[:, :half], unit[:, half:]), books))
            found = [visited_cells(a, b, counts, enough) for a, b in zip(first, second)]
            place = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            cell = pa.array([c for x in found for c in x], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(place), batch.column(1).take(place), cell],
                                             ["query_id", "vector", "cell"])

    queries = rows.where(is_query).distinct().mapInArrow(probes, "query_id long, vector array<double>, cell int")
    asked = saved(queries, "probes")
    probed = {r[0]: r[1] for r in asked.groupBy("cell").count().collect()}
    blocks = spark.createDataFrame(pd.DataFrame(
        [(c, -(-int(counts.flat[c]) // BLOCK_ROWS), -(-n // BLOCK_ROWS)) for c, n in probed.items()],
        columns=["cell", "entry_blocks", "query_blocks"]), "cell int, entry_blocks long, query_blocks long")

    def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its kind, once for each block of the other kind."""
        return table.join(F.broadcast(blocks), "cell").select(
            key, "vector", "cell", F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other))

    on = ["cell", "entry", "query"]
    found = (dealt(asked, "query_id", "query", "entry").groupBy(*on)
             .cogroup(dealt(entries, "vec_id", "entry", "query").groupBy(*on))
             .applyInArrow(_nearest(k, size), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
