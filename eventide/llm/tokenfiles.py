"""Token-id files: frequency-ranked ids in one to four bytes each.

A file is a Parquet file whose rows are blocks.  In each block, the ids that
occur are ranked by frequency, so that the commonest take one byte.  Two
control bits per id say how many bytes it takes.  They are stored apart from
the data bytes, so a reader decodes a block by table lookup, without a loop.
Blocks are self-contained: counting covers every id, and no pass over the
whole corpus has to come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.pieces import library_encoder, slices, tokenizer_file
from eventide.operators.joins import broadcast_if_small
from eventide.session import fresh_dir

# ``shard`` and ``block`` give the order of blocks; ``ids`` has the id of each rank.
BLOCK = ("shard int, block int, n_ids long, doc_ids array<long>, sizes array<long>, "
         "ids binary, control binary, data binary")

# Smaller ids are counted in a table, which takes no sorting.
VOCABULARY = 1 << 22

# For each control byte, which of the 4 x 4 bytes of four ids are stored.
_STORED = np.array([[k < (c >> 2 * i & 3) + 1 for i in range(4) for k in range(4)] for c in range(256)])


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by rank, control bytes and data bytes of a sequence of 32-bit ids."""
    if ids.max(initial=0) < VOCABULARY:
        table = np.bincount(ids)
        values = np.flatnonzero(table)
        count, place = table[values], (np.cumsum(table > 0) - 1)[ids]
    else:
        values, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    ranks = rank[place]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        codes[:len(ids)] += ranks >= limit
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    data = ranks.astype("<u4").view(np.uint8)[_STORED[control].ravel()[:4 * len(ids)]]
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ids: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The sequence of ``n`` ids that :func:`encode_ids` wrote."""
    out = np.zeros(4 * n, np.uint8)
    out[_STORED[np.frombuffer(control, np.uint8)].ravel()[:4 * n]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids, "<u4")[out.view("<u4")]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, block_ids: int = 2_000_000,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id``, and write the ids to ``path`` in ascending order of ``doc_id``.

    ``definition`` is the text of a tokenizer file.  Null and empty texts have
    the end id only.  Rows with the same id, or none, are separate documents;
    null ids come first.  A block is closed once it has ``block_ids`` ids.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = library_encoder(definition), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            doc_ids = [x for part in held for x in part[0].to_pylist()]
            sizes, ids = (np.concatenate([part[i] for part in held]) for i in (1, 2))
            held.clear()
            columns = [shard, block, len(ids), doc_ids, sizes.tolist(), *encode_ids(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *3 * [pa.binary()]]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(columns, types)],
                ["shard", "block", "n_ids", "doc_ids", "sizes", "ids", "control", "data"])

        for batch in batches:
            for part in slices(batch):
                ids, bounds = encode(part.column(1))
                held.append((part.column(0), np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id)))
                if sum(len(x[2]) for x in held) >= block_ids:
                    yield close()
                    block += 1
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The text's hash lets many rows of one id spread over partitions.
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, columns: str, derive: Callable[[np.ndarray], object]) -> DataFrame:
    """Rows ``(doc_id, start, n_tokens, <columns>)``, one for each document in the files at ``path``.

    ``start`` is the number of ids before the document.  ``derive`` gets its ids
    as an array and returns the value of the one column that ``columns`` declares.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["ids"], row["control"], row["data"], row["n_ids"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k]] * len(ends), pa.int32()) for k in ("shard", "block")]
                    + [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["sizes"], pa.int64()),
                       pa.array([derive(ids[a:b]) for a, b in zip(starts, ends)])],
                    ["shard", "block", "doc_id", "at", "n_tokens", columns.split()[0]])

    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    places = (blocks.select("shard", "block", "n_ids", inside.alias("inside"))
              .join(shards.select("shard", before.alias("before")), "shard")
              .select("shard", "block", (F.col("before") + F.col("inside")).alias("begin")))
    found = blocks.mapInArrow(run, f"shard int, block int, doc_id long, at long, n_tokens long, {columns}")
    return found.join(broadcast_if_small(places), ["shard", "block"]).select(
        "doc_id", (F.col("begin") + F.col("at")).alias("start"), "n_tokens", columns.split()[0])


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and list where each one lies, from the files."""
    path = fresh_dir(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_token_files(spark, path, "ids_crc32 long", ids_crc32)
