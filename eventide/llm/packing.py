"""Pack documents into as few token sequences of fixed length as possible.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than the capacity.  The search for fillings runs on these
counts, whatever the number of documents; Spark then deals the pieces out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.pieces import library_encoder, slices, tokenizer_file
from eventide.llm.storage import saved
from eventide.llm.tokenfiles import ids_crc32

# Fillings tried after the first solution.
SEARCH_STEPS = 3_000
# Pieces of one length that one task ranks, about.
RANKED_ROWS = 500_000


def _fullest(left: np.ndarray, room: int) -> tuple[int, ...]:
    """A way to fill ``room`` well with up to three lengths of which ``left`` has some."""
    if room <= 0:
        return ()
    sizes = np.arange(room + 1)
    fits = np.maximum.accumulate(np.where(left[:room + 1] > 0, sizes, 0))  # longest that fits in each room
    if not fits[room]:
        return ()
    found = (int(fits[room]),)
    have = np.flatnonzero(left[:room + 1] > 0)[::-1]

    def partner(a: np.ndarray, space: np.ndarray) -> np.ndarray:
        """Longest second piece beside ``a``, which needs a second one of its own length."""
        b = fits[np.minimum(space, a)]
        return np.where((b == a) & (left[a] < 2), fits[np.maximum(np.minimum(space, a - 1), 0)], b)

    if found[0] < room:
        b = partner(have, room - have)
        best = int(np.argmax(have + b))
        if b[best] and have[best] + b[best] > found[0]:
            found = (int(have[best]), int(b[best]))
    if sum(found) < room:
        for a in have[:64].tolist():
            left[a] -= 1
            rest = have[(have <= a) & (have < room - a) & (left[have] > 0)]
            if len(rest):
                b = partner(rest, room - a - rest)
                best = int(np.argmax(rest + b))
                if b[best] and a + rest[best] + b[best] > sum(found):
                    found = (a, int(rest[best]), int(b[best]))
            left[a] += 1
            if sum(found) == room:
                break
    return found


def _dominated(left: np.ndarray, filling: tuple[int, ...], spare: int) -> bool:
    """Whether one longer piece that is left could take the place of one or more pieces of ``filling``.

    What it replaces would fit wherever that piece went, so the other filling is at least as good.
    """
    sums = {0: 0}  # sum of some pieces: the fewest pieces that give it
    for k in filling:
        for total, n in list(sums.items()):
            sums[total + k] = min(sums.get(total + k, n + 1), n + 1)
    return any(n and (left[total + (n == 1):total + spare + 1] > 0).any() for total, n in sums.items())


def _fillings(left: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated fillings of ``room`` that leave at most ``most_waste`` of it, longest pieces first.

    Gives None for each dominated one and each dead end, so that a caller can limit the work.
    """

    def extend(filling: tuple[int, ...], space: int) -> Iterator[tuple[int, ...] | None]:
        top = min(space, filling[-1] if filling else space)
        lengths = np.flatnonzero(left[:top + 1] > 0)[::-1].tolist()
        for k in lengths:
            left[k] -= 1
            yield from extend((*filling, k), space - k)
            left[k] += 1
        if not lengths:
            good = space <= most_waste and not _dominated(left, filling, space)
            yield filling if good else None

    left = left.copy()
    yield from extend((), room)


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[int, tuple[int, ...]]]:
    """Pack ``counts`` pieces of each length into few bins: ``(number of bins, lengths in each)``.

    Each bin is completed around the longest piece that is left.  The first run
    takes a full completion every time, which gives the incumbent.  Then the
    search goes back, last decisions first, and tries every undominated
    completion.  It leaves a branch when its waste shows that it can't save a
    bin, and ends at the lower bound or after ``steps`` completions beyond the
    first run.
    """
    total = sum(k * n for k, n in counts.items())
    bound = max(-(-total // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    start = np.zeros(capacity + 1, np.int64)
    for k, n in counts.items():
        start[k] = n
    best, fewest, tried = None, np.inf, 0
    # Open decisions: left pieces, bins and waste so far, the plan as a linked list, and the completions still to try.
    decisions: list[tuple] = []

    def complete(left: np.ndarray, bins: int, waste: int, plan: tuple | None, filling: tuple[int, ...] | None) -> None:
        """Fill bins until no piece is left or no bin can be saved; start with ``filling`` if given."""
        nonlocal best, fewest, tried
        left = left.copy()
        while len(have := np.flatnonzero(left)):
            if bins >= fewest or waste > (fewest - 1) * capacity - total:
                return
            longest = int(have[-1])
            if filling is None:
                before = left.copy()
                left[longest] -= 1
                filling = _fullest(left, capacity - longest)
                decisions.append((before, bins, waste, plan, None))
                left[longest] += 1
            content = (longest, *filling)
            while fill := next(_fillings_rest(left, content, capacity), 0):
                content += (fill,)
            times = min(int(left[k]) // content.count(k) for k in set(content))
            for k in content:
                left[k] -= times
            bins, waste, plan, filling = bins + times, waste + times * (capacity - sum(content)), (plan, times, content), None
            tried += fewest < np.inf
        if bins < fewest:
            fewest, best = bins, plan

    complete(start, 0, 0, None, None)
    while decisions and fewest > bound and tried < steps:
        left, bins, waste, plan, fillings = decisions[-1]
        spare = (fewest - 1) * capacity - total - waste
        if spare < 0:
            decisions.pop()
            continue
        if fillings is None:
            longest = int(np.flatnonzero(left)[-1])
            rest = left.copy()
            rest[longest] -= 1
            fillings = _fillings(rest, capacity - longest, spare)
            decisions[-1] = (left, bins, waste, plan, fillings)
        tried += 1
        filling = next(fillings, False)
        if filling is False:
            decisions.pop()
        elif filling is not None:
            complete(left, bins, waste, plan, filling)
    out = []
    while best:
        best, times, content = best
        out.append((times, content))
    return out[::-1]


def _fillings_rest(left: np.ndarray, content: tuple[int, ...], capacity: int) -> Iterator[int]:
    """Lengths that still fit beside ``content``, longest first."""
    for k in np.flatnonzero(left[:capacity - sum(content) + 1])[::-1].tolist():
        if left[k] > content.count(k):
            yield k


def cut_documents(docs: DataFrame, definition: str, end_id: int, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)``: documents as token ids, cut where too long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(definition)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encode(part.column(1))
                rows: list[list[int]] = [[], [], [], [], []]
                for doc, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    at, end = 0, len(own) % capacity or capacity
                    while at < len(own):
                        for column, x in zip(rows, (doc, -(-at // capacity), at, end - at, ids_crc32(own[at:end]))):
                            column.append(x)
                        at, end = end, end + capacity
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's token ids in sequences of at most ``capacity`` ids.

    ``definition`` is the text of a tokenizer file; ``end_id`` closes each
    document.  A longer document is cut into pieces of ``capacity`` ids, the
    first of which may be shorter.  Returns per piece ``doc_id``, ``piece``,
    ``start`` and ``length`` within the document, ``ids_crc32``,
    ``sequence_id`` and ``offset`` there.  Null and empty texts are pieces of
    one id.  Repeated rows and null ids are documents of their own; other
    columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = saved(cut_documents(docs, definition, end_id, capacity, id_col, text_col), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    rows, sequence = [], 0
    taken = dict.fromkeys(counts, 0)
    for times, content in pack_lengths(counts, capacity):
        at = 0
        for k in content:
            rows.append((k, taken[k] + 1, taken[k] + times, sequence - taken[k] - 1, at))
            taken[k] += times
            at += k
        sequence += times
    # Its size follows the capacity, not the documents.
    places = F.broadcast(spark.createDataFrame(rows, "length long, low long, high long, shift long, offset long"))
    # Number the pieces of each length, in parts that one task can sort.
    parts = max(1, sum(counts.values()) // RANKED_ROWS)
    key = ["length", "part"]
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = pieces.groupBy(*key).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("within", within).join(sizes.select(*key, before.alias("before")), key).withColumn(
        "rank", F.col("before") + F.col("within"))
    return ranked.join(places, (ranked["length"] == places["length"]) & F.col("rank").between(
        F.col("low"), F.col("high"))).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", ranked["length"], "ids_crc32",
        (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
