"""Align the tokens that two tokenizers make of the same texts.

A text is encoded with a space before it.  Wherever a token of both sides ends,
a group of tokens closes.  Tokens whose byte ranges overlap are linked.

Long texts are cut into chunks, each of which is a fragment: the text before
its first safe cut (open prefix), the groups closed between its safe cuts, and
the text after the last one (open suffix).  A safe cut is a single space, where
tokens of both sides end.  Joining two fragments closes what lies between them
and is associative, so a tree of Spark tasks joins the fragments of a text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.pieces import PieceEncoder, slices, tokenizer_file
from eventide.llm.storage import saved

# Code points of a chunk; shorter texts are aligned at once.
CHUNK_CHARS = 1 << 16
# Fragments that one task joins at a time.
FAN_IN = 8
# Bytes of text aligned at once, unless one text alone is longer.
ALIGNED_BYTES = 1 << 20
# Distinct pieces of text whose ids each Python worker remembers.
KEPT_PIECES = 250_000
# At most so many id pairs are broadcast: those that make up more than their share of all rows.
FREQUENT_PAIRS = 200_000

LINKS = "links array<struct<a: int, b: int, n: int>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


class TokenBytes:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(x) for x in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.length[ids]
        end = np.cumsum(size)
        return self.data[np.repeat(self.start[ids] - end + size, size) + np.arange(end[-1] if len(end) else 0)]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in prints]
    return {chr(x): x for x in prints} | {chr(256 + i): x for i, x in enumerate(others)}


class TokenPair:
    """Two tokenizers that encode texts together: each distinct piece of text is looked up once for both.

    Texts come with the space put before them.  ``definition`` describes a
    byte-level tokenizer of the tokenizers library, for which strings of special
    tokens are plain text; ``model`` is a sentencepiece model, which itself puts
    a space before a text.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        first.no_truncation()
        first.no_padding()
        first.encode_special_tokens = True
        letters = _byte_letters()
        entries = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
        self.a = TokenBytes([bytes(letters[c] for c in x) if all(c in letters for c in x) else b"" for x in entries])
        self.b = TokenBytes([bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(map(second.id_to_piece, range(second.get_piece_size())))])
        split, space = len(entries), second.piece_to_id("▁")

        def encode(texts: list[str]) -> list[list[int]]:
            """Ids of both: those of the second are raised by the size of the first one's vocabulary."""
            ids = [x.ids for x in first.encode_batch_fast(texts, add_special_tokens=False)]
            # The model doesn't put a space before an empty text.
            others = [more or ([space] if x else []) for more, x in zip(second.encode([x[1:] for x in texts], num_threads=1), texts)]
            return [x + [i + split for i in more] for x, more in zip(ids, others)]

        self.split, self.encoder = split, PieceEncoder(encode, True, kept=KEPT_PIECES)

    def encode(self, texts: pa.Array, whole: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and their bounds by text, for both tokenizers.  ``whole`` suits few short texts."""
        if whole:
            ids, sizes = self.encoder.direct(texts.to_pylist())
            bounds = np.append(0, np.cumsum(sizes))
        else:
            ids, bounds = self.encoder(texts)
        first = ids < self.split
        before = np.append(0, np.cumsum(first))[bounds]
        return [(ids[first], before), (ids[~first] - np.uint32(self.split), bounds - before)]


@lru_cache(maxsize=1)
def token_pair(definition: str, model: bytes) -> TokenPair:
    """The pair that a Python worker keeps."""
    return TokenPair(definition, model)


@dataclass
class Aligned:
    """Counts by text, groups as text, and the distinct linked id pairs of each text with their occurrences."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    links: pa.Array


def _text_bytes(texts: pa.Array) -> np.ndarray:
    """All texts' bytes, one text after the other."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.zeros(0, np.uint8)


def _ends(bounds: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Bounds of the parts after those not to keep have become empty."""
    return np.concatenate([[0], np.cumsum(np.diff(bounds) * keep)])


def align(texts: pa.Array, pair: TokenPair, whole: bool = False) -> Aligned:
    """Align texts, each of which starts with the space put before it, or is empty.

    A text that either tokenizer doesn't reproduce byte by byte has no tokens.
    """
    texts = texts.cast(pa.large_string())
    size = pc.binary_length(texts).to_numpy()
    sides, good, a, b = pair.encode(texts, whole), np.ones(len(texts), bool), pair.a, pair.b
    for side, (ids, bounds) in zip((a, b), sides):
        good &= np.diff(np.append(0, np.cumsum(side.length[ids]))[bounds]) == size
    while True:
        # Bad texts lose their tokens; the others' bytes must then equal the texts'.
        kept = []
        for ids, bounds in sides:
            kept.append((ids[np.repeat(good, np.diff(bounds))], _ends(bounds, good)))
        place = np.concatenate([[0], np.cumsum(size * good)])
        data = _text_bytes(texts.filter(pa.array(good)))
        wrong = [np.flatnonzero(side.joined(ids) != data) for side, (ids, _) in zip((a, b), kept)]
        wrong = np.concatenate(wrong)
        if not len(wrong):
            break
        good[np.searchsorted(place, wrong, "right") - 1] = False
    (ids_a, bounds_a), (ids_b, bounds_b) = kept
    end_a, end_b = np.cumsum(a.length[ids_a]), np.cumsum(b.length[ids_b])

    # How many tokens of b end up to each byte.
    passed = np.zeros(len(data) + 1, np.int32)
    passed[end_b] = 1
    closes_a = passed[end_a] == 1
    np.cumsum(passed, out=passed)
    closes_b = np.zeros(len(ids_b), bool)
    closes_b[passed[end_a[closes_a]] - 1] = True

    # Links: from the token of b that holds a's first byte to the one that holds its last.
    first, last = passed[end_a - a.length[ids_a]], passed[end_a - 1]
    count = last - first + 1
    at = np.cumsum(count)
    n_links = int(at[-1]) if len(at) else 0
    left = np.repeat(ids_a, count).astype(np.uint64)
    right = ids_b[np.repeat(first - at + count, count) + np.arange(n_links)].astype(np.uint64)
    per_text = np.diff(np.concatenate([[0], at])[bounds_a])
    width_a, width_b = np.uint64(len(a.length)), np.uint64(len(b.length))
    code = (np.repeat(np.arange(len(texts), dtype=np.uint64), per_text) * width_a + left) * width_b + right
    code.sort()
    new = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[:len(code)])
    code, times = code[new], np.diff(np.append(new, len(code)))
    text, code = code // (width_a * width_b), code % (width_a * width_b)
    links = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (code // width_b, code % width_b, times)],
                                   fields=list(_LINK)))
    groups = np.diff(np.concatenate([[0], np.cumsum(closes_a)])[bounds_a])
    return Aligned(np.diff(bounds_a), np.diff(bounds_b), groups,
                   _written(ids_a, ids_b, closes_a, closes_b, bounds_a + bounds_b), links)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray,
             bounds: np.ndarray) -> list[bytes]:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    if not len(ids_a):
        return [b""] * (len(bounds) - 1)
    ends_a, ends_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    # In each group, the tokens of a come first.
    place_a = np.arange(len(ids_a)) + np.append(0, ends_b)[group_a]
    place_b = np.arange(len(ids_b)) + ends_a[group_b]
    ids, mark = np.zeros(len(ids_a) + len(ids_b), np.uint32), np.zeros(len(ids_a) + len(ids_b), np.int8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a], mark[place_b] = closes_a, 2 * closes_b
    marks = pa.DictionaryArray.from_arrays(pa.array(mark), pa.array([",", "|", ";"])).dictionary_decode()
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
    offsets, data = np.frombuffer(written.buffers()[1], np.int32), written.buffers()[2]
    starts = offsets[bounds]
    return [data[x:max(x, y - 1)].to_pybytes() for x, y in zip(starts[:-1].tolist(), starts[1:].tolist())]


@dataclass
class Fragment:
    """Part of a text.  Without a safe cut, all of it is ``head`` and ``tail`` is None."""

    head: str
    tail: str | None = None
    good: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    links: dict[tuple[int, int], int] | None = None


def cut(text: str) -> Fragment:
    """The fragment of a chunk, with nothing closed yet: what lies between its safe cuts is closed by :func:`join`."""
    found = _SAFE_CUT.search(text)
    return Fragment(text) if found is None else Fragment(text[:found.start()], text[found.start():])


def _closed(left: Fragment, text: str, right: Fragment, pair: TokenPair) -> Fragment:
    """``left`` and ``right`` with ``text``, which lies between safe cuts, as closed groups between them."""
    done = align(pa.array([text]), pair, whole=True)
    good = left.good and right.good and (not text or int(done.n_a[0]) > 0)
    links = dict(left.links or {})
    for more in ({(x["a"], x["b"]): x["n"] for x in done.links[0].as_py()}, right.links or {}):
        for pair, n in more.items():
            links[pair] = links.get(pair, 0) + n
    return Fragment(left.head, right.tail, good, left.n_a + int(done.n_a[0]) + right.n_a,
                    left.n_b + int(done.n_b[0]) + right.n_b, left.n_groups + int(done.n_groups[0]) + right.n_groups,
                    b";".join(x for x in (left.groups, done.groups[0], right.groups) if x), links)


def join(left: Fragment, right: Fragment, pair: TokenPair) -> Fragment:
    """The fragment of two neighbours.  The order in which fragments are joined doesn't matter."""
    if left.tail is None:
        return replace(right, head=left.head + right.head)
    if right.tail is None:
        return replace(left, tail=left.tail + right.head)
    return _closed(left, left.tail + right.head, right, pair)


_FRAGMENT = f"head string, tail string, good boolean, n_a long, n_b long, n_groups long, groups binary, {LINKS}"


def _row(x: Fragment) -> list:
    links = None if x.links is None else [{"a": a, "b": b, "n": n} for (a, b), n in x.links.items()]
    return [x.head, x.tail, x.good, x.n_a, x.n_b, x.n_groups, x.groups, links]


def _fragment(x) -> Fragment:
    links = None if x.links is None else {(y["a"], y["b"]): y["n"] for y in x.links}
    return Fragment(x.head, x.tail, x.good, x.n_a, x.n_b, x.n_groups, x.groups, links)


def _long_texts(texts: DataFrame, chunk_chars: int, definition: str, model: bytes) -> DataFrame:
    """``(key, n_a, n_b, n_groups, groups_sha256, links)`` of each row ``(key, text)``, joined from chunks by a tree."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                text = " " + text.as_py()
                parts = [text[i:i + chunk_chars] for i in range(0, len(text), chunk_chars)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(parts)), pa.array(range(len(parts)), pa.int64()), pa.array(parts)], ["key", "at", "part"])

    most = texts.agg(F.max(F.length("text"))).first()[0] or 0

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(definition, model)
        for batch in batches:
            parts, closed = [], []
            for at, text in zip(batch.column("at").to_pylist(), batch.column("part").to_pylist()):
                # The space put before the whole text is a safe cut, though nothing stands before it.
                part = cut(text) if at else Fragment("", text)
                last = max((x.start() for x in _SAFE_CUT.finditer(part.tail or "")), default=0)
                closed.append((part.tail or "")[:last])
                parts.append((part.head, part.tail and part.tail[last:]))
            done = align(pa.array(closed, pa.string()), pair)
            good = [n > 0 or not x for n, x in zip(done.n_a.tolist(), closed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("at"), *(pa.array([x[i] for x in parts], pa.string()) for i in (0, 1)), pa.array(good, pa.bool_()),
                 *map(pa.array, (done.n_a, done.n_b, done.n_groups)), pa.array(done.groups, pa.binary()), done.links], names)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pair = token_pair(definition, model)
        rows = rows.sort_values("at")
        done = reduce(lambda x, y: join(x, y, pair), map(_fragment, rows.itertuples()))
        return pd.DataFrame([[rows["key"].iat[0], rows["at"].iat[0] // FAN_IN, *_row(done)]], columns=names)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(definition, model)
        for batch in batches:
            for row in batch.to_pandas().itertuples():
                x = _fragment(row)
                x = _closed(x, x.tail, Fragment(""), pair)
                if not x.good:
                    x = Fragment("", links={})
                sha = hashlib.sha256(x.groups).hexdigest() if x.n_a else ""
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.key], pa.string()), *(pa.array([n], pa.int64()) for n in (x.n_a, x.n_b, x.n_groups)),
                     pa.array([sha]), pa.array([_row(x)[-1]], pa.list_(_LINK))],
                    ["key", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    names = ["key", "at", "head", "tail", "good", "n_a", "n_b", "n_groups", "groups", "links"]
    declared = f"key string, at long, {_FRAGMENT}"
    parts = texts.mapInArrow(chunks, "key string, at long, part string").repartition("key", "at").mapInArrow(first, declared)
    left = most // chunk_chars + 1
    while left > 1:
        parts = parts.groupBy("key", F.floor(F.col("at") / FAN_IN)).applyInPandas(merge, declared)
        left = -(-left // FAN_IN)
    return parts.mapInArrow(close, f"key string, n_a long, n_b long, n_groups long, groups_sha256 string, {LINKS}")


def align_documents(docs: DataFrame, definition: str, model: bytes, chunk_chars: int = CHUNK_CHARS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text: those of a byte-level tokenizer with those of a sentencepiece model.

    Returns one row per input row: ``doc_id``, tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``groups_sha256`` and ``links``: distinct linked id pairs with
    their occurrences.  Null and empty texts have no tokens, nor do texts that a
    tokenizer doesn't reproduce.  Rows with equal or null ids are separate
    documents.  Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(definition, model)
        for batch in batches:
            for part in slices(batch, limit=ALIGNED_BYTES):
                text = pc.fill_null(part.column("text"), "")
                text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
                done = align(text, pair)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (done.n_a, done.n_b, done.n_groups)),
                     pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in done.groups]), done.links],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(
        run, f"doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, {LINKS}")
    # Copies of a long text are aligned once.
    keyed = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    done = _long_texts(keyed.select("key", "text").dropDuplicates(["key"]), chunk_chars, definition, model)
    return short.unionByName(keyed.select("doc_id", "key").join(done, "key").drop("key"))


def link_statistics(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links`` but with sums over them.

    An id pair's count is the number of rows that hold it linked.  Per row,
    ``n_links`` counts linked token pairs, ``n_best`` those whose count is the
    largest of their first id, and ``count_sum`` adds up their counts.
    """
    # Ids of rows in a written table stay the same when a lost task runs again.
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.a", "link.b", "link.n")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    counts = saved(counts.withColumn("best", best.cast("long")), "pair-counts")
    # No more than FREQUENT_PAIRS pairs can each hold at least that part of all rows. They are
    # broadcast, so that no task gets all rows of a common pair; the others are shuffled.
    frequent = F.col("count") * FREQUENT_PAIRS >= (counts.agg(F.sum("count")).first()[0] or 0)
    common = links.join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    sums = [F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best")).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    rare = common.where("count is null").select("row", "a", "b", "n").join(counts.where(~frequent), ["a", "b"])
    parts = common.where("count is not null").groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    names = ["n_links", "n_best", "count_sum"]
    total = parts.groupBy("row").agg(*[F.sum(x).alias(x) for x in names])
    return aligned.drop("links").join(total, "row", "left").drop("row").fillna(0, names)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document's byte-level tokens with its sentencepiece tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    return link_statistics(align_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), model))
