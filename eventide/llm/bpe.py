"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, and that encoding has one last token.
A token that ends at a place is that last token if the prefix before it ends in
a token that merging would have left beside it.  Walking back from the end of
the word gives its ids, without replaying merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.pieces import WHITE_SPACE, PieceEncoder, slices, tokenizer_file

# Distance from a character to its form at the end of a word.
_END = 0x1000
_NEVER = 1 << 40
# Pairs of tokens whose fit is remembered, and words whose ids are.
_KEPT_PAIRS = 1_000_000
_KEPT_WORDS = 500_000


class PrefixTable:
    """Encodes words, given as byte-level characters, with the merges of a tokenizer file."""

    def __init__(self, model: dict):
        if model.get("dropout") or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("merge dropout, byte fallback and subword prefixes are not supported")
        suffix = model.get("end_of_word_suffix") or ""
        self.suffixed = bool(suffix)

        def symbols(token: str) -> str:
            if suffix and token.endswith(suffix) and token != suffix:
                token = token[:-len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + _END)
            return token

        ids = {symbols(k): v for k, v in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(symbols, pair.split(" ") if isinstance(pair, str) else pair)
            left, right = ids[a], ids[b]
            self.merges.setdefault((left, right), rank)
            made.setdefault(ids[a + b], (rank, left, right))
            if any(x in made and made[x][0] >= rank for x in (left, right)):
                raise ValueError("a merge uses a token that is only made later")
        # From each token down its edges: the tokens there, each with the rank of the merge that hides it.
        self.starts: dict[int, list[tuple[int, int]]] = {}
        self.ends: dict[int, list[tuple[int, int]]] = {}
        self.size: dict[int, int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for text, token in sorted(ids.items(), key=lambda x: made.get(x[1], (-1,))[0]):
            rank, left, right = made.get(token, (-1, -1, -1))
            if rank < 0:
                if len(text) != 1:
                    continue
                self.starts[token] = self.ends[token] = [(token, _NEVER)]
            elif left in self.starts and right in self.starts and self._fit(left, right, rank):
                self.starts[token] = [(token, _NEVER), (left, rank), *self.starts[left][1:]]
                self.ends[token] = [(token, _NEVER), (right, rank), *self.ends[right][1:]]
            else:  # merging its own text gives other tokens
                continue
            self.size[token] = len(text)
            self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def _fit(self, left: int, right: int, limit: int = _NEVER) -> bool:
        """Whether no merge before ``limit`` joins across the border of two neighbouring tokens."""
        return not any(
            (rank := self.merges.get((a, b), _NEVER)) < hidden_a and rank <= hidden_b and rank < limit
            for a, hidden_a in self.ends[left] for b, hidden_b in self.starts[right])

    def encode(self, word: str) -> list[int]:
        """Ids of one word."""
        if self.suffixed:
            word = word[:-1] + chr(ord(word[-1]) + _END)
        last = [-1] * (len(word) + 1)
        fits = self.fits
        for end, (token, size) in self.automaton.iter(word):
            if last[end + 1] >= 0:  # a prefix has one last token only
                continue
            if begin := end + 1 - size:
                if (before := last[begin]) < 0:
                    continue
                if (fit := fits.get((before, token))) is None:
                    if len(fits) > _KEPT_PAIRS:
                        fits.clear()
                    fit = fits[before, token] = self._fit(before, token)
                if not fit:
                    continue
            last[end + 1] = token
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= self.size[last[at]]
        return out[::-1]


@lru_cache(maxsize=2)
def prefix_encoder(definition: str) -> PieceEncoder:
    """An encoder for a tokenizer file that drops white space, by prefix tables.

    The file's own normalizer and word pattern are applied.  Its special tokens
    are recognised in texts.
    """
    settings = json.loads(definition)
    table = PrefixTable(settings["model"])
    library = Tokenizer.from_str(definition)
    special = {x["content"]: x["id"] for x in settings["added_tokens"]}
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else re.compile("(?!)")
    run = re.compile(f"[^{WHITE_SPACE}]+")

    known_words: dict[str, list[int]] = {}

    def ids_of(word: str) -> list[int]:
        if (ids := known_words.get(word)) is None:
            if len(known_words) > _KEPT_WORDS:
                known_words.clear()
            ids = known_words[word] = table.encode(word)
        return ids

    def words(runs: list[str]) -> list[list[int]]:
        text = library.normalizer.normalize_str(" ".join(runs)) if runs else ""
        if text.count(" ") != max(0, len(runs) - 1):
            return [x for r in runs for x in words([r])] if len(runs) > 1 else [
                [i for w, _ in library.pre_tokenizer.pre_tokenize_str(text) for i in ids_of(w)]]
        out: list[list[int]] = [[] for _ in runs]
        at, end = 0, text.find(" ") % (len(text) + 1)
        for word, (start, _) in library.pre_tokenizer.pre_tokenize_str(text):
            while start > end:
                at, end = at + 1, text.find(" ", end + 1) % (len(text) + 1)
            out[at] += ids_of(word)
        return out

    def encode(pieces: list[str]) -> list[list[int]]:
        parts = [[y for x in run.findall(p) for y in (cut.split(x) if "<" in x or special and cut.search(x) else [x]) if y]
                 for p in pieces]
        runs = list(dict.fromkeys(y for x in parts for y in x if y not in special))
        known = dict(zip(runs, words(runs))) | {k: [v] for k, v in special.items()}
        return [[i for y in x for i in known[y]] for x in parts]

    return PieceEncoder(encode, spaced=False)


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``ids`` (array of int) and ``decoded``, the text that the ids stand for.

    ``definition`` is the text of a tokenizer file without a decoder of its own;
    its tokens are then joined by spaces.  A null, empty or blank text has no
    ids.  Repeated rows stay; other columns are ignored.
    """
    settings = json.loads(definition)
    if settings["decoder"]:
        raise ValueError("only tokenizer files without a decoder are supported")
    tokens = {v: k for k, v in settings["model"]["vocab"].items()} | {
        x["id"]: x["content"] for x in settings["added_tokens"]}
    names = [tokens.get(i, "") for i in range(max(tokens) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encoder = pa.array(names), prefix_encoder(definition)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encoder(part.column(1))
                bounds = pa.array(bounds, pa.int32())
                decoded = pc.binary_join(pa.ListArray.from_arrays(bounds, table.take(pa.array(ids))), " ")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(bounds, pa.array(ids.view("int32"))), decoded],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and SHA-256 of every document's ids, and SHA-256 of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
