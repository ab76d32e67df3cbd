"""Encode whole Arrow columns of texts with byte-pair tokenizers, one distinct piece at a time.

Texts are cut at single spaces, where no token can cross.  Each distinct piece
is encoded once and its ids are kept, so the cost follows the vocabulary of the
corpus instead of its length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes whose ids are held at once, unless one text alone is longer.
SLICE_BYTES = 1 << 23
# Distinct pieces kept by each Python worker before it starts anew.
KEPT_PIECES = 1_000_000
# Pieces that a tokenizer encodes in one call; it holds far more than their ids until it ends.
CALL_PIECES = 20_000
# Words that are encoded as one text.
JOINED_WORDS = 100
# Spaces of the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads it and sends it to the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_BYTES = np.arange(256, dtype=np.uint8)
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122)
_MARK = np.isin(_BYTES, list(b".,;:!?|"))
# A-Z in small letters, and white space as spaces.
_PLAIN = np.where(_LETTER, _BYTES | 32, np.where((_BYTES >= 9) & (_BYTES <= 13), 32, _BYTES)).astype(np.uint8)


def plain_words(texts: pa.Array) -> pa.Array:
    """Texts with fewer distinct pieces but the same ids, for tokenizers that ignore case and white space.

    A-Z is lower-cased, white space becomes spaces, and a space goes between a
    letter and a punctuation mark.  A letter before a byte outside of ASCII is
    left alone, as both may form one character.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    out = _PLAIN[data]
    out[:-1] = np.where(data[1:] < 128, out[:-1], data[:-1])
    apart = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
    offsets = offsets + np.searchsorted(apart, offsets)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.insert(out, apart, 32))])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(size):
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


class PieceEncoder:
    """Token ids of texts.

    ``encode`` gives the ids of each piece of a list.  With ``spaced``, tokens
    may start with the space before a word; otherwise white space is dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list], spaced: bool, special: list[str] | None = None, kept: int = KEPT_PIECES,
                 opens: np.ndarray | None = None):
        """With ``special``, case and white space don't matter outside of these tokens.  ``kept`` pieces are remembered.

        ``opens`` tells for each id whether its token begins with a space.
        """
        self.opens = opens
        self.encode, self.spaced, self.special, self.kept = encode, spaced, special, kept
        self._clear()

    def _clear(self) -> None:
        self.known, self.pool = pa.array([], pa.large_string()), np.zeros(0, np.uint32)
        self.starts, self.lengths, self.odd = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def direct(self, pieces: list[str], at_once: int = CALL_PIECES) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and their number for each piece."""
        found, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), at_once):
            ids = self.encode(pieces[at:at + at_once])
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32, sizes[-1].sum()))
        return np.concatenate(found), np.concatenate(sizes)

    @staticmethod
    def _placed(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return ids, np.cumsum(lengths) - lengths, lengths

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words with a space before each, and where each word's ids start and how many it has.

        Words without white space are encoded many at a time, as one text; a
        token that begins with a space then begins the next word.
        """
        plain = np.fromiter((x.split() == [x] for x in words), bool, len(words)) & (self.opens is not None)
        whole = [x for x, ok in zip(words, plain) if ok]
        ids, _ = self.direct([" " + " ".join(whole[i:i + JOINED_WORDS]) for i in range(0, len(whole), JOINED_WORDS)],
                             CALL_PIECES // JOINED_WORDS)
        at = np.flatnonzero(self.opens[ids]) if len(ids) else np.zeros(0, np.int64)
        if len(at) != len(whole):  # an added token took up a space
            return self._placed(*self.direct([" " + x for x in words]))
        others, _, sizes = self._placed(*self.direct([" " + x for x, ok in zip(words, plain) if not ok]))
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[plain], lengths[plain] = at, np.diff(at, append=len(ids))
        starts[~plain], lengths[~plain] = len(ids) + np.cumsum(sizes) - sizes, sizes
        return np.append(ids, others), starts, lengths

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Place of each piece among the known ones, to which new ones are added."""
        coded = pieces.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.known)
        slots = found.fill_null(0).to_numpy().copy()
        if found.null_count:
            new = coded.dictionary.filter(found.is_null())
            slots[found.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(self.known)
            words = new.to_pylist()
            ids, starts, lengths = self._words(words) if self.spaced else self._placed(*self.direct(words))
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.append(self.starts, len(self.pool) + starts)
            self.lengths = np.append(self.lengths, lengths)
            self.odd = np.append(self.odd, np.fromiter((x[:1] in WHITE_SPACE for x in words), bool, len(words)))
            self.pool = np.append(self.pool, ids)
        return slots[coded.indices.to_numpy()]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their bounds.  A null text is empty."""
        if len(self.known) > self.kept:
            self._clear()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        texts = texts.fill_null("")
        if self.special is not None and not any(
                pc.any(pc.match_substring(texts, x, ignore_case=True)).as_py() for x in self.special):
            texts = plain_words(texts)
        parts = pc.split_pattern(texts, " ")
        pieces, offsets = parts.flatten().cast(pa.large_string()), parts.offsets.to_numpy() - parts.offsets[0].as_py()
        slots = self._slots(pieces)
        starts, lengths, pool = self.starts[slots], self.lengths[slots], self.pool
        if self.spaced:
            # A space belongs to the piece after it. If that starts with white space too, the text is encoded whole.
            odd, first = self.odd[slots], offsets[:-1]
            odd[first] = False
            whole = np.add.reduceat(odd, first, dtype=np.int64) > 0
            begins = pieces.take(pa.array(first)).to_pylist()
            for i in np.flatnonzero(whole):
                begins[i] = texts[i].as_py()
            lengths[np.repeat(whole, np.diff(offsets))] = 0
            ids, lengths[first] = self.direct(begins)
            starts[first] = len(pool) + np.cumsum(lengths[first]) - lengths[first]
            pool = np.append(pool, ids)
        del parts, pieces, slots
        pa.default_memory_pool().release_unused()  # two workers share an executor's memory
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return pool[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends[offsets]


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> PieceEncoder:
    """An encoder that runs the tokenizers library on each piece, without added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parsed = json.loads(definition)
    pre = parsed["pre_tokenizer"]

    def encode(pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    spaced = pre["type"] == "ByteLevel" and pre["use_regex"]
    plain = not spaced and {"type": "Lowercase"} in (parsed["normalizer"] or {}).get("normalizers", [])
    opens = None
    if spaced:
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        opens = np.zeros(max(vocabulary.values()) + 1, bool)
        opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level tokens write a space
    return PieceEncoder(encode, spaced, [x["content"] for x in parsed["added_tokens"]] if plain else None, opens=opens)
