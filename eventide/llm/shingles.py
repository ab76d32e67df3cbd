"""Word shingles of whole Arrow columns of texts, hashed with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a word may span several chunks.
CHUNK_BYTES = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _byte_values() -> np.ndarray:
    """A random value for each byte: the same for both cases of A-Z, zero for white space."""
    lower = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
    return np.where(_IS_SPACE, np.uint64(0), mix(mix(lower + np.uint64(1))))


_VALUES = _byte_values()
_BASE = 0xD6E8FEB86659FD93  # odd, hence invertible modulo 2 ** 64


def _powers(base: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for every place of a chunk, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < CHUNK_BYTES:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every word."""
    totals, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a in range(0, len(data), CHUNK_BYTES):
        part = data[a:a + CHUNK_BYTES]
        space = _IS_SPACE[part]
        begins = ~space
        begins[1:] &= space[:-1]
        own = starts[np.searchsorted(starts, a):np.searchsorted(starts, a + len(part))] - a
        begins[own] = ~space[own]
        at = np.flatnonzero(begins)
        if not len(at):
            continue
        total = np.add.reduceat(_VALUES[part] * _UP[:len(part)], at) * _DOWN[at]
        if a and at[0] == 0 and not _IS_SPACE[data[a - 1]] and 0 not in own[:1]:
            # The last word goes on here: its sum continues with the power for its length so far.
            totals[-1][-1:] += total[:1] * np.uint64(pow(_BASE, a - int(places[-1][-1]), 1 << 64))
            total, at = total[1:], at[1:]
        if len(at):
            totals.append(total)
            places.append(at + a)
    return mix(np.concatenate(totals)), np.concatenate(places)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in their order, one text after the other; and their bounds."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, places = _words(data, offsets[:-1][np.diff(offsets) > 0])
    return hashes, np.searchsorted(places, offsets)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other; and their bounds.

    A-Z is lower-cased; words end at ASCII white space.  A text with fewer than
    ``words`` words is one shingle.  Null, empty and blank texts have none.
    Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    word, first = word_hashes(texts)
    count = np.diff(first)
    size = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(size)])
    begin = np.repeat(first[:-1] - bounds[:-1], size) + np.arange(bounds[-1])
    length = np.minimum(np.repeat(count, size), words)
    out = length.astype(np.uint64)
    word = np.append(word, np.zeros(words, np.uint64))
    for i in range(words):
        out = np.where(i < length, mix(out + word[begin + i]), out)
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][size > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per distinct set; 0 for empty sets."""
    keys, full = np.zeros(len(bounds) - 1, np.uint64), np.diff(bounds) > 0
    if full.any():
        keys[full] = mix(np.add.reduceat(mix(hashes), bounds[:-1][full]) + np.diff(bounds)[full].astype(np.uint64))
    return keys.view(np.int64)
