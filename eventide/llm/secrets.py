"""Find secrets in texts: by patterns, and by a linear-chain conditional random field.

The field tags each token as the begin of a secret, inside of one or outside.
Its features are the token's shape, the words and signs around it, and how much
the text looks like a settings file.  It learns from windows of the corpus into
which made-up secrets and harmless look-alikes are written, so it needs no
labels.  Viterbi decoding is exact but only runs where it must: a token whose
score for "outside" beats anything that the transitions can win splits its text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.annotate import annotate
from eventide.llm.shingles import mix

# Pattern and least length of each kind of secret; the length is that of the last group, if there is one.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]+"), 24),
}
# Texts without this hold none of them.
_HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|[0-9a-f]{24}"""
TAGGED = "tagged"

# At most so many windows of so many characters are used for training.
TRAINING_WINDOWS, WINDOW_CHARS = 3_000, 400
ROUNDS, RATE, DECAY = 80, 0.3, 5e-6
# Secrets are far rarer in texts than in training windows: added to the score of "outside".
CAUTION = 1.0

OUTSIDE, BEGIN, INSIDE = range(3)

_BYTES = np.arange(256, dtype=np.uint8)


def _bits(*groups: str) -> np.ndarray:
    return sum((np.isin(_BYTES, list(g.encode())) << i for i, g in enumerate(groups)), np.zeros(256, int)).astype(np.uint8)


# Signs between tokens, by group; and what tokens consist of.
_GAP = _bits("=", ":", "\"'`", "\n\r", ",;|()[]{}<>")
_SPLITS = (_GAP > 0) | np.isin(_BYTES, list(b" \t\v\f"))
_KIND = np.where(_SPLITS, 0, _bits(string.ascii_lowercase, string.ascii_uppercase, string.digits) | (_BYTES >= 128) << 3).astype(np.uint8)
_KIND[(_KIND == 0) & ~_SPLITS] = 16
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_LENGTHS = np.array([3, 5, 8, 12, 16, 24, 40])
_CHANGES = np.array([1, 2, 3, 5, 9])
_WORDS = 1 << 12
# Number of values of each feature; see Tokens.features.
_SIZES = [8 * 32 * 6, _WORDS, _WORDS, _WORDS, 32 * 8 * 32, 32, 4 * 8 * 32]
_FIRST = np.cumsum([0, *_SIZES])


class Tokens:
    """Tokens of a column of texts: their bytes, their texts and their features."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        inside = ~_SPLITS[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[full] = inside[full]
        ends[full[1:] - 1] = inside[full[1:] - 1]
        self.begin, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.begin, self.offsets)

    def features(self) -> np.ndarray:
        """Rows of a weight table for each token, one for each feature."""
        n = len(self.begin)
        if not n:
            return np.zeros((0, len(_SIZES)), np.int32)
        kind = _KIND[self.data]
        change = np.zeros(len(kind), np.uint8)
        change[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        change[self.begin] = 0
        length = np.digitize(self.end - self.begin, _LENGTHS)
        look = length * 32 + np.bitwise_or.reduceat(kind, self.begin)
        changes = np.digitize(np.add.reduceat(change, self.begin, dtype=np.int32), _CHANGES)
        # Signs after each token, up to the next one or the end of the text.
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        stop = np.minimum(np.append(self.begin[1:], len(kind)), self.offsets[1:][text])
        after = np.bitwise_or.reduceat(np.append(_GAP[self.data], np.uint8(0)), np.stack([self.begin, stop], 1).ravel())[::2]
        first, last = self.bounds[:-1][np.diff(self.bounds) > 0], self.bounds[1:][np.diff(self.bounds) > 0] - 1
        before = np.append(np.uint8(0), after[:-1])
        before[first] = 0
        # A word is known by its first eight bytes.
        word, data = np.zeros(n, np.uint64), np.append(self.data, np.zeros(8, np.uint8))
        for i in range(8):
            word |= np.where(self.begin + i < self.end, _LOWER[data[self.begin + i]], np.uint64(0)) << np.uint64(8 * i)
        word = (mix(mix(word)) >> np.uint64(52)).astype(np.int64)
        previous, following = np.append(0, word[:-1]), np.append(word[1:], 0)
        previous[first], following[last] = 0, 0
        second = np.append(0, previous[:-1])
        second[first] = 0
        # How many of the text's tokens are assigned something.
        assigned = np.bincount(text, (after & 3) > 0, len(self.bounds) - 1)
        share = np.digitize(assigned / np.maximum(np.diff(self.bounds), 1), [0.01, 0.05, 0.2])[text]
        columns = [look * 6 + changes, previous, second, following, before.astype(np.int64) * 256 + look, after, share * 256 + look]
        return np.stack([x + f for x, f in zip(columns, _FIRST)], 1).astype(np.int32)


@dataclass
class Tagger:
    """Weights of each feature's values by tag, and of each step from a tag to the next."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), 3), np.float32)
        for column in features.T:
            out += self.weights[column]
        return out

    def tags(self, tokens: Tokens, caution: float = CAUTION) -> np.ndarray:
        """The best sequence of tags for each text, which begins and ends outside of secrets."""
        score = self.scores(tokens.features())
        score[:, OUTSIDE] += caution
        tags = np.zeros(len(score), np.int8)
        # What a tag other than "outside" can win at most by the steps to it and from it.
        t = self.steps
        most = max((t[a, y] + t[y, b] - t[a, OUTSIDE] - t[OUTSIDE, b] for a in range(3) for b in range(3) for y in (BEGIN, INSIDE)))
        open_ = np.flatnonzero(score[:, OUTSIDE] - score[:, 1:].max(1) <= most)
        if not len(open_):
            return tags
        text = np.searchsorted(tokens.bounds, open_, "right")
        first = np.flatnonzero(np.concatenate([[True], (np.diff(open_) > 1) | (np.diff(text) > 0)]))
        start, size = open_[first], np.diff(np.append(first, len(open_)))
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        # All stretches advance together; the longest come first, so those that still run are a prefix.
        best, back = t[OUTSIDE] + score[start], []
        for i in range(1, size[0]):
            n = int(np.searchsorted(-size, -i, "left"))
            ways = best[:n, :, None] + t
            back.append(ways.argmax(1))
            best[:n] = ways.max(1) + score[start[:n] + i]
        tag = (best + t[:, OUTSIDE]).argmax(1)
        for i in range(size[0] - 1, -1, -1):
            n = int(np.searchsorted(-size, -i, "left"))
            tags[start[:n] + i] = tag[:n]
            if i:
                tag[:n] = back[i - 1][np.arange(n), tag[:n]]
        return tags


def fit(features: np.ndarray, tags: np.ndarray) -> Tagger:
    """Fit the field to windows of equal length: ``features[window, place]`` and ``tags[window, place]``."""
    n, length, _ = features.shape
    model = Tagger(np.zeros((_FIRST[-1], 3), np.float32), np.zeros((3, 3)))
    if not n:
        return model
    flat, truth = features.reshape(n * length, -1), np.eye(3)[tags]
    padded = np.pad(tags, ((0, 0), (1, 1)))
    seen = np.bincount((padded[:, :-1] * 3 + padded[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    squares = [np.full(x.shape, 1e-8) for x in (model.weights, model.steps)]
    for _ in range(ROUNDS):
        score = model.scores(flat).reshape(n, length, 3).astype(np.float64)
        step = np.exp(model.steps)
        shift = score.max(2, keepdims=True)
        local = np.exp(score - shift)
        ahead, behind = np.zeros((length + 1, n, 3)), np.zeros((length + 1, n, 3))
        ahead[0, :, OUTSIDE] = 1
        behind[length] = step[:, OUTSIDE]
        for i in range(length):
            x = (ahead[i] @ step) * local[:, i]
            ahead[i + 1] = x / x.sum(1, keepdims=True)
        for i in range(length - 1, 0, -1):
            x = (behind[i + 1] * local[:, i]) @ step.T
            behind[i] = x / x.sum(1, keepdims=True)
        chance = (ahead[1:] * behind[1:]).transpose(1, 0, 2)
        chance /= chance.sum(2, keepdims=True)
        pairs = ahead[:-1, :, :, None] * step * (behind[1:] * local.transpose(1, 0, 2))[:, :, None, :]
        expected = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        expected[:, OUTSIDE] += chance[:, -1].sum(0)
        slope = (truth - chance).reshape(-1, 3)
        slopes = np.zeros(model.weights.shape)
        for column in flat.T:
            for tag in range(3):
                slopes[:, tag] += np.bincount(column, slope[:, tag], len(slopes))
        for value, change, square in zip((model.weights, model.steps), (slopes, seen - expected), squares):
            change = change - DECAY * n * value
            square += change ** 2
            value += RATE * change / np.sqrt(square)
    return model


_NAMES = ["password", "passwd", "pwd", "pass", "secret", "client_secret", "token", "auth_token", "access_token", "api_key", "apikey",
          "access_key", "private_key", "credential", "credentials", "auth", "authorization", "bearer", "key", "passphrase", "login"]
_PLAIN_NAMES = ["version", "name", "date", "count", "title", "author", "email", "phone", "url", "path", "id", "size", "lang", "card", "see",
                "tel", "total", "file", "type", "page", "ip", "isbn", "order", "ref"]


def _made_up(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """A line part before a made-up secret, and the secret."""
    letters = rng.choice([string.ascii_letters + string.digits] * 3 + ["0123456789abcdef", string.ascii_lowercase + string.digits,
                                                                      string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_-"])
    value = "".join(rng.choices(letters, k=rng.choice([8, 12, 16, 20, 24, 32, 40, 64])))
    if rng.random() < 0.3:
        value = rng.choice(words)[:10] + rng.choice(["", "_", "-", "!", "@", "#"]) + str(rng.randrange(10, 99999)) + rng.choice(["", "!", "$", "x"])
    name = rng.choice(_NAMES)
    name = rng.choice([name, name, name.upper(), name.capitalize(), name.replace("_", " "), f"{rng.choice(['db', 'my', 'aws', 'user'])}_{name}"])
    return name + rng.choice([" = ", "=", ": ", ":", '": "', " = \"", "='", " is ", " "]), value


def _harmless(rng: random.Random, words: list[str]) -> str:
    """A made-up part of a line that looks like an assignment or a secret, but is neither."""
    def digits(n: int) -> str:
        return "".join(rng.choices(string.digits, k=n))

    word = rng.choice(words)
    value = rng.choice([digits(rng.randint(1, 16)), f"{digits(1)}.{digits(2)}.{digits(1)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}", word, word.upper(),
                        f"{word}@{rng.choice(words)}.com", f"+{digits(2)} {digits(3)} {digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                        f"https://{word}.org/{rng.choice(words)}/{digits(3)}", f"/{word}/{rng.choice(words)}.txt", f"{word}-{rng.choice(words)}",
                        f"{digits(2)}.{digits(3)}.{digits(1)}.{digits(2)}", f"{word}{digits(2)}", "true", "null"])
    names = _PLAIN_NAMES + [word] * 8 + (_NAMES if value in (word, "true", "null") else [])
    return rng.choice(names) + rng.choice([" = ", "=", ": ", " ", ' = "', " "]) + value


def training_windows(windows: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of windows, half of which get a made-up secret and half a harmless look-alike."""
    rng, texts, spans = random.Random(seed), [], []
    for window in windows:
        words = window.split() or ["word"]
        at = rng.randrange(len(words) + 1)
        if rng.random() < 0.5:
            words.insert(rng.randrange(len(words) + 1), _harmless(rng, words))
        before, value = _made_up(rng, words) if rng.random() < 0.5 else ("", "")
        text = rng.choice([" ", " ", "\n"]).join([" ".join(words[:at]), before])
        found = [(len(text.encode()), len((text + value).encode()))] if value else []
        text += value + rng.choice([" ", '" ', "\n", "' "] if value else [" "]) + " ".join(words[at:])
        for pattern, least in PATTERNS.values():
            for m in pattern.finditer(text):
                a, b = m.span(m.lastindex or 0)
                if b - a >= least:
                    found.append((len(text[:a].encode()), len(text[:b].encode())))
        texts.append(text)
        spans.append(found)
    tokens = Tokens(pa.array(texts, pa.string()))
    tags = np.zeros(len(tokens.begin), np.int64)
    for start, found in zip(tokens.offsets[:-1], spans):
        for a, b in found:
            first, last = np.searchsorted(tokens.end, start + a, "right"), np.searchsorted(tokens.begin, start + b)
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
    # Equal lengths: windows are cut into pieces, and what is left over at their end is dropped.
    length, features = 16, tokens.features()
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - length + 1, length) for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:]))])
    at = at[tags[at] != INSIDE]
    at = at[(at + length >= len(tags)) | (tags[np.minimum(at + length, len(tags) - 1)] != INSIDE)]
    places = at[:, None] + np.arange(length)
    return features[places], tags[places]


def train_tagger(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger:
    """Fit a tagger on a window of each of at most ``windows`` distinct texts: those with the smallest hashes."""
    hashed = docs.where("text <> ''").select("text", F.xxhash64("text").alias("h"))
    # Hashes are even: this part of their range holds about three times as many texts as needed.
    least = -(1 << 63) + min((1 << 64) - 1, (3 * windows << 64) // max(1, hashed.count()))
    start = F.pmod("h", F.length("text")).cast("int") + 1
    near = hashed.where(F.col("h") <= F.lit(least)).select("h", F.substring("text", start, F.lit(WINDOW_CHARS)).alias("window"))
    chosen = near.distinct().orderBy("h", "window").limit(windows)
    return fit(*training_windows([r.window for r in chosen.collect()]))


def pattern_matches(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all matches.  Those of one kind don't overlap; too short ones are left out."""
    return [(m.start(), kind, m.end()) for kind, (pattern, least) in PATTERNS.items() for m in pattern.finditer(text)
            if len(m.group(m.lastindex or 0)) >= least]


def find_secrets(docs: DataFrame, tagger: Tagger, keep_text: bool = False) -> DataFrame:
    """``docs``, without ``text`` unless it is kept, and ``secrets``: ``kind``, ``start`` and ``end`` of each.

    Places count code points, and ends are exclusive.  All matches of
    ``PATTERNS`` are listed; what the tagger finds is added as kind ``tagged``
    where it touches none of them.  The order is by start, then by kind.  Null
    and empty texts have none.  A column named ``secrets`` is replaced.
    """
    order = {kind: i for i, kind in enumerate([*PATTERNS, TAGGED])}

    def derive(texts: pa.Array) -> list[pa.Array]:
        tokens = Tokens(texts)
        tags = tagger.tags(tokens)
        found: list[list[tuple[int, str, int]]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _HINT).fill_null(False).to_numpy(zero_copy_only=False)):
            found[i] = pattern_matches(texts[i].as_py())
        inside = np.flatnonzero(tags)
        if len(inside):
            # Code points before each byte.
            chars = np.append(0, np.cumsum((tokens.data & 0xC0) != 0x80))
            text = np.searchsorted(tokens.bounds, inside, "right") - 1
            new = np.concatenate([[True], (np.diff(inside) > 1) | (tags[inside[1:]] == BEGIN) | (np.diff(text) > 0)])
            first, last = inside[new], inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1]
            for i, a, b in zip(text[new], chars[tokens.begin[first]], chars[tokens.end[last]]):
                a, b = int(a - chars[tokens.offsets[i]]), int(b - chars[tokens.offsets[i]])
                if not any(x < b and a < y for x, kind, y in found[i] if kind != TAGGED):
                    found[i].append((a, TAGGED, b))
        rows = [[{"kind": kind, "start": a, "end": b} for a, kind, b in sorted(x, key=lambda x: (x[0], order[x[1]]))] for x in found]
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return annotate(docs, "secrets array<struct<kind: string, start: long, end: long>>", derive, keep_text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: their number by kind, their places, and a digest of those found by patterns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_tagger(docs))

    def places(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, PATTERNS), F.sha2(places(F.filter("secrets", lambda x: x["kind"] != TAGGED)), 256).alias("base_sha256"),
                        places("secrets").alias("spans"))
