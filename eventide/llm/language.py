"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.annotate import annotate
from eventide.llm.pieces import slices
from eventide.llm.quality import remainder

# Texts of each language used for training: those with the smallest id hashes.
TEXTS_PER_LANGUAGE = 1_000
# Hash buckets of subwords, and the size of their embeddings.
BUCKETS, DIMENSIONS = 2048, 16
EPOCHS, BATCH, RATE = 40, 64, 5.0
# One in so many training texts calibrates scores instead.
CALIBRATION = 5
# Share of calibration texts that may be rejected.
REJECTED = 0.001
UNKNOWN = "und"


def subwords(text: str | None) -> np.ndarray:
    """Share of each bucket among the hashed three- and four-byte sequences of a text in lower case."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)
    out = np.zeros(BUCKETS)
    for at in range(0, len(data), 1 << 20):
        b = data[at:at + (1 << 20) + 3].astype(np.uint32)
        three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        four = three[:-1] | b[3:] << np.uint32(24)
        for grams in (three, four):
            out += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=BUCKETS)
    return (out / max(out.sum(), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights``: embeddings times the output layer, as averaging and the layer are both linear."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated score of each text; ``und`` and 0 for a text without letters."""
        known = np.array([bool(self.languages) and any(map(str.isalpha, x or "")) for x in texts], bool)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            rows = np.stack([subwords(x) for x, k in zip(texts, known) if k])
            chance = _softmax(self.sharpness * (rows @ self.weights + self.bias))
            names[known], scores[known] = np.array(self.languages, object)[chance.argmax(1)], chance.max(1)
        return names.tolist(), scores


def train(rows: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit embeddings and output layer together by stochastic gradient descent, then calibrate."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    random = np.random.default_rng(0)
    label = np.searchsorted(names, languages)
    order = random.permutation(len(rows))
    rest, fit = np.split(order, [len(order) // CALIBRATION])
    embedding = random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in np.array_split(random.permutation(fit), -(-len(fit) // BATCH)):
            mean = rows[at] @ embedding
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(at)), label[at]] -= 1
            error /= len(at)
            back = error @ layer.T
            layer -= rate * mean.T @ error
            bias -= 0.1 * rate * error.sum(0)
            embedding -= rate * 20 * rows[at].T @ back
    model = LanguageModel(names, embedding @ layer, bias)
    if len(rest):
        raw = rows[rest] @ model.weights + bias
        own = np.arange(len(rest))

        def loss(sharpness: float) -> float:
            return -np.log(_softmax(sharpness * raw)[own, label[rest]] + 1e-9).mean()

        model.sharpness = min(np.geomspace(0.1, 10, 41).tolist(), key=loss)
        model.least = float(np.quantile(_softmax(model.sharpness * raw).max(1), REJECTED, method="lower"))
    return model


def train_on_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs(doc_id, text, lang)``, with at most ``per_language`` texts of each language.

    Rows without text or language are left out.
    """
    known = docs.where("text is not null and lang is not null")
    # Only about twice as many ids as needed are sorted, however common a language is.
    share = known.groupBy("lang").agg((F.lit(2.0 * per_language) / F.count("*")).alias("share"))
    low = known.select("doc_id", "lang").join(F.broadcast(share), "lang").where(
        F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= F.col("share"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = low.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    # Their number is bounded by the languages.
    known = known.join(F.broadcast(ids.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pa.array([subwords(x.as_py()).astype(np.float16).tobytes() for x in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), rows], ["lang", "row"])

    found = sorted(known.mapInArrow(run, "lang string, row binary").collect())
    rows = np.frombuffer(b"".join(x["row"] for x in found), np.float16).reshape(len(found), BUCKETS).astype(np.float32)
    return train(rows, [x["lang"] for x in found])


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """``docs``, without ``text`` unless it is kept, and ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is ``und`` with a score of 0 where the text is null or has no
    letter.  ``accepted`` is false there, and where the score is lower than
    nearly all scores of known texts.  Columns with these names are replaced.
    """

    def derive(texts: pa.Array) -> list[pa.Array]:
        names, scores = model.predict(texts.to_pylist())
        accepted = (scores >= model.least) & np.array([x != UNKNOWN for x in names], bool)
        return [pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]

    return annotate(docs, "lang_pred string, score double, accepted boolean", derive, keep_text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = train_on_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
