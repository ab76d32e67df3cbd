"""Secrets: patterns, exact decoding, and a tagger tested on held-out windows.  All texts and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import secrets

PLAIN = ("the quick fox walks over a hill and sees 12 houses while rain falls on old roads near the town market where people "
         "buy bread, milk and apples before noon. ").split()


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(4)
    return secrets.fit(*secrets.training_windows([" ".join(rng.choices(PLAIN, k=60)) for _ in range(1500)]))


def test_patterns():
    text = 'é Token: "abc123" PASSWD=short password = tiny! api-key=abcdefg apikey=abcdef x AKIA' + "Z9" * 8 + " AKIAZ " + "0f" * 12 + " beef ſecret=abcdefg"
    found = [(kind, text[a:b]) for a, kind, b in secrets.pattern_matches(text)]
    assert found == [("assign", 'Token: "abc123'), ("assign", "apikey=abcdef"), ("access", "AKIA" + "Z9" * 8), ("hex", "0f" * 12)]


def test_decoding_is_exact():
    rng = np.random.default_rng(3)
    for _ in range(60):
        model = secrets.Tagger(np.zeros((1, 3)), rng.normal(size=(3, 3)))
        score, bounds = rng.normal(scale=2, size=(12, 3)), np.array([0, 5, 5, 11, 12])
        tokens = type("Made", (), {"bounds": bounds, "features": lambda self: None})()
        model.scores = lambda _: score.copy()
        got = model.tags(tokens, caution=0.5)
        for a, b in zip(bounds[:-1], bounds[1:]):
            def total(tags):
                steps = sum(model.steps[x, y] for x, y in zip((0, *tags), (*tags, 0)))
                return steps + sum(score[a + i, t] + 0.5 * (t == 0) for i, t in enumerate(tags))
            assert b == a or tuple(got[a:b]) == max(product(range(3), repeat=int(b - a)), key=total)


def test_tagger_on_held_out_windows(tagger):
    rng = random.Random(5)
    features, tags = secrets.training_windows([" ".join(rng.choices(PLAIN, k=60)) for _ in range(400)], seed=9)
    tokens = type("Made", (), {"bounds": np.arange(len(tags) + 1) * tags.shape[1], "features": lambda self: features.reshape(tags.size, -1)})()
    got = tagger.tags(tokens).reshape(tags.shape) > 0
    assert (got & (tags > 0)).sum() > 0.9 * (tags > 0).sum() and (got & (tags == 0)).sum() < 0.02 * (tags > 0).sum()


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["a = 'b'", "", None, "=: x", "é", "\"pwd\": q1w2e3\n"]
    whole = secrets.Tokens(pa.array(texts))
    alone = [secrets.Tokens(pa.array([t], pa.string())).features() for t in texts]
    assert (whole.features() == np.concatenate(alone)).all() and whole.bounds.tolist() == [0, 2, 2, 2, 3, 4, 6]


def test_secrets_of_documents(spark, tagger):
    texts = [None, "", " ", "é the db pwd: Xk29fjQ81lmZ, and more", "token=abcdef1", " ".join(PLAIN) * 500]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(3, texts[3], "own")], "doc_id long, text string, kind string")
    got = secrets.find_secrets(docs, tagger, keep_text=True).collect()
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.secrets] for r in got}
    assert found == {0: [], 1: [], 2: [], 3: [("tagged", "Xk29fjQ81lmZ")], 4: [("assign", "token=abcdef1")], 5: []} and len(got) == 7
    assert {r.kind for r in got} == {"own"}
    assert secrets.find_secrets(docs.limit(0), secrets.train_tagger(docs.limit(0))).count() == 0


def test_digests_of_documents(spark, tmp_path, monkeypatch, tagger):
    monkeypatch.setattr(secrets, "train_tagger", lambda _: tagger)
    text = "é token=abcdef1 " + "0f" * 12
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    places = "assign:2:15,hex:16:40"
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].spans) == (1, 0, 1, places)
    assert rows[1].base_sha256 == hashlib.sha256(places.encode()).hexdigest()
    assert (rows[2].spans, rows[2].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
