"""Corpus operators against brute force, the tokenizers library, round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import bpe, jaccard, language, neighbours, packing, pieces, quality, shingles, sketches, tokenfiles, urls, warc
from eventide.session import fresh_dir

ODD = [None, "", " ", "one", "a  b \n c ", "x<|endoftext|>y", "ΣΑΣ é ½", "don't 'LL", "\n\n  z\t\t q", "aaaaaaa aaa", "word " * 3000]


def made_up_texts(n: int = 120) -> list[str]:
    random.seed(5)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(400)]
    out = []
    for i in range(n):
        text = random.choices(words, k=random.choice([3, 8, 30, 120])) if i % 3 or not out else out[-1].split()
        if i % 3 == 1:
            text = list(out[-1].split())
            text[random.randrange(len(text))] = "changed"
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_up_texts()
    rows = [(i, t, "en", 7) for i, t in enumerate(texts)] + [(None, "one", None, 7), (3, "one", "en", 7), (3, "one", "en", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node int")


def linked(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(docs, words, percent):
    rows = docs.select("doc_id", "text").collect()
    root = linked([r.text for r in rows], words, percent)
    least = {}
    for r, k in zip(rows, root):
        if r.doc_id is not None:
            least[k] = min(r.doc_id, least.get(k, r.doc_id))
    got = jaccard.similar_documents(docs, words, percent).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((r.doc_id, least.get(k)) for r, k in zip(rows, root)), key=repr)
    kept = jaccard.one_of_each_group(docs, words, percent)
    assert kept.columns == docs.columns
    groups = {k for r, k in zip(rows, root) if (r.text or "").split()}
    assert kept.count() == len(groups) + sum(not (r.text or "").split() for r in rows)


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = text.replace("w", "v")
    rows = [(None, text), (None, f"{text} end"), (None, f"{text} end"), (None, other), (4, f"{other} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard.similar_documents(docs).collect()
    assert len({r.root for r in got}) == 2 and sorted(r.component_id or 0 for r in got) == [0, 0, 0, 4, 4]
    assert jaccard.one_of_each_group(docs).count() == 2


@pytest.mark.parametrize("near", [0, 10 ** 9])
def test_similar_sets_share_an_entry(near):
    bands, random_ = jaccard.Bands(85, {k: near for k in range(40)}), np.random.default_rng(1)
    for size in (6, 7, 12, 40, 150, 900, 4000):
        a = np.unique(random_.integers(0, 2 ** 63, size).astype(np.uint64))
        out = max(1, int(size * 0.15) - 1)
        assert set(bands.entries(a)) & set(bands.entries(a[:-out] if size * 0.15 >= 1 else a[:-1])) or 100 * (len(a) - out) < 85 * len(a)


def test_words_longer_than_a_chunk():
    long = "Aé" + "xyz0" * (shingles.CHUNK_BYTES // 2)
    total, power = 0, 1
    for byte in long.lower().encode():
        total, power = total + int(shingles._VALUES[byte]) * power, power * shingles._BASE % 2 ** 64
    expected = shingles.mix(np.array([total % 2 ** 64], np.uint64))[0]
    texts = [long, f" {long} b", "b", f"b {long}", long]
    hashes, bounds = shingles.word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 1, 3, 4, 6, 7]
    assert (hashes[[0, 1, 5, 6]] == expected).all() and len(set(hashes[[2, 3, 4]].tolist())) == 1
    # A text that ends where a chunk does isn't joined to the next one.
    assert len(shingles.word_hashes(pa.array(["a" * shingles.CHUNK_BYTES, "b"]))[0]) == 2


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_equal_the_library(file):
    definition = pieces.tokenizer_file(file)
    expected = Tokenizer.from_str(definition).encode_batch([t or "" for t in ODD + made_up_texts()], add_special_tokens=False)
    for make in [pieces.library_encoder] + [bpe.prefix_encoder] * (file[0] == "w"):
        ids, bounds = make(definition)(pa.array(ODD + made_up_texts()))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [x.ids for x in expected]


def test_token_files_round_trip(spark, docs):
    for ids in ([], [5], [7] * 3 + [2 ** 32 - 1], range(70_000)):
        ids = np.array(ids, np.uint32)
        assert (tokenfiles.decode_ids(*tokenfiles.encode_ids(ids), len(ids)) == ids).all()
    definition, path = pieces.tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "tokens")
    tokenfiles.write_token_files(docs, path, definition, 1, block_ids=500)
    got = tokenfiles.read_token_files(spark, path, "ids array<long>", lambda x: x.tolist()).orderBy("start").collect()
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert len(got) == docs.count() and all(r.ids[-1] == 1 and len(r.ids) == r.n_tokens for r in got)


def test_packing_places_every_piece_once(docs):
    rows = packing.pack_documents(docs, pieces.tokenizer_file("byte_bpe_50k.json"), 0, capacity=256).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert max(sizes.values()) <= 256 and len(sizes) <= 1.05 * sum(sizes.values()) / 256 + 1
    # Filling up the longest with the longest that fits takes three bins here; two are enough.
    assert sum(n for n, _ in packing.pack_lengths({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2


def test_words_encoded_together_keep_their_ids():
    definition = pieces.tokenizer_file("byte_bpe_50k.json")
    texts = ["a  b", "x <|endoftext|> y<|endoftext|>z  <|endoftext|>", None, "", " ", " a\n b\tc\u3000d it 's 't don't ", "Ġ Ġa bĠ é 日本  x", "a\x1cb c",
             " ".join(f"w{i},{i}" for i in range(1000))]
    ids, bounds = pieces.library_encoder(definition)(pa.array(texts))
    library = Tokenizer.from_str(definition)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library.encode(x or "", add_special_tokens=False).ids for x in texts]


def fewest_bins(sizes, capacity):
    """The fewest bins for a few pieces, from all orders of filling them."""
    states = {0: (1, 0)}  # pieces packed: bins, and room taken in the last one
    for _ in sizes:
        after = {}
        for packed, (bins, taken) in states.items():
            for i, size in enumerate(sizes):
                if not packed >> i & 1:
                    state = (bins, taken + size) if taken + size <= capacity else (bins + 1, size)
                    after[packed | 1 << i] = min(state, after.get(packed | 1 << i, state))
        states = after
    return states[2 ** len(sizes) - 1][0]


def test_packing_takes_the_fewest_bins():
    random.seed(4)
    for _ in range(60):
        capacity = random.choice([10, 20, 50])
        sizes = [random.randint(1, capacity) for _ in range(random.randint(1, 9))]
        plan = packing.pack_lengths(dict(Counter(sizes)), capacity)
        assert Counter(k for n, content in plan for k in content * n) == Counter(sizes)
        assert all(sum(content) <= capacity for _, content in plan)
        assert sum(n for n, _ in plan) == fewest_bins(sizes, capacity)


def test_url_rules_match_a_direct_search(spark):
    random.seed(5)
    hosts = [".".join(random.choices(["a", "b", "net"], k=random.randint(1, 4))) for _ in range(60)] + ["", "a..b", ".a", "a.", "x." * 20_000 + "a.net"]
    paths = ["", "/", "/a/", "/a/b", "/b"]
    rules = sorted({(random.choice(["allow", "block"]), random.choice(hosts[:60]), random.choice(paths[1:])) for _ in range(25)})
    rows = [(i, f"http://{h}{random.choice(paths)}", "kept") for i, h in enumerate(hosts)]

    def direct(url):
        host, slash, path = url[7:].partition("/")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and (slash + path).startswith(p)]
        return max(fits)[3:] if fits else (None, "allow")

    judged = urls.judge_urls(spark.createDataFrame(rows, "id long, url string, best string"), urls.site_rules(spark, rules)).collect()
    assert {r.id: (r.rule, r.verdict) for r in judged} == {i: direct(url) for i, url, _ in rows}
    assert {r.best for r in judged} == {"kept"}


def test_url_rules(spark):
    cases = {"http://A.Example.NET/en/x?q": "allow example.net/en/", "http://example.net": "allow None", None: "allow None",
             "http://notexample.com/de/": "allow None", "http://m.example.com/de/#t": "block example.com/de/", "x.net/": "allow None"}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: f"{r.verdict} {r.rule}" for r in urls.judge_urls(df, urls.site_rules(spark)).collect()}
    assert got == cases


def test_sketches(spark):
    text = " ".join(f"w{i}" for i in range(4000))
    df = spark.createDataFrame([(text, " ".join(text.split()[:1000])), ("a b", "a b"), (None, " "), ("a", "")], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    rows = df.select(sketches.containment(b, a), sketches.resemblance(a, b), sketches.merge(a, b) == a).collect()
    assert rows[0][0] == 1 and abs(rows[0][1] - 0.25) < 0.06 and rows[0][2]
    assert [r[1] for r in rows[1:]] == [1, 1, 0]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (None, "u", "é"), (5, "u", "same"), (6, "u", "")]
    path = fresh_dir(spark, "warc")
    warc.register(spark)
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("first", F.lit("unused")), path)
    read = spark.read.format("warc").load(path)
    assert {r.record_id: r.refers_to for r in read.where("record_type = 'revisit'").collect()} == {
        "urn:page:2": "urn:page:1", "urn:page:5": "urn:page:1", "urn:page:6": "urn:page:3"}
    assert sorted(bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()) == ["", "same", "é"]


def test_archives_tell_what_was_read(spark, tmp_path, monkeypatch):
    # The stored payload is damaged and cut on purpose; its headers still describe "whole page".
    record = warc._record({"record_type": "response", "record_id": "urn:page:1", "target_uri": "u", "payload": b"whole page"})
    (tmp_path / "a.warc.gz").write_bytes(warc._member(record.replace(b"whole page\r\n\r\n", b"wh0le")))
    warc.register(spark)
    monkeypatch.setattr(warc, "fresh_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(warc, "write_pages", lambda *_: None)
    spark.createDataFrame([(1, "u", "whole page")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    row = warc.archived_pages(spark, str(tmp_path)).first()
    assert (row.payload_bytes, row.payload_digest) == (5, warc._digest(b"wh0le"))
    read = spark.read.format("warc").load(str(tmp_path))
    assert read.where(F.col("payload_digest") == warc._digest(b"wh0le")).count() == 1


def test_neighbours_of_all_cells_equal_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(300, 8))
    points[7] = points[9] = points[0]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (950, [0.0] * 8), (None, [1.0] * 8), (1000, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, visited=1.0, centroids=4).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        score = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_models_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = quality.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97 and named > 0.97


def test_models_without_training_rows(docs):
    none = quality.train_on_labels(docs, docs.selectExpr("doc_id", "1 as quality").limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    model = language.train_on_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, model).collect()} == {"und"}
    assert shingles.shingle_hashes(pa.array([], pa.string()), 5)[1].tolist() == [0]
