"""Token alignment against a direct computation.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.pieces import tokenizer_file

TEXTS = [None, "", " ", "a", "a ", " a", "a  b", "x<|endoftext|>y <s> z", "a▁b", "don't stop\n\nnow ", "你好 \U0001f600é", "the cat sat",
         "the cat sat", "unbelievable " * 40, "nospaces" * 60, "tab\there 　 wide", "\x00 \x85 q", "word " * 90 + " " + "word\n" * 30]


def made_up_texts() -> list[str]:
    random.seed(3)
    parts = ["the", "Token", "isation", "\n", " ", ".", ",", "12", "été", "qzx", "ing"]
    return ["".join(random.choice(parts) + " " * (random.random() < 0.6) for _ in range(random.choice([3, 20, 200]))) for _ in range(60)]


def direct(texts: list[str | None]) -> list[tuple]:
    """The same figures by loops over tokens."""
    a = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters, found = alignment._byte_letters(), []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], Counter()))
            continue
        spans = []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            end, side = 0, []
            for i, part in zip(ids, parts):
                side.append((i, end, end + len(part)))
                end += len(part)
            spans.append(side)
        cuts = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups = [[[i for i, _, e in side if low < e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
        found.append((ids_a, ids_b, groups, links))
    count = Counter(pair for x in found for pair in x[3])
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    return [(len(x), len(y), len(groups), sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in links.items()),
             hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in groups).encode()).hexdigest() if groups else "")
            for x, y, groups, links in found]


@pytest.mark.parametrize("chunk_chars, frequent", [(1 << 16, 200_000), (37, 5), (5, 1)])
def test_alignment_equals_direct_computation(spark, monkeypatch, chunk_chars, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    texts = TEXTS + made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, links int, key int")
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    aligned = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), model, chunk_chars)
    got = alignment.link_statistics(aligned).orderBy("doc_id").select(
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert list(map(tuple, got)) == direct(texts)


def test_fragments_join_in_any_order():
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    pair = alignment.token_pair(tokenizer_file("byte_bpe_50k.json"), model)
    text = " " + "some longer text  with\nodd   spaces and averyveryverylongword in it " * 3
    parts = [alignment.cut(text[i:i + 9]) if i else alignment.Fragment("", text[:9]) for i in range(0, len(text), 9)]
    random.seed(1)
    results = []
    for _ in range(5):
        left = list(parts)
        while len(left) > 1:
            i = random.randrange(len(left) - 1)
            left[i:i + 2] = [alignment.join(left[i], left[i + 1], pair)]
        x = left[0]
        results.append(alignment._closed(x, x.tail, alignment.Fragment(""), pair))
    assert all(x == results[0] for x in results) and results[0].n_groups > 20


def test_empty_table_and_repeated_rows(spark):
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        got = alignment.link_statistics(alignment.align_documents(rows, tokenizer_file("byte_bpe_50k.json"), model)).collect()
        assert [(r.n_links, r.n_best, r.count_sum) for r in got] == [(2, 2, 6)] * rows.count()
