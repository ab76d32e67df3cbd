"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventide.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def all_pairs(count: dict[str, int], ratio: int) -> list[tuple]:
    near = {a: [b for b in count if one_apart(a, b)] for a in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[word] = best if best and count[best] >= ratio * count[word] else None
    rows = []
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, count[word], len(near[word]), count.get(form[word])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeéÿ"])
def test_variants_equal_all_pairs(spark, letters):
    random.seed(len(letters))
    words = ["".join(random.choices(letters, k=random.randint(1, 9))) for _ in range(250)]
    words += [w[:i] + random.choice(letters) + w[i + random.randint(0, 1):] for w in words for i in [random.randint(0, len(w))]]
    long = "".join(random.choices(letters, k=3000))
    words += [long, long[:1500] + "b" + long[1500:], long[:20] + long[21:], long + "a", "b" + long]
    count = {w: random.choice([1, 1, 2, 5, 30, 200]) for w in words}
    rows = [(w, 0) for w, n in count.items() for _ in range(n)] + [(None, 0)] * 9
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"), 3, 2, 5).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(all_pairs({w: n for w, n in count.items() if len(w) > 2 and n > 1}, 5), key=repr)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Ab, ÀB'c1Dé ×\n"), (2, None), (3, ""), (None, "x x")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.document_words(docs).collect()]
    assert Counter(got) == Counter([(1, "ab"), (1, "Àb"), (1, "c"), (1, "dé"), (1, "×"), (None, "x"), (None, "x")])
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0


def test_no_table_of_words_goes_whole_to_every_task(spark):
    words = spark.createDataFrame([(w,) for w in ["letter"] * 30 + ["leter", "lettar"] * 2], "word string")
    got = spelling.spelling_variants(words, 3, 2, 5)
    near = spelling.near_words(words.groupBy("word").count().withColumnRenamed("count", "n"))
    for df in (got, near):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
    assert {r.word: r.form for r in got.collect()} == {"letter": None, "leter": "letter", "lettar": "letter"}
