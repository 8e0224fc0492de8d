"""Search results against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from sentiflow.llm import sketch_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    filled = [(i, c) for i, c in counted if c]
    n, total = len(filled), sum(c.total() for _, c in filled)
    df = Counter(t for _, c in filled for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc_id, c in filled:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)))
            scored.append((-score, doc_id))
        out |= {(item, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return out


def made_up_texts(count):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É1", "straße", "İx", "a"]
    return [rng.choice(" ,-\n").join(rng.choices(words, k=rng.choice([1, 5, 40, 200]))) for _ in range(count)]


@pytest.mark.parametrize("block_chars", [1 << 20, 600])
def test_results_equal_plain_scoring(spark, documents, monkeypatch, block_chars):
    monkeypatch.setattr(sketch_search, "BLOCK_CHARS", block_chars)
    texts = made_up_texts(700) + ["W1 w2 w3"] * 90 + [None, "", " .. ", "w1 " * 100_000, "W1W2_w3`w4{w5"]
    items = list(enumerate([*made_up_texts(12), "w1 w2", "W1", None, "", "unseen", texts[0] * 2]))
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    docs = list(enumerate(texts, 1))
    got = sketch_search.search_texts(documents(docs), queries, 20)
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items, 20)


def test_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert sketch_search.search_texts(documents([]), queries).count() == 0
    assert sketch_search.search_texts(documents([(1, "a")]), queries.filter("item_id > 1")).count() == 0
