import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sentiflow.llm.kneser_ney import (
    _numbers,
    _packed_texts,
    _triple_rows,
    _unpack_words,
    discounts,
    score_documents,
    score_texts,
    text_triples,
    train,
    triple_contexts,
)

ROWS = [(1, "the cat sat on the mat the cat ran"), (2, "The dog sat\ton the mat"), (3, None), (4, ""), (None, "a cat a dog a cat"),
        (6, "été ÉTÉ the the the the"), (7, "the cat sat on a mat"), (7, "the cat sat on a mat"), (8, "  lead the end \n")]


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), None]


def slow_model(texts):
    """The same smoothing from plain dictionaries."""
    padded = [["<s>", *tokens(t)] for t in texts]
    triples = Counter(p for t in padded for p in zip(t, t[1:], t[2:]))
    pairs = Counter((b, c) for _, b, c in triples) + Counter((t[0], t[1]) for t in padded)
    single = Counter(w for t in texts for w in tokens(t))
    ways = Counter(b for _, b in pairs)
    d1, d2, d3 = (discounts([sum(c == k for c in x.values()) for k in range(1, 5)]) for x in (triples, pairs, ways))
    spare = sum(d3[min(c, 3)] for c in ways.values()) / len(pairs)

    def after(counts, discount, context, b, low):
        own = {x[-1]: c for x, c in counts.items() if x[:-1] == context}
        if not own:
            return low
        kept = own.get(b, 0) - discount[min(own.get(b, 0), 3)]
        return (kept + sum(discount[min(c, 3)] for c in own.values()) * low) / sum(own.values())

    def chance(a, b, c):
        low = (ways[c] - d3[min(ways[c], 3)]) / len(pairs) + spare / (len(single) + 1)
        return after(triples, d1, (a, b), c, after(pairs, d2, (b,), c, low))
    return chance, single


def test_scores_equal_plain_counts(spark, documents):
    docs = documents(ROWS)
    model = train(docs)
    chance, single = slow_model([t for _, t in ROWS])
    assert model.tokens == sum(single.values()) and model.distinct == len(single)
    asked = [*ROWS, (20, "unseen words the cat"), (21, "mat mat")]
    got = score_texts(documents(asked).select("doc_id", "n_chars", "text"), model).collect()
    want = []
    for doc_id, text in asked:
        own = tokens(text)
        want.append((doc_id, len(own), sum(single[w] > 0 for w in own), round(sum(math.log10(
            (single[w] + 1) / (model.tokens + len(single) + 1)) for w in own), 6),
            round(sum(math.log10(chance(*p)) for p in zip([None, "<s>", *own], ["<s>", *own], own)), 6)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got), key=str) == sorted(want, key=str)
    for before in (("on", "the"), ("<s>", "the"), (None, "<s>"), ("nothing", "the"), ("no", "thing")):
        assert sum(chance(*before, w) for w in [*single, "unseen"]) == pytest.approx(1)


def test_empty_training_table(spark, documents):
    model = train(documents(ROWS).filter("false"))
    rows = score_texts(documents(ROWS).select("doc_id", "text"), model).collect()
    assert len(rows) == len(ROWS) and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)


def test_each_range_of_the_model_serves_its_own_contexts(spark, documents):
    docs = documents(ROWS)
    home = {}
    for r in _packed_texts(docs, train(docs)).filter("rest IS NULL").collect():
        earlier, before, _ = _unpack_words(r.words, r.earlier, r.before, r.token)
        for context in triple_contexts(earlier, before).tolist():
            assert home.setdefault(context, r.range) == r.range
    assert len(set(home.values())) > 1


def test_ranges_do_not_repeat_the_hashes_of_frequent_words(spark, documents):
    docs = documents([(i, " ".join(f"w{k * (i + 1) % 61}" for k in range(300))) for i in range(30)])
    rows = _packed_texts(docs, train(docs)).filter("rest IS NULL").collect()
    # only the marks of start and end are written in full
    assert len(rows) > 1 and all(len(_numbers(r.words, "<u8")) <= 2 for r in rows)
    read = [_unpack_words(r.words, r.earlier, r.before, r.token)[2] for r in rows]
    assert len({word for words in read for word in words.tolist()}) == 62


def test_packing_texts_takes_little_memory_a_token(tmp_path):
    np.zeros(1, "<u8").tofile(tmp_path / "common")
    texts = pa.array([" ".join(f"w{i * i % 50021}" for i in range(10000))] * 100)
    bounds = np.arange(1, 128, dtype=np.uint64) << np.uint64(25)
    text_triples(texts[:1], tmp_path.as_uri())
    tracemalloc.start()
    try:
        triples = text_triples(texts, tmp_path.as_uri())
        cut = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        _triple_rows(bounds, *triples)
        packed = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(triples[1]) == 1000100
    assert cut < 35 * len(triples[1]) and packed < 65 * len(triples[1])


def test_the_word_before_the_last_counts(spark, documents):
    model = train(documents([(i, t) for i, t in enumerate(["a x b", "c x d"] * 5)]))
    rows = score_texts(documents([(1, "a x b"), (2, "a x d")]).select("doc_id", "text"), model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert scores[1] > scores[2] + 0.5


def test_held_out_texts_are_less_surprising_than_by_single_words(spark, data_dir):
    rows = score_documents(spark, os.path.join(data_dir, "sf0.01")).filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
