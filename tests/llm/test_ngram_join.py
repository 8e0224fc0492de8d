import random

import numpy as np
import pytest

from sentiflow.llm import ngram_join
from sentiflow.llm.components import components
from sentiflow.llm.ngram_join import choose_bands, one_of_each, similar_documents


def slow_roots(pairs):
    root = {n: n for p in pairs for n in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(-60, 60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    pairs += [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    rng.shuffle(pairs)
    edges = spark.createDataFrame([*pairs, (None, 3)], "x long, y long").repartition(7)
    want = slow_roots([p for p in pairs if p[0] != p[1]])
    assert dict(map(tuple, components(edges).collect())) == want
    assert components(edges.filter("false")).count() == 0


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_join(rows):
    sets = [grams(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = {i: i for i in range(len(rows))} | slow_roots(pairs)
    links = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows))
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[root[i]] = min(doc_id, ids.get(root[i], doc_id))
    return [(d, ids.get(root[i]), int(links[i])) for i, (d, _) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    out = [(9001, None), (9002, ""), (9003, " \n "), (None, "no id here at all my friend"), (9004, "short one"), (9005, "Short  ONE"),
           (9006, "same id"), (9006, "same id"), (9006, "other text with this id"), (None, "No id here at all my friend")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append((len(out) * 7 % 1000, " ".join(copy)))
    return out


@pytest.mark.parametrize("block", [500, 7])
def test_join_equals_all_pairs(documents, rows, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    got = similar_documents(documents(rows)).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got), key=str) == sorted(slow_join(rows), key=str)


def test_one_of_each_class_stays(documents, rows):
    docs = documents(rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or -1 for r in kept.collect()))
    classes = {c if c is not None else -1 for d, c, _ in slow_join(rows)}
    assert set(got) == classes | {9001, 9002, 9003}


def test_bands_reach_the_recall():
    bands, size = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** size) ** bands >= 0.999 and bands * size <= 128
