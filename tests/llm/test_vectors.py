import os

import numpy as np
import pytest

from sentiflow.llm import pivot_index, small_world
from sentiflow.llm.pivot_index import nearest_vectors
from sentiflow.llm.small_world import SmallWorld, near_duplicate_vectors

ODD = [(9000, None, 1), (9001, [0.0, 0.0, 0.0], 1), (9002, [1.0, float("nan"), 0.0], 1), (9003, [1.0, None, 0.0], 1),
       (9004, [1.0, 0.0], 1), (9005, [float("inf"), 0.0, 0.0], 1), (None, [1.0, 0.0, 0.0], 1), (9006, [1.0, 0.0, 0.0], None),
       (9007, [], 2)]
SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 3))
    rows = [(int(i), [float(np.float32(v)) for v in centres[rng.integers(12)] * rng.uniform(.5, 2) + rng.normal(0, .05, 3)],
             int(rng.integers(3))) for i in rng.permutation(n)]
    return rows, spark.createDataFrame([*rows, *ODD, rows[0]], SCHEMA).repartition(3)


@pytest.mark.parametrize("shard", [8192, 40])
def test_links_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(small_world, "SHARD", shard)
    rows, data = table(spark)
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, 10**9).min(1))
    want = {(int(i), int(n), int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(1), root, strict=True)}
    want |= {(i, 0, i, None if i is None else True) for i, _, _ in ODD}
    got = [tuple(r) for r in near_duplicate_vectors(data).collect()]
    assert set(got) == want and len(got) == len(want) + 1


def test_graph_search_finds_groups():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 32))
    x[500:900] = x[0] + rng.normal(0, .01, (400, 32))
    x[1000:1900:2] = x[1001:1901:2] + rng.normal(0, .01, (450, 32))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    x = x[rng.permutation(len(x))]
    graph = SmallWorld(x)
    assert len(graph.layers) == 1
    found = {(int(a), int(b)) for q, n in graph.near(x, 0.98) for a, b in zip(q, n, strict=True)}
    assert found == set(zip(*(i.tolist() for i in np.nonzero(x @ x.T >= 0.98)), strict=True))


def test_links_are_chosen_without_reading_candidates_again(monkeypatch):
    read, similarity = [], small_world._similarity
    monkeypatch.setattr(small_world, "_similarity", lambda x, queries, nodes: read.append(nodes.size) or similarity(x, queries, nodes))
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 16)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    own, nodes = np.arange(100), np.stack([rng.permutation(500)[:60] for _ in range(100)])
    links = small_world.spread_links(x, own, nodes, 8)
    assert sum(read) <= nodes.size
    for i, row in zip(own, nodes, strict=True):
        near = sorted((n for n in row.tolist() if n != i), key=lambda n: -(x[n] @ x[i]))
        taken = []
        for n in near:
            if len(taken) < 8 and all(x[n] @ x[t] <= x[n] @ x[i] for t in taken):
                taken.append(n)
        assert links[i].tolist() == [*taken, *(n for n in near if n not in taken)][:8]


def test_nearest_equal_all_pairs_when_all_are_reranked(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 100)
    rows, data = table(spark, 200)
    x, ids = np.array([r[1] for r in rows] + [[1.0, 0, 0]]), np.array([r[0] for r in rows] + [9006])
    got = {}
    for r in nearest_vectors(data, "vec_id % 20 = 0", k=5, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for query, found in got.items():
        score = x @ x[ids == query][0]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        assert [v for v, _ in found] == ids[order].tolist() and np.allclose([s for _, s in found], score[order])


def test_copies_go_by_the_smallest_ids(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 16))
    ids = rng.permutation(6000)
    copies = ids % 3 == 1
    x[copies] = x[0]
    data = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, x, strict=True)], SCHEMA)
    asked = np.sort(ids[copies])[[0, 700, 1999]].tolist()
    rows = nearest_vectors(data, f"vec_id IN ({', '.join(map(str, asked))})", k=5).collect()
    scores = np.einsum("kd,d->k", x, x[0])
    for query in asked:
        best = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:5]
        assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_recall_of_the_index(spark, data_dir):
    data = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = data.toPandas()
    x, ids = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy()
    got = nearest_vectors(data, "vec_id % 20 = 0").groupBy("query_id").agg({"vec_id": "collect_list"}).collect()
    hits = []
    for query, found in got:
        score = np.where(ids == query, -np.inf, x @ x[ids == query][0])
        hits.append(len(set(found) & set(ids[np.argsort(-score)[:20]].tolist())) / 20)
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 0.9


def test_recall_on_a_full_block_with_a_large_group():
    rng, size = np.random.default_rng(5), pivot_index.BLOCK
    x = rng.normal(size=(size, 64))
    x[:size // 2] = x[0] + 0.1 * rng.normal(size=(size // 2, 64))
    x = x[rng.permutation(size)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    order = pivot_index.pivot_order(x, x[:pivot_index.PIVOTS])
    index = pivot_index.PivotIndex(order, pivot_index.PIVOTS)
    hits = [np.isin(np.argsort(-(x @ x[q]))[1:21], index.candidates(order[q], int(pivot_index.SHARE * size))).mean()
            for q in range(0, size, 164)]
    assert np.mean(hits) >= 0.9


def test_recall_for_vectors_of_very_different_lengths(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40, 32))[rng.integers(0, 40, 6000)] + 0.7 * rng.normal(size=(6000, 32))
    x *= np.exp(rng.normal(size=(6000, 1)))
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA)
    got = nearest_vectors(data, "vec_id % 50 = 0").groupBy("query_id").agg({"vec_id": "collect_list"}).collect()
    hits = [np.isin([i for i in np.argsort(-(x @ x[query])) if i != query][:20], found).mean() for query, found in got]
    assert len(hits) == 120 and np.mean(hits) >= 0.9


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_vectors(empty, "vec_id % 20 = 0").count() == 0
