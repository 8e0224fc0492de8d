"""Near-duplicate vectors by hierarchical navigable small-world graphs.

The vectors of a label are dealt into shards, and each shard gets a graph: nested layers, each a
sixteenth of the one below, with links to near but mutually distant neighbours.  Every vector then
queries every shard of its label.  A search keeps a beam of the best nodes; it is widened while a
beam is full of links, and for all queries while a sample compared with the whole shard shows a
missed link.  Found pairs are verified in double precision and only counted and joined in place.

All queries of a block take their steps together, as array operations.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import components, local_roots, stored
from sentiflow.llm.vectors import from_bytes, matrix, usable_vectors

LINKS, BEAM, CHUNK, ENTRIES = 16, 64, 512, 4
#: Pairs compared at a time, so that their vectors stay in the processor's cache.
BLOCK = 2048
SHARD = 8192


def _similarity(x: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Of each query with its own row of nodes; missing nodes (-1) are infinitely far."""
    found = np.einsum("qkd,qd->qk", x[nodes], queries, optimize=True)
    return np.where(nodes < 0, -np.inf, found)


def beam_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """Nodes and similarities of each query's best ``beam`` nodes, best first."""
    n, size = len(queries), len(links)
    nodes = np.full((n, beam), -1)
    nodes[:, :entry.shape[1]] = entry[:, :beam]
    scores = _similarity(x, queries, nodes)
    spent = nodes < 0
    seen = np.full(n * size, -1, np.int32)  # by query and node: each is compared once
    seen[(np.arange(n)[:, None] * size + nodes)[~spent]] = 0
    active = np.arange(n)
    while len(active):
        own, score, done = nodes[active], scores[active], spent[active]
        steps = min(beam, max(ENTRIES, beam // 16))
        pick = np.argpartition(np.where(done, np.inf, -score), steps - 1, axis=1)[:, :steps]
        row, column = np.nonzero(~np.take_along_axis(done, pick, 1))
        np.put_along_axis(done, pick, True, 1)
        near = links[own[row, pick[row, column]]]
        key = active[row][:, None] * size + near
        at = np.flatnonzero((near >= 0) & (seen[key] < 0))
        key, order = key.ravel()[at], np.arange(len(at))
        seen[key] = order  # of equal ones the last is kept
        at = at[seen[key] == order]
        row, node = row[at // near.shape[1]], near.ravel()[at]
        found = np.concatenate([np.einsum("kd,kd->k", x[node[i:i + BLOCK]], queries[active[row[i:i + BLOCK]]])
                                for i in range(0, len(node), BLOCK)] or [score[0, :0]])
        better = found > score.min(1)[row]
        row, node, found = row[better], node[better], found[better]
        counts = np.bincount(row, minlength=len(active))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + beam
        every = np.pad(own, ((0, 0), (0, counts.max())), constant_values=-1)
        value = np.pad(score, ((0, 0), (0, counts.max())), constant_values=-np.inf)
        every[row, place] = node
        value[row, place] = found
        best = np.argpartition(-value, beam - 1, axis=1)[:, :beam]
        nodes[active] = own = np.take_along_axis(every, best, 1)
        scores[active] = np.take_along_axis(value, best, 1)
        done = np.take_along_axis(np.pad(done, ((0, 0), (0, counts.max()))), best, 1) | (own < 0)
        spent[active] = done
        active = active[~done.all(1)]
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def spread_links(x: np.ndarray, own: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
    """From each row of candidates up to ``count``: near ones that are not nearer to one chosen
    before than to the node itself; then the nearest of the others."""
    nodes = np.where(nodes == own[:, None], -1, nodes)
    score = _similarity(x, x[own], nodes)
    order = np.argsort(-score, axis=1, kind="stable")
    nodes, score = np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)
    between = x[nodes]
    between = between @ between.transpose(0, 2, 1)  # of all candidates of a row with each other
    taken, hidden = np.zeros(nodes.shape, bool), nodes < 0
    for j in range(nodes.shape[1]):
        free = ~hidden[:, j] & (taken.sum(1) < count)
        taken[:, j] = free
        hidden |= free[:, None] & (between[:, j] > score)
    rank = np.argsort(np.where(nodes < 0, 2, ~taken), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(nodes, rank, 1)


class SmallWorld:
    """Graph over the rows of ``x``, which have length one."""

    def __init__(self, x: np.ndarray, layers: list[np.ndarray] | None = None):
        self.x = x
        self.sizes = [len(x)]
        while self.sizes[-1] > 4 * BEAM:
            self.sizes.append(self.sizes[-1] // LINKS)
        self.layers = layers or []
        if layers is None:  # a layer holds the first rows of the one below
            for depth in reversed(range(len(self.sizes) - 1)):
                self.layers.insert(0, self._build(depth))

    def entries(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Where a search of layer ``depth`` starts."""
        top = self.sizes[-1]
        found = np.argsort(-(queries @ self.x[:top].T), axis=1)[:, :ENTRIES]
        for links in reversed(self.layers[len(self.layers) - (len(self.sizes) - 2 - depth):]):
            found = beam_search(self.x, links, queries, found, 2 * ENTRIES)[0]
        return found

    def _build(self, depth: int) -> np.ndarray:
        size, x = self.sizes[depth], self.x
        links = np.full((size, 2 * LINKS), -1)
        for start in range(0, size, CHUNK):
            own = np.arange(start, min(size, start + CHUNK))
            among = own[np.argsort(-(x[own] @ x[own].T), axis=1)[:, :BEAM // 2 + 1]]
            near = among
            if start:
                entry = self.entries(x[own], depth)
                entry = np.where(entry < start, entry, 0)
                near = np.concatenate([beam_search(x, links, x[own], entry, BEAM)[0], among], 1)
            links[own, :LINKS] = spread_links(x, own, near, LINKS)
            self._link_back(links, own)
        return links

    def _link_back(self, links: np.ndarray, own: np.ndarray) -> None:
        source, target = np.repeat(own, LINKS), links[own, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("kd,kd->k", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        new = np.full((len(nodes), 2 * LINKS), -1)
        fits = place < 2 * LINKS
        new[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), CHUNK):
            part = nodes[at:at + CHUNK]
            both = np.concatenate([links[part], new[at:at + CHUNK]], 1)
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            links[part] = spread_links(self.x, part, both, 2 * LINKS)

    def near(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and node with similarity of ``least`` or more."""
        sample = np.arange(0, len(queries), 64)
        exact = (queries[sample] @ self.x.T >= least).sum(1)
        waiting, beam = np.arange(len(queries)), BEAM
        while len(waiting) and 8 * beam < len(self.x) and self.layers:  # beyond, a full scan costs less
            parts = [waiting[i:i + CHUNK] for i in range(0, len(waiting), CHUNK)]
            found = [beam_search(self.x, self.layers[0], queries[p], self.entries(queries[p], 0), beam) for p in parts]
            nodes, scores = (np.concatenate(f) for f in zip(*found, strict=True))
            hits, full = scores >= least, scores[:, -1] >= least
            counts = np.full(len(queries), -1)
            counts[waiting] = np.where(full, -1, hits.sum(1))
            if ((counts[sample] >= 0) & (counts[sample] < exact)).any():
                beam *= 2  # the audit found a missed link
                continue
            row, column = np.nonzero(hits & ~full[:, None])
            yield waiting[row], nodes[row, column]
            waiting, beam = waiting[full], beam * 4
        for i in range(0, len(waiting), CHUNK):  # a beam as wide as the shard
            row, column = np.nonzero(queries[waiting[i:i + CHUNK]] @ self.x.T >= least)
            yield waiting[i:i + CHUNK][row], column


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # the squares of large values stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _graphs(rows: DataFrame) -> DataFrame:
    """One row per shard of a label with its ids, unit vectors and graph."""
    def build(table: pa.Table) -> pa.Table:
        unit, sink = _unit(matrix(table["embedding"])), io.BytesIO()
        np.savez(sink, *[layer.astype(np.int32) for layer in SmallWorld(unit.astype(np.float32)).layers])
        one = {c: table[c][:1].combine_chunks() for c in ("label", "width", "shard", "lanes")}
        ids = pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64()))
        return pa.table({**one, "ids": ids, "vectors": pa.array([unit.tobytes()], pa.binary()),
                         "graph": pa.array([sink.getvalue()], pa.binary())})
    shards = rows.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD).alias("n"))
    dealt = rows.join(shards, ["label", "width"]).withColumn("shard", F.expr("CAST(pmod(xxhash64(vec_id), n) AS INT)"))
    dealt = dealt.withColumn("lanes", F.ceil(F.sqrt("n")).cast("int"))
    return dealt.select("label", "width", "shard", "lanes", "vec_id", "embedding").groupBy("label", "width", "shard").applyInArrow(
        build, "label int, width int, shard int, lanes int, ids array<long>, vectors binary, graph binary")


def _links(graphs: DataFrame, least: float) -> DataFrame:
    """Query shards with the vectors of the same and later shards of their label.

    The shards of a label are dealt into lanes, on either side of the join, and each pair of lanes
    meets on its own: as many tasks as shards, for copies of a shard that grow with their root.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = np.array(row["ids"]), from_bytes(row["vectors"], row["width"])
                own, queries = np.array(row["own_ids"]), from_bytes(row["own_vectors"], row["width"])
                with np.load(io.BytesIO(row["graph"])) as layers:
                    graph = SmallWorld(vectors.astype(np.float32), [layers[k] for k in layers.files])
                a, b = [own[:0]], [ids[:0]]
                for query, node in graph.near(queries.astype(np.float32), least - 1e-5):
                    exact = np.concatenate([np.einsum("kd,kd->k", queries[query[i:i + 65536]], vectors[node[i:i + 65536]])
                                            for i in range(0, len(query), 65536)] or [np.zeros(0)])
                    keep = (exact >= least) & (own[query] != ids[node])
                    a.append(own[query[keep]])
                    b.append(ids[node[keep]])
                a, b = np.concatenate(a), np.concatenate(b)
                nodes, roots = local_roots(a, b)
                ends = a if row["same"] else np.concatenate([a, b])  # within a shard both ends query
                yield pa.record_batch({"vec_id": nodes, "root": roots, "links": np.bincount(
                    np.searchsorted(nodes, ends), minlength=len(nodes)).astype(np.int64)})
    lane, every = F.expr("shard % lanes"), F.explode(F.expr("sequence(0, lanes - 1)"))
    own = graphs.select("label", "width", every.alias("lane"), lane.alias("own_lane"), F.col("shard").alias("own"),
                        F.col("ids").alias("own_ids"), F.col("vectors").alias("own_vectors"))
    asked = graphs.select("*", lane.alias("lane"), every.alias("own_lane"))
    pairs = asked.join(own, ["label", "width", "lane", "own_lane"]).filter("shard <= own").withColumn("same", F.expr("shard = own"))
    return pairs.select("width", "same", "ids", "vectors", "graph", "own_ids", "own_vectors").mapInArrow(
        run, "vec_id long, root long, links long")


def near_duplicate_vectors(table: DataFrame, least: float = 0.98) -> DataFrame:
    """Per row ``n_links``, the other vectors of its label with cosine of ``least`` or more;
    ``component_id``, the smallest vec_id reachable over links; and ``kept``, true for that one.

    Vectors without a label or that cannot be used link with nothing.
    """
    graphs = stored(_graphs(usable_vectors(table.filter("label IS NOT NULL"))), "vector_graphs")
    links = stored(_links(graphs, least), "vector_links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    rows = table.select("vec_id").join(counts, "vec_id", "left").join(joined, "vec_id", "left")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
