"""Joining documents whose sets of word n-grams are alike.

1. Every text becomes its set of n-grams of words.  Texts with equal sets are one node.
2. MinHash values of the set are grouped in bands.  Nodes that share a band's hash are candidates,
   and candidates of candidates form a cluster.
3. The members of each cluster are compared pair by pair on their full sets.  A large cluster is
   cut into blocks, and each pair of blocks is a task, so that no group has to fit into one.

A pair at the threshold shares a band with the chance that is asked for.  Pairs are counted where
they are found and are never written out, so large groups of copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import components, free_name, local_roots, stored
from sentiflow.llm.subwords import batches_of_texts
from sentiflow.llm.words import PRIME, hash_words, mixed, text_words

BLOCK = 500


def choose_bands(threshold: float, recall: float, most: int = 128) -> tuple[int, int]:
    """The largest row count, and the bands it needs, with which pairs at ``threshold`` share a
    band with chance ``recall``, from at most ``most`` hash values."""
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= most:
            best = bands, rows
    if best is None:
        raise ValueError("no bands reach this recall; allow more hash values")
    return best


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text its sorted n-gram hashes.  Words are lower-cased; a text of fewer than ``n`` words
    is one n-gram, and one without words has none."""
    words, codes, owner = text_words(pc.utf8_lower(texts.cast(pa.large_string())))
    hashes = hash_words(words)[codes] if len(codes) else np.zeros(0, np.uint64)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    with np.errstate(over="ignore"):
        grams = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
        for k in range(n):
            grams = grams * PRIME + hashes[k:k + len(grams)]
        grams, out = mixed(grams), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= n:
                out.append(np.unique(grams[a:b - n + 1]))
            else:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = short * PRIME + h
                out.append(mixed(np.array([short] if b > a else [], np.uint64)))
    return out


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per set and band; the sets must not be empty."""
    if not sets:
        return np.zeros((0, bands), np.int64)
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), bands), np.uint64)
    with np.errstate(over="ignore"):
        for band in range(bands):
            value = np.full(len(sets), band, np.uint64)
            for k in range(band * rows, band * rows + rows):
                low = np.minimum.reduceat(items * factors[k] + shifts[k], starts)
                value = mixed(value * PRIME + low)
            out[:, band] = value
    return out.view(np.int64)


def _node(one: np.ndarray) -> int | None:
    """Identity of an n-gram set."""
    return xxhash.xxh3_64_intdigest(one.tobytes()) - (1 << 63) if len(one) else None


def _signed(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches, 4 << 20):
            sets = ngram_sets(batch.column("text"), n)
            full = [s for s in sets if len(s)]
            hashes = iter(band_hashes(full, bands, rows).tolist())
            yield pa.record_batch({
                "key": batch.column("key"), "doc_id": batch.column("doc_id"),
                "node": pa.array([_node(s) for s in sets], pa.int64()),
                "bands": pa.array([next(hashes) if len(s) else None for s in sets], pa.list_(pa.int64()))})
    return docs.select("key", "doc_id", "text").mapInArrow(run, "key long, doc_id long, node long, bands array<long>")


def _candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of nodes that share a band with another."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    linked = banded.join(least, "band").filter("node <> first").select("node", "first").distinct()
    return components(linked).withColumnRenamed("component", "cluster")


def linked_pairs(sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the later sets whose Jaccard similarity with it reaches ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    items, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1  # other n-grams are in no intersection
    place = np.cumsum(shared) - 1
    row, keep = np.repeat(np.arange(len(sets)), sizes), shared[column]
    row, column = row[keep], place[column[keep]]
    bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (row, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    for i in range(len(sets) - 1):
        # A set can only be alike to one of nearly its own size.
        near = i + 1 + np.flatnonzero(np.minimum(sizes[i + 1:], sizes[i]) >= threshold * np.maximum(sizes[i + 1:], sizes[i]))
        common = np.bitwise_count(bits[near] & bits[i]).sum(1, dtype=np.int64)
        yield i, near[common >= threshold * (sizes[near] + sizes[i] - common) - 1e-9]


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Compare blocks of clusters; per node the linked documents found there, and a node that it reaches."""
    def run(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        block = table["block"].to_numpy()
        one_block = table["low"][0].as_py() == table["high"][0].as_py()
        links, a, b = np.zeros(len(node), np.int64), [], []
        for i, found in linked_pairs([np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()], threshold):
            found = found if one_block else found[block[found] != block[i]]
            links[i] += copies[found].sum()
            links[found] += copies[i]
            a.append(np.full(len(found), node[i]))
            b.append(node[found])
        ends, roots = local_roots(np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]]))
        hit = np.flatnonzero(links)
        return pa.table({"node": node[hit], "links": links[hit], "root": roots[np.searchsorted(ends, node[hit])]})
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return pairs.groupBy("cluster", "low", "high").applyInArrow(run, "node long, links long, root long")


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999) -> DataFrame:
    """Per row of ``docs``: ``class_id``, the smallest doc_id reachable over links, and ``n_links``,
    the other rows whose similarity to it reaches ``threshold``.

    ``key`` identifies the row by its id and text.  A text without words links with nothing, and
    its class is itself.  A class without any doc_id has a null class_id.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    signed = stored(_signed(keyed, n, bands, rows), "ngram_join")
    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.min("bands").alias("bands"),
        F.min("doc_id").alias("first_id"))
    clusters = _candidate_clusters(nodes)
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = nodes.select("node", "key", "copies").join(clusters, "node").join(sizes, "cluster")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches, 4 << 20):
            sets = [s.tobytes() for s in ngram_sets(batch.column("text"), n)]
            yield batch.drop_columns(["text"]).append_column("grams", pa.array(sets, pa.binary()))
    texts = keyed.select("key", "text").join(chosen, "key").select(
        "cluster", "node", "copies", "blocks", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)").alias("block"), "text")
    members = texts.mapInArrow(grams, "cluster long, node long, copies long, blocks int, block int, grams binary")
    once = members.groupBy("node").agg(*[F.first(c).alias(c) for c in members.columns if c != "node"])
    verified = stored(_verified(once, threshold), "ngram_join")

    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(verified.select("node", "root"))
    of_node = nodes.select("node", "copies", "first_id").join(links, "node", "left").join(classes, "node", "left").select(
        "node", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    first = of_node.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return signed.select("key", "doc_id", "node").join(of_node.join(first, "component"), "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "key", "component")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class of similar documents: that with the smallest doc_id,
    or with the smallest key where ids are null or repeated.  Texts without words all stay."""
    found, key = similar_documents(docs, **options), free_name(docs, "key")
    best = found.filter("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best")).select(F.col("best.key").alias(key))
    kept = best.union(found.filter("component IS NULL").select("key"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def link_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes and link counts of all documents: five-word n-grams, similarity of 0.8 or more."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return similar_documents(docs).select("doc_id", "class_id", "n_links")
