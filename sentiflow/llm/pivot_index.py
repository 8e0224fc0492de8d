"""Nearest vectors by the order in which they see a few pivots.

Vectors that are near each other rank the pivots alike.  Each vector is represented by its nearest
pivots in order and posted under each of them with its place.  A query walks the posting lists of
its own pivots and sums how well the places agree, which ranks candidates by the footrule distance
of the two orders; the best share of them is reranked by the inner product itself.  Vectors are
lifted to equal length first, so that near means a large inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.components import stored
from sentiflow.llm.vectors import from_bytes, matrix, usable_vectors

#: Pivots, a fixed sample of the vectors, and how many of them represent a vector.
PIVOTS, PREFIX = 256, 64
BLOCK, QUERY_BLOCK = 16_384, 512
#: Part of each block that is reranked; half of it misses a tenth of the neighbours in large dense groups.
SHARE = 0.3


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more component that gives each the length ``longest``.  To a query whose
    own is 0, a smaller angle then means a larger inner product, however long the vectors were."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - np.einsum("nd,nd->n", vectors, vectors), 0))])


class PivotIndex:
    """Inverted file of one block: for each pivot its vectors and the places it has with them."""

    def __init__(self, order: np.ndarray, pivots: int):
        pivot = order.ravel()
        by_pivot = np.argsort(pivot, kind="stable")
        self.rows = by_pivot // max(order.shape[1], 1)
        self.places = (by_pivot % max(order.shape[1], 1)).astype(np.int32)
        self.starts = np.searchsorted(pivot[by_pivot], np.arange(pivots + 1))
        self.size = len(order)

    def candidates(self, order: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows of least footrule distance to ``order``, and all that tie with the last
        of them; an absent pivot has the place after the last."""
        agreement = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(order):
            post = slice(self.starts[pivot], self.starts[pivot + 1])
            agreement[self.rows[post]] += len(order) - np.maximum(self.places[post], place)
        if count >= self.size:
            return np.arange(self.size)
        least = np.partition(agreement, self.size - count)[self.size - count]
        return np.flatnonzero(agreement >= least)


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors packed into blocks of about ``size``, with the number of each."""
    count = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        data = matrix(table["embedding"]).tobytes()
        return pa.table({name: table[name][:1], f"{name}_ids": pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())),
                         f"{name}_vectors": pa.array([data], pa.binary())})
    keyed = rows.select("vec_id", "embedding", F.expr(f"CAST(pmod(xxhash64(vec_id), {count}) AS INT)").alias(name))
    return stored(keyed.groupBy(name).applyInArrow(
        pack, f"{name} int, {name}_ids array<long>, {name}_vectors binary"), "pivot_blocks")


def nearest_vectors(table: DataFrame, queries: str, k: int = 20, share: float = SHARE) -> DataFrame:
    """For the rows that the condition ``queries`` selects, their ``k`` nearest other rows by inner
    product: query_id, rank, vec_id and score, ties to the smaller vec_id.

    ``share`` of each block is reranked.  Vectors that cannot be used take no part; nor do those
    whose length differs from the most common one.
    """
    vectors = usable_vectors(table)
    common = vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = common.width if common else 1
    vectors = vectors.filter(F.col("width") == width)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").toArrow()
    pivots = matrix(sample["embedding"]) if sample.num_rows else np.ones((1, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, ids, x, seen = None, None, None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != last:
                    last, ids, x = row["block"], np.array(row["block_ids"]), from_bytes(row["block_vectors"], width)
                    longest = np.linalg.norm(x, axis=1).max()
                    seen = lifted(pivots, longest)
                    seen /= np.linalg.norm(seen, axis=1, keepdims=True)
                    index = PivotIndex(pivot_order(lifted(x, longest), seen), len(seen))
                own = from_bytes(row["part_vectors"], width)
                orders = pivot_order(np.column_stack([own, np.zeros(len(own))]), seen)
                count = max(50 * k, int(share * len(ids)))
                out = []
                for query, vector, order in zip(row["part_ids"], own, orders, strict=True):
                    near = index.candidates(order, count)
                    near = near[ids[near] != query]
                    score = np.einsum("kd,d->k", x[near], vector)  # copies score alike at every place
                    best = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(best), query), ids[near[best]], score[best]))
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(
                    np.concatenate, zip(*out, strict=True)), strict=True)))

    blocks = _blocks(vectors, BLOCK, "block")
    parts = _blocks(vectors.filter(queries), QUERY_BLOCK, "part")
    numbers = F.broadcast(blocks.select("block"))  # one number per block of vectors
    asked = parts.join(numbers, F.expr("part >= 0 AND block >= 0"))
    found = asked.join(blocks, "block").sortWithinPartitions("block").mapInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth vec_id."""
    return nearest_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id % 20 = 0")
