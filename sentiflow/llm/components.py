"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.sources.storage import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe from lost executors."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with lines before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the pairs (a, b), and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return nodes, nodes[root]


def _contract(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges by edges from its nodes to their smallest node there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            node, root = local_roots(*map(np.concatenate, zip(*parts, strict=True)))
            far = node != root
            yield pa.record_batch({"a": node[far], "b": root[far]})
    return edges.mapInArrow(run, "a long, b long")


def _star(edges: DataFrame) -> DataFrame:
    """Hang the neighbours of each node below the smallest of them: first those above the node,
    then the node itself and those below it.  Components stay as they are."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    up = both.filter("b > a").join(low, "a").selectExpr("b AS a", "low AS b")
    least = up.groupBy("a").agg(F.min("b").alias("low"))
    down = up.join(least, "a")
    return down.select("a", F.col("low").alias("b")).union(
        down.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges``.

    The first two columns are the ends of an edge; edges with a null end are ignored.  Nodes that
    have no edge to another node are left out.
    """
    a, b = edges.columns[:2]
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    current, known = stored(_contract(pairs), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known:
            break
        known = state
        current = stored(_star(current), "components")
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

