"""How text filters interact: what each removes at every place in every order of the filters.

Documents are counted once, by part and by the set of filters that they fail.  A part's counts
form a table with one axis of length two (pass, fail) for each filter; the documents that a step
of an order keeps or removes are a sum over that table, with pass, fail or all taken on each axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.components import stored

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty if null), ``digest`` of the text, and for each filter
    of single texts whether it fails: ``A`` under 50 words, ``B`` under 65 % distinct words, ``C``
    over 5 % capital letters, ``D`` holds one of ``#$%&*|``.  A null text is empty."""
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return rows.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * capitals.cast("long") > 5 * F.length("text").cast("long")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"))


def add_copies(rows: DataFrame, name: str) -> DataFrame:
    """``name``: whether a smaller ``doc_id`` has the same ``digest``.  A row without an id is no
    copy and has none.  ``rows`` is read twice."""
    first = rows.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    found = rows.join(first.withColumn("is_first", F.lit(True)), ["digest", "doc_id"], "left")
    return found.withColumn(name, F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("is_first")


def step_selectors(count: int) -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All orders of ``count`` filters and, for each of their steps, what to take on each axis of
    the table (steps by filters by two): for documents removed there and for those kept."""
    orders = list(permutations(range(count)))
    removed = np.full((len(orders), count, count, 2), ALL)
    for i, order in enumerate(orders):
        for step, now in enumerate(order):
            removed[i, step, now] = FAIL
            removed[i, step + 1:, now] = PASS
    kept = removed.copy()
    for i, order in enumerate(orders):
        kept[i, range(count), order] = PASS
    return orders, removed.reshape(-1, count, 2), kept.reshape(-1, count, 2)


def take(tables: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sums over tables (parts by two for each filter by measures) for each selector: parts by
    selectors by measures."""
    axes = list(range(1, selectors.shape[1] + 1))
    part, measure, step = 0, len(axes) + 1, len(axes) + 2
    chosen = [x for axis in axes for x in (selectors[:, axis - 1], [step, axis])]
    return np.einsum(tables, [part, *axes, measure], *chosen, [part, step, measure], optimize="greedy")


def audit_orders(rows: DataFrame, filters: list[str], flags: list[str]) -> DataFrame:
    """What every filter removes at each step of each order of ``filters``, by ``part``.

    ``rows`` has a boolean column for each filter (true: the document fails it) and for each flag;
    null counts as false, and repeated rows count each.  Filter names are single letters.  Result:
    ``part``, ``filter_order``, ``step`` from 1, and counts of documents: ``kept`` after the step,
    ``removed`` there, ``redundant`` (fail the step's filter, but went earlier), ``unique_fails``
    (fail that filter only), ``<flag>_lost`` (flagged and removed there) and ``shapley``, the
    filter's removed documents summed over all orders.  A table without rows has no parts.
    """
    count = len(filters)
    cell = sum(F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << count - 1 - i) for i, f in enumerate(filters))
    cells = rows.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("cell", F.array("n", *flags).alias("n"))).alias("cells"))
    orders, removing, keeping = step_selectors(count)
    names = pa.array(["".join(filters[i] for i in order) for order in orders])
    now = np.array(orders).ravel()
    only = np.where(np.eye(count, dtype=int)[now][..., None], FAIL, PASS)
    failing = np.where(np.eye(count, dtype=int)[now][..., None], FAIL, ALL)

    def count_steps(part: str, cells: pa.Array) -> pa.RecordBatch:
        table = np.zeros((2 ** count, 1 + len(flags)), np.int64)
        table[cells.field("cell").to_numpy()] = cells.field("n").flatten().to_numpy().reshape(len(cells), -1)
        table = table.reshape(1, *[2] * count, -1)
        removed, kept = take(table, removing)[0], take(table, keeping)[0, :, 0]
        by_filter = np.bincount(now, removed[:, 0], count).astype(np.int64)
        columns = {"kept": kept, "removed": removed[:, 0], "redundant": take(table, failing)[0, :, 0] - removed[:, 0],
                   "unique_fails": take(table, only)[0, :, 0],
                   **{f"{f}_lost": removed[:, i + 1] for i, f in enumerate(flags)}, "shapley": by_filter[now]}
        return pa.record_batch({
            "part": pa.array([part] * len(now)), "filter_order": names.take(pa.array(np.arange(len(now)) // count)),
            "step": pa.array(np.arange(len(now)) % count + 1, pa.int32()), **columns})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield count_steps(batch.column("part")[i].as_py(), batch.column("cells")[i].values)

    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{f}_lost" for f in flags], "shapley"]
    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def flagged(labels: DataFrame) -> DataFrame:
    """``doc_id`` with ``good`` (quality 1) and ``toxic`` (toxic 1); of repeated ids any row may say so."""
    return labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters of ``text_failures`` and of ``E``, which fails copies of a text with
    a smaller ``doc_id``, for each source."""
    rows = add_copies(stored(text_failures(docs), "filter_audit"), "E")
    return audit_orders(rows.join(flagged(labels), "doc_id", "left"), list("ABCDE"), ["good", "toxic"])


def audit_documents(spark: SparkSession, base: str) -> DataFrame:
    return audit_text_filters(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")))
