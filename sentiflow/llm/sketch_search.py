"""Ranked lexical search that skips most documents by an upper bound of their score.

The impact of a term in a document depends on the document alone.  All impacts of a document fold
into a sketch: each term has a place by its hash, and a place holds the greatest impact there.
Looking up a query's terms in the sketch thus never gives less than the true score.  Sketches of
many documents times the term weights of many queries give all bounds at once; documents are then
scored exactly in the order of falling bounds, until none left can reach the k-th best score.

Every task keeps its best documents for each query, and Spark ranks those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.subwords import batches_of_texts
from sentiflow.llm.words import hash_words, text_words

#: Text of the queries that go over the documents together; more queries take more passes.
BLOCK_CHARS = 1 << 20
#: Places of a sketch, and documents whose sketches are in memory together.
WIDTH, GROUP = 4096, 512
#: By byte: a space for ASCII characters that are no letters or digits, lower case for A to Z.
_BYTES = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Terms of texts, runs of letters, digits and characters beyond ASCII: the distinct ones, the
    term at each place and the text of each place."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, ends, data = texts.buffers()
    if data is None or not len(texts):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    plain = pa.py_buffer(_BYTES[np.frombuffer(data, np.uint8)])
    return text_words(pa.LargeStringArray.from_buffers(len(texts), ends, plain, offset=texts.offset))


@dataclass
class QueryBlock:
    """Queries by number: their ids, all their distinct terms, and the terms of each."""
    ids: list[int]
    terms: pa.Array
    own: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None]) -> QueryBlock:
        terms, codes, owner = text_terms(pa.array(texts, pa.large_string()))
        return cls(ids, terms, [np.unique(codes[owner == i]) for i in range(len(ids))])

    def place(self, words: pa.Array) -> np.ndarray:
        """The number of each word among the terms, -1 for others."""
        found = pc.index_in(words, value_set=self.terms)
        return pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Statistics:
    documents: int
    occurrences: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """Weight of each term: the rarer, the greater."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))
                         for df in self.holding.tolist()], np.int64)

    def impacts(self, counts: np.ndarray, sizes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``counts`` times in document ``doc``; ``sizes`` are the terms
        of all documents."""
        m = np.array([50 + 50 * n * self.documents // max(self.occurrences, 1) for n in sizes.tolist()], np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 20 * m[doc])


def corpus_statistics(docs: DataFrame, block: QueryBlock) -> Statistics:
    """Documents with a term, all their terms, and the documents that hold each term of the block."""
    count = len(block.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(count + 2, np.int64)
        for batch in batches_of_texts(batches, 4 << 20):
            words, codes, owner = text_terms(batch.column("text"))
            sums[count:] += len(np.unique(owner)), len(codes)
            term = block.place(words)[codes]
            held = np.unique(owner[term >= 0] * count + term[term >= 0])
            sums[:count] += np.bincount(held % max(count, 1), minlength=count)[:count]
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums > 0]})

    sums = np.zeros(count + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    return Statistics(int(sums[count]), int(sums[count + 1]), sums[:count])


class BestDocuments:
    """The ``k`` best documents of each query seen so far, equal scores by ``doc_id``."""

    def __init__(self, block: QueryBlock, statistics: Statistics, k: int):
        self.block, self.statistics, self.k = block, statistics, k
        self.weights = statistics.weights()
        self.scores = np.zeros((len(block.ids), k), np.int64)
        self.docs = np.full((len(block.ids), k), np.iinfo(np.int64).max)
        places = self._sketch_places(block.terms)
        #: Sketch places that the queries look up, and each query's weights there.
        self.used = np.unique(places)
        self.lookup = np.zeros((len(self.used), len(block.ids)))
        for i, own in enumerate(block.own):
            np.add.at(self.lookup[:, i], np.searchsorted(self.used, places[own]), self.weights[own])
        self.rescored = 0

    @staticmethod
    def _sketch_places(words: pa.Array) -> np.ndarray:
        return (hash_words(words) % np.uint64(WIDTH)).astype(np.int64)

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        words, codes, owner = text_terms(texts)
        if not len(words):
            return
        pairs, counts = np.unique(owner * len(words) + codes, return_counts=True)
        doc, word = np.divmod(pairs, len(words))
        impact = self.statistics.impacts(counts, np.bincount(owner, minlength=len(ids)), doc)
        place, term = self._sketch_places(words)[word], self.block.place(words)[word]
        for start in range(0, len(ids), GROUP):
            own = slice(*np.searchsorted(doc, [start, start + GROUP]))
            self._add_group(ids[start:start + GROUP], doc[own] - start, place[own], term[own], impact[own])

    def _add_group(self, ids: np.ndarray, doc: np.ndarray, place: np.ndarray, term: np.ndarray,
                   impact: np.ndarray) -> None:
        sketches = np.zeros((len(ids), WIDTH))
        np.maximum.at(sketches, (doc, place), impact)
        bounds = sketches[:, self.used] @ self.lookup
        exact, known = np.zeros((len(ids), len(self.block.terms)), np.int64), term >= 0
        exact[doc[known], term[known]] = impact[known]
        for query in np.flatnonzero((bounds >= np.maximum(self.scores[:, -1], 1)).any(axis=0)):
            self._rescore(query, ids, bounds[:, query], exact)

    def _rescore(self, query: int, ids: np.ndarray, bounds: np.ndarray, exact: np.ndarray) -> None:
        """Score documents by falling bound until the bound is below the k-th best score."""
        order, own = np.argsort(-bounds), self.block.own[query]
        for start in range(0, len(order), self.k):
            some = order[start:start + self.k]
            some = some[bounds[some] >= max(self.scores[query, -1], 1)]
            if not len(some):
                break
            scores = np.r_[self.scores[query], exact[np.ix_(some, own)] @ self.weights[own]]
            docs = np.r_[self.docs[query], ids[some]]
            best = np.lexsort((docs, -scores))[:self.k]
            self.scores[query], self.docs[query] = scores[best], docs[best]
            self.rescored += len(some)

    def rows(self) -> pa.RecordBatch:
        query, at = np.nonzero(self.scores)
        return pa.record_batch({"item_id": np.array(self.block.ids, np.int64)[query],
                                "doc_id": self.docs[query, at], "score": self.scores[query, at]})


def _search_block(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    statistics = corpus_statistics(docs, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(block, statistics, k)
        for batch in batches_of_texts(batches, 4 << 20):
            best.add(batch.column("doc_id").to_numpy(), batch.column("text"))
        yield best.rows()
    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Result: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0; equal scores
    rank by ``doc_id``.  Null and empty texts have no terms and so no results.  Rows without an id are left
    out.  Repeated documents rank side by side; of queries that share an id the first text counts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    queries = queries.filter("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.min("text").alias("text"))
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        if rows:
            found = found.union(_search_block(docs, QueryBlock.of(*map(list, zip(*rows, strict=True))), k))
    # every task returns k rows a query: rank them in slices first
    found = _ranked(found.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item_id", "slice")
    return _ranked(found, k, "item_id").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return search_texts(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark")))
