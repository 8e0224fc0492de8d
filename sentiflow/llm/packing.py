"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Pieces are packed online by best fit with a fixed
number of open bins: a piece goes into the open bin that it fills best, and when too many bins are
open the fullest closes.  The open bins are keyed by free space, with a bitset of the keys in use,
so each piece costs a few operations on one integer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.subwords import batches_of_texts, text_encoder, tokenizer_path, with_end_id

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Best fit over at most ``limit`` open bins of ``capacity``."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: dict[int, list[int]] = {}
        self.keys = 0  # bit f is set if a bin with f free places is open
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        one = bins.pop()
        if not bins:
            self.keys ^= 1 << free
        self.open -= 1
        return one

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a piece of ``length``, at most the capacity."""
        fitting = self.keys >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            one = self._take(free)
        else:
            free, one = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(one)
            self.keys |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.keys & -self.keys).bit_length() - 1)
        return one, self.capacity - free


def cut_pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``text`` (null: empty), add ``end_id`` and cut what exceeds ``capacity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches_of_texts(batches):
            ids, starts = with_end_id(*encoder.encode(batch.column("text")), end_id)
            sizes = np.diff(starts)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = piece * capacity
            length = np.minimum(sizes[doc] - begin, capacity)
            data, at = memoryview(ids.astype("<u4").tobytes()), (starts[doc] + begin) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(doc)),
                                   "piece": piece.astype(np.int32), "start": begin, "length": length,
                                   "ids_crc32": np.array(crc, np.int64)})
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int, tasks: int, open_bins: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, in ``tasks`` independent packings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield batch.append_column("sequence_id", pa.array(placed[:, 0] + first)).append_column(
                "offset", pa.array(placed[:, 1]))
    # In the order of a hash, long and short pieces mix, and a repeated task packs alike.
    mixed = pieces.withColumn("_order", F.xxhash64("doc_id", "piece", "ids_crc32"))
    spread = mixed.repartition(tasks, "_order").sortWithinPartitions("_order", "doc_id", "piece").drop("_order")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spread.schema.fields)
    return spread.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, path: str, capacity: int = 4096, end_id: int = 1,
               rows_per_task: int = 200_000) -> DataFrame:
    """One row per piece of each document with its place in a sequence.

    Rows with a null ``doc_id`` and repeated rows are packed like any other; an empty text is its
    end id alone.  A task packs about ``rows_per_task`` documents, which leaves so many bins that
    the ones still open at its end hardly count.
    """
    tasks = -(-docs.count() // rows_per_task)
    return pack_pieces(cut_pieces(docs, path, capacity, end_id), capacity, max(1, tasks))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens."""
    return pack_texts(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
