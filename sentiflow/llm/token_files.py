"""Token ids in binary files from which single documents can be read.

A file is a row of independent zstandard frames with whole documents, a skippable frame with the
documents' ids and lengths, and a seek table in the public seekable zstandard format: sizes and a
checksum of each frame.  A reader takes the table from the end of the file and decompresses only
the frames that hold the documents it wants; other tools read the file as plain zstandard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.subwords import batches_of_texts, text_encoder, tokenizer_path, with_end_id
from sentiflow.sources.storage import run_folder

SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Stands for a null doc_id in the index.
NULL_ID = -(1 << 63)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to ``sink``; a frame closes at ``frame_bytes`` of ids."""

    def __init__(self, sink, frame_bytes: int = 1 << 20):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.coder = zstandard.ZstdCompressor(level=1, write_checksum=False)
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.held: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """One document as little-endian unsigned 32-bit ids."""
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        data = b"".join(self.held)
        packed = self.coder.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))
        self.held, self.size = [], 0

    def finish(self) -> None:
        if self.held:
            self._close_frame()
        index = np.array(self.doc_ids, "<i8").tobytes() + np.array(self.lengths, "<i8").tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index)
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack(
            "<IBI", len(self.frames), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents from a seekable ``source``."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        table = end - 9 - 12 * count
        self.frames = np.frombuffer(self._at(table, 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.frame_at = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.data_at = np.concatenate([[0], np.cumsum(self.frames[:, 1])])
        start = int(self.frame_at[-1])
        index = np.frombuffer(self._at(start + 8, table - 8 - start - 8), "<i8").reshape(2, -1)
        self.doc_ids, self.lengths = index
        self.doc_at = np.concatenate([[0], np.cumsum(self.lengths)]) * 4

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def frame(self, k: int) -> bytes:
        data = zstandard.ZstdDecompressor().decompress(
            self._at(int(self.frame_at[k]), int(self.frames[k, 0])), max_output_size=int(self.frames[k, 1]))
        if _checksum(data) != self.frames[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, rows: Iterable[int]) -> Iterator[bytes]:
        """Ids of the documents at ``rows`` of the index; a frame holds whole documents."""
        last, data = -1, b""
        for row in rows:
            a, b = int(self.doc_at[row]), int(self.doc_at[row + 1])
            if a == b:
                yield b""
                continue
            k = int(np.searchsorted(self.data_at, a, side="right")) - 1
            if k != last:
                last, data = k, self.frame(k)
            yield data[a - int(self.data_at[k]):b - int(self.data_at[k])]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, files: int) -> list[tuple]:
    """Encode ``text`` and write ids in ascending ``doc_id`` order; nulls come first.

    Returns (path, first token of the file among all) in order.  A file's name carries its task
    attempt, and only files of attempts that succeeded are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches_of_texts(batches):
                ids, starts = with_end_id(*encoder.encode(batch.column("text")), end_id)
                data = memoryview(ids.astype("<u4").tobytes())
                for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(),
                                        starts[1:].tolist(), strict=True):
                    writer.add(doc_id, data[a * 4:b * 4])
            writer.finish()
        yield pa.record_batch({"part": pa.array([task.partitionId()], pa.int32()), "name": [name],
                               "tokens": pa.array([sum(writer.lengths)], pa.int64())})

    # Rows that share an id are spread and ordered by their text's hash.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    ordered = keyed.repartitionByRange(files, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    written = ordered.drop("_tie").mapInArrow(run, "part int, name string, tokens long").collect()
    out, start = [], 0
    for row in sorted(written):
        out.append((f"{folder}/{row.name}", start))
        start += row.tokens
    return out


def read_token_files(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """Per document of the files: its first token among all, its length and the crc32 of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    reader = TokenFileReader(source)
                    crc = [zlib.crc32(ids) for ids in reader.read(range(len(reader.doc_ids)))]
                    yield pa.record_batch({
                        "doc_id": pa.array(reader.doc_ids, mask=reader.doc_ids == NULL_ID),
                        "start": reader.doc_at[:-1] // 4 + first, "n_tokens": reader.lengths,
                        "ids_crc32": np.array(crc, np.int64)})
    listed = spark.createDataFrame(files, "path string, first long")
    return listed.repartition(max(1, len(files))).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    files = write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), run_folder(spark, "token_files"),
                              end_id=0, files=docs.rdd.getNumPartitions())
    return read_token_files(spark, files)
