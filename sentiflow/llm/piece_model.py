"""Byte-level BPE with a sentencepiece model written straight from a rank file.

The model holds every token as a piece whose characters stand for its bytes, scored by its
negative rank: sentencepiece merges the pair with the best score first and so makes the merges
that the ranks ask for.  Its normalizer changes nothing.  Texts are cut into pre-tokens by the
vocabulary's split pattern first, and ids are decoded by mapping characters back to bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm.subwords import BYTE_CHARS, batches_of_texts, tokenizer_path

#: Pre-tokens of the vocabulary: contractions, letters, numbers or marks, each with one space
#: before it, and white space.
PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACES = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}
#: Numbers of fields and values in sentencepiece's model message.
UNKNOWN, BPE = 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file of base64 tokens and their ranks, which run from 0 without a gap."""
    with open(path, "rb") as f:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"ranks of {path} have gaps")
    return [token for _, token in pairs]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol-buffer field: whole numbers as varints, fractions as 32-bit floats."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``; the unknown piece,
    which texts never need, comes last."""
    pieces = [_field(1, byte_text(token).encode()) + _field(2, float(-rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    trainer = _field(3, BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    unchanged = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, unchanged)


def byte_text(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(BYTE_CHARS)


def cut_at_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Parts of texts that can be split into pre-tokens on their own: the distinct parts, the part
    at each place, and where each text's places start (one more entry than texts).

    No pre-token goes on from a character that is not white space to a space, so a part begins
    at each such space.
    """
    pieces = pc.split_pattern(texts, " ")
    coded, at = pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    if not len(codes):
        return [], codes, at
    first = np.zeros(len(codes), bool)
    first[at[:-1]] = True
    empty = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    spaced = pc.match_substring_regex(coded.dictionary, SPACES + "$").to_numpy(zero_copy_only=False)[codes]
    begins = np.r_[True, ~(spaced | empty & ~first)[:-1]] | first
    begin = np.flatnonzero(begins)
    end = np.r_[begin[1:], len(codes)]
    parts, own = codes[begin], np.flatnonzero(first[begin] | (end - begin > 1))
    strings = [" " + w for w in words]
    for i in own.tolist():
        joined = " ".join([words[c] for c in codes[begin[i]:end[i]]])
        strings.append(joined if first[begin[i]] else " " + joined)
    parts = parts.astype(np.int64)
    parts[own] = len(words) + np.arange(len(own))
    return strings, parts, np.r_[np.cumsum(begins)[at[:-1]] - 1, len(parts)]


class PieceCoder:
    """Encodes Arrow string columns and decodes ids; holds at most ``max_cached`` parts of texts."""

    def __init__(self, tokens: list[bytes], max_cached: int = 250_000):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=serialize_model(tokens))
        self.split = regex.compile(PRETOKENS).findall
        self.labels = pa.array([bytes(CHAR_BYTES[c] for c in self.model.id_to_piece(i))
                                for i in range(len(tokens))], pa.large_binary())
        self.max_cached = max_cached
        self.parts: dict[str, bytes] = {}
        self.pretokens: dict[str, bytes] = {}

    def _add_pretokens(self, new: list[str]) -> None:
        encoded = self.model.encode([byte_text(p.encode()) for p in new], out_type=int, num_threads=1)
        self.pretokens.update((p, struct.pack(f"<{len(ids)}I", *ids)) for p, ids in zip(new, encoded, strict=True))

    def _add_parts(self, new: list[str]) -> None:
        splits = [(part,) if part[:1] == " " and part[1:].isalpha() else self.split(part) for part in new]
        known = self.pretokens
        self._add_pretokens(list({p for s in splits for p in s if p not in known}))
        self.parts.update((part, b"".join([known[p] for p in s])) for part, s in zip(new, splits, strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry than
        texts).  A null text is empty."""
        strings, places, at = cut_at_spaces(pc.fill_null(texts.cast(pa.large_string()), ""))
        for held in (self.parts, self.pretokens):
            if len(held) > self.max_cached:
                held.clear()
        used = np.unique(places)
        self._add_parts(list({strings[i] for i in used.tolist()} - self.parts.keys()))
        values = np.full(len(strings) + 1, None, object)  # one None keeps numpy from joining bytes
        values[used] = [self.parts[strings[i]] for i in used.tolist()]
        data, ends = gathered(pa.array(values, pa.large_binary()), places)
        return np.frombuffer(data, "<u4"), ends[at] // 4

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[memoryview]:
        """The bytes of each text; ``starts`` as ``encode`` gives it."""
        return joined_labels(self.labels, ids, starts)


def gathered(table: pa.Array, places: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Entries of a binary table one after the other, and where each starts (one more entry)."""
    if not len(places):
        return memoryview(b""), np.zeros(1, np.int64)
    taken = table.take(pa.array(places.astype(np.int64)))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
    return memoryview(taken.buffers()[2] or b"")[ends[0]:ends[-1]], ends - ends[0]


def joined_labels(labels: pa.Array, ids: np.ndarray, starts: np.ndarray) -> list[memoryview]:
    """For each text the labels of its ids in a row."""
    data, ends = gathered(labels, ids)
    return [data[a:b] for a, b in zip(ends[starts[:-1]], ends[starts[1:]], strict=True)]


@functools.cache
def _coder(path: str) -> tuple[PieceCoder, pa.Array]:
    """Coder and decimal labels of ids, once for all tasks of a Python worker."""
    tokens = read_ranks(path)
    return PieceCoder(tokens), pa.array([b"%d " % i for i in range(len(tokens))], pa.large_binary())


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ids of ``text`` under the ranks in ``path``, a row for each row of
    ``docs``.  Null and empty texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(path)[0]
        for batch in batches_of_texts(batches):
            ids, starts = coder.encode(batch.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": tokens})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the bytes ``text`` that the ids stand for; null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(path)[0]
        for batch in batches:
            ids = batch.column("ids")
            starts = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())].astype(np.int64)
            texts = coder.decode(pc.list_flatten(ids).to_numpy(zero_copy_only=False), starts)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text": pa.array([bytes(t) for t in texts], pa.binary())})
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text binary")


def text_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; return its count of ids and the digests of both directions.

    ``ids_sha256`` is of the decimal ids joined by a space, ``decoded_sha256`` of the decoded
    bytes.  One row for each row of ``docs``; a null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, numbers = _coder(path)
        for batch in batches_of_texts(batches, 4 << 20):
            ids, starts = coder.encode(batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(starts),
                "ids_sha256": [hashlib.sha256(t[:-1]).hexdigest() for t in joined_labels(numbers, ids, starts)],
                "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in coder.decode(ids, starts)]})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document to ids and back, as digests."""
    return text_digests(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("byte_bpe_50k.tiktoken"))
