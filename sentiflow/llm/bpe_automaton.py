"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merge list produces.  It starts as one
state with an arc for every base symbol.  Each merge (a, b) -> c then adds a gadget: the arc b is
cut from state a; a state c is made with the arcs that state b has at that moment; and c becomes
an arc of every state from which a can be read at that moment.  As arcs are copied, never
recomputed, an arc is stored as a link to the gadget it was copied from, and enters the
transition table when a word first reads it.

A word has one path through the automaton, so its encoding is found left to right by table
lookups, without replaying merges.  Decoding emits the labels of the arcs taken.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm.subwords import TextEncoder, batches_of_texts, tokenizer_path


class TokenAutomaton:
    def __init__(self, merges: list[tuple[str, str]], vocab: dict[str, int], suffix: str = ""):
        """``suffix`` marks the last symbol of a word, as in vocabularies with word ends."""
        self.vocab, self.suffix = vocab, suffix
        self.width = max(map(len, vocab), default=1)
        #: By token: the gadget that made it (-1: a base symbol) and the two states it copies.
        self.made = dict.fromkeys(vocab.values(), -1)
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.table: dict[tuple[int, int], bool] = {}
        for i, (a, b) in enumerate(merges):
            self._add_gadget(i, vocab[a], vocab[b], vocab[a + b])

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        return cls([tuple(m) for m in model["merges"]], model["vocab"], model["end_of_word_suffix"] or "")

    def _add_gadget(self, i: int, a: int, b: int, c: int) -> None:
        if self.made[c] >= 0:
            raise ValueError(f"two merges make token {c}")
        self.made[c], self.left[c], self.right[c] = i, a, b
        self.cut[a, b] = i

    def _has_arc(self, state: int, token: int) -> bool:
        """Follow copied arcs back to the gadget that cut them, or to the first state."""
        until = len(self.cut)
        while True:
            if self.cut.get((state, token), until) < until:
                return False
            if self.made[state] < 0 and self.made[token] < 0:
                return True
            if self.made[state] > self.made[token]:
                until = self.made[state]  # state was copied just before its own merge applied
                state = self.right[state]
            else:
                until = self.made[token] + 1  # a run of one symbol pairs up from the left
                token = self.left[token]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-split word, given in the vocabulary's characters."""
        n, vocab, table = len(word), self.vocab, self.table
        state, start = [-1] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            tail = self.suffix if end == n else ""
            for begin in range(max(0, end - self.width), end):
                token = vocab.get(word[begin:end] + tail)
                if token is None or begin and state[begin] < 0:
                    continue
                if begin:
                    arc = state[begin], token
                    open_ = table.get(arc)
                    if open_ is None:
                        if len(table) > 500_000:
                            table.clear()
                        open_ = table[arc] = self._has_arc(*arc)
                    if not open_:
                        continue
                state[end], start[end] = token, begin
                break
        out, end = [], n
        while end:
            if state[end] < 0:
                raise ValueError(f"no path for {word!r}")
            out.append(state[end])
            end = start[end]
        return out[::-1]


def emit(labels: pa.Array, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """For each text the labels of its ids in a row; ``starts`` as TextEncoder.encode gives it."""
    taken = labels.take(pa.array(ids.astype(np.int64)))
    if not len(taken):
        return [b""] * (len(starts) - 1)
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1][starts]
    data = memoryview(taken.buffers()[2])
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def token_labels(vocab: dict[str, int], separator: str = " ") -> pa.Array:
    """Label of every id with ``separator`` after it; ids without a token have none."""
    labels = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        labels[i] = (token + separator).encode()
    return pa.array(labels, pa.large_binary())


@functools.cache
def _coder(path: str) -> tuple[TextEncoder, pa.Array, pa.Array]:
    """Encoder, token labels and decimal labels, once for all tasks of a Python worker."""
    encoder = TextEncoder(path, TokenAutomaton.from_file(path).encode_word)
    vocab = encoder.tokenizer.get_vocab()
    numbers = pa.array([b"%d " % i for i in range(max(vocab.values()) + 1)], pa.large_binary())
    return encoder, token_labels(vocab), numbers


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ids of ``text``; a null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _coder(path)[0]
        for batch in batches_of_texts(batches):
            ids, starts = encoder.encode(batch.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": tokens})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def text_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; return the count and the digests of both directions.

    ``ids_sha256`` is of the decimal ids joined by a space, ``decoded_sha256`` of the decoded
    text: the labels of the ids joined by a space, for vocabularies without a decoder.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, labels, numbers = _coder(path)
        for batch in batches_of_texts(batches, 4 << 20):
            ids, starts = encoder.encode(batch.column("text"))
            digests = [[hashlib.sha256(one[:-1]).hexdigest() for one in emit(table, ids, starts)]
                       for table in (numbers, labels)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": np.diff(starts),
                                   "ids_sha256": digests[0], "decoded_sha256": digests[1]})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document through the automaton and back, as digests."""
    return text_digests(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
