"""Whole texts to token ids with byte-level BPE tokenizer files.

Text repeats its words, so a batch is cut at single spaces, each distinct chunk is encoded once
and the ids of every text are gathered from that table by Arrow.  The result equals
``Tokenizer.encode(text, add_special_tokens=False)`` of the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Byte to printable character, as byte-level BPE vocabularies write their tokens: printable
#: Latin-1 characters stand for themselves, the others take code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))}

_SPACE = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: White space beyond single spaces and one or two line ends: its runs are cut by other rules.
RUN_OF_SPACE = f"{_SPACE}{{3}}| {_SPACE}|{_SPACE} |{_SPACE}{{2}}$|^ | $"


#: Marks that make one word of their own after letters.
MARKS = string.punctuation
#: Letters that composition leaves alone and whose lower case is one letter.
SIMPLE_CASE = r"^[\x{0}-\x{12f}\x{131}-\x{24f}\x{400}-\x{481}]+$"


def byte_chars(word: str) -> str:
    return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(BYTE_CHARS)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow string columns; holds at most ``max_cached`` distinct chunks.

    ``encode_word`` may replace the library's merge loop: it takes one pre-split word in byte
    characters and returns its ids.
    """

    def __init__(self, path: str, encode_word: Callable[[str], list[int]] | None = None,
                 max_cached: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self.keeps_space = self._library(" a") != self._library("a")
        self.encode_word = encode_word or self._merge
        self.max_cached = max_cached
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merge(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _word(self, word: str) -> bytes:
        found = self.pieces.get(word)
        if found is None:
            found = self.pieces[word] = np.array(self.encode_word(word), "<u4").tobytes()
        return found

    def _split(self, text: str) -> list[str]:
        """The words the tokenizer's own rules make of a text without special tokens."""
        t = self.tokenizer
        if t.normalizer is not None:
            text = t.normalizer.normalize_str(text)
        return [w for w, _ in t.pre_tokenizer.pre_tokenize_str(text)]

    def _plain(self, word: str, space: str) -> bytes:
        """Ids of a word of letters, lower-cased where the tokenizer does so, or of a line end
        and the word after it."""
        if word[0] == "\n":
            found = self._word(BYTE_CHARS[10]) + self._word(byte_chars(word[1:]))
        else:
            found = np.array(self.encode_word(byte_chars(space + word)), "<u4").tobytes()
        self.words[word] = found
        return found

    def _chunk(self, chunk: str, space: str) -> bytes:
        """Ids of text between two spaces, led by ``space`` unless a line end leads it."""
        space = "" if chunk[:1] == "\n" else space
        if any(s in chunk for s in self.special):
            return self._special(space + chunk)
        return b"".join(map(self._word, self._split(space + chunk)))

    def _special(self, text: str) -> bytes:
        """Cut at special tokens first, as the library does; their own ids stand for them."""
        for s in self.special:
            if s in text:
                own = np.array([self.tokenizer.token_to_id(s)], "<u4").tobytes()
                return own.join(self._special(part) for part in text.split(s))
        return b"".join(map(self._word, self._split(text))) if text else b""

    def _table(self, chunks: pa.Array, space: str) -> np.ndarray:
        """Ids of distinct chunks.  Most are a word of letters, perhaps with marks after it."""
        body = pc.utf8_rtrim(chunks, MARKS)
        cut = pc.subtract(pc.utf8_length(chunks), pc.utf8_length(body)).to_numpy()
        simple = pc.utf8_is_alpha(pc.utf8_ltrim(body, "\n")).to_numpy(zero_copy_only=False)
        if self.lowers:
            simple &= pc.match_substring_regex(body, SIMPLE_CASE).to_numpy(zero_copy_only=False)
        plain = pc.utf8_lower(body) if self.lowers else body
        get, words = self.words.get, plain.filter(pa.array(simple)).to_pylist()
        values = np.empty(len(chunks), object)
        values[simple] = [get(w) or self._plain(w, space) for w in words]
        marked = np.flatnonzero(simple & (cut > 0))
        for i, n, chunk in zip(marked.tolist(), cut[marked].tolist(),
                               chunks.take(pa.array(marked)).to_pylist(), strict=True):
            values[i] += self._word(chunk[-n:])
        other, cache = np.flatnonzero(~simple), self.chunks
        for i, chunk in zip(other.tolist(), chunks.take(pa.array(other)).to_pylist(), strict=True):
            found = cache.get(chunk)
            if found is None:
                found = cache[chunk] = self._chunk(chunk, space)
            values[i] = found
        for held in (self.chunks, self.words, self.pieces):
            if len(held) > self.max_cached:
                held.clear()
        return values

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one uint32 array, and where each text's ids start (one more
        entry than texts).  A null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        own: dict[int, bytes] = {}
        if self.keeps_space:
            runs = pc.match_substring_regex(texts, RUN_OF_SPACE)
            for i in np.flatnonzero(runs.to_numpy(zero_copy_only=False)):
                text = texts[int(i)].as_py()
                own[int(i)] = self._special(text)
            texts = pc.if_else(runs, "", texts)
        texts = pc.replace_substring(texts, "\n", " \n" if self.keeps_space else " ")
        pieces = pc.split_pattern(texts, " ")
        coded = pieces.flatten().dictionary_encode()
        values = self._table(coded.dictionary, " " if self.keeps_space else "")
        at, codes = pieces.offsets.to_numpy() - pieces.offsets[0].as_py(), coded.indices.to_numpy()
        if self.keeps_space and len(texts):
            firsts = coded.dictionary.take(pa.array(codes[at[:-1]])).to_pylist()
            first = [own[i] if i in own else self._chunk(c, "") if c else b"" for i, c in enumerate(firsts)]
            codes = codes.copy()  # a text's first chunk has no space before it
            codes[at[:-1]] = len(values) + np.arange(len(first))
            values = np.concatenate([values, np.array([*first, None], object)[:-1]])
        taken = pa.array(values, pa.large_binary()).take(pa.array(codes))
        if not len(taken):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
        data = taken.buffers()[2]
        ids = np.frombuffer(data, "<u4", count=int(ends[-1]) // 4) if data and ends[-1] else np.zeros(0, "<u4")
        return ids, ends[at] // 4


def batches_of_texts(batches, max_bytes: int = 8 << 20):
    """Record batches cut so that a text column ``text`` holds about ``max_bytes`` at most.

    The parts are copies: some Arrow functions misread a slice that starts inside its buffers.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, side="right")))
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop
        pa.default_memory_pool().release_unused()  # workers live on between tasks


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(path)


def with_end_id(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
