"""Finding credentials in texts, also under layers of encoding.

Each text starts a worklist.  A layer is scanned with the credential patterns, then everything in
it that decodes to text (percent escapes, character escapes, base64, compressed data inside
base64) joins the list as a new layer.  A layer seen before at the same place is skipped, so
nesting ends.  Finds in a decoded layer are reported where their encoded form stands in the original
text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm.subwords import batches_of_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: How compressed data starts, and what unpacks it in steps of bounded size.
PACKED = ((rb"\x1f\x8b\x08", lambda: zlib.decompressobj(47)), (rb"\x78[\x01\x5e\x9c\xda]", lambda: zlib.decompressobj(47)),
          (rb"BZh[1-9]", bz2.BZ2Decompressor), (rb"\xfd7zXZ\x00", lzma.LZMADecompressor))
PACKED_START = re.compile(b"|".join(b"(%s)" % magic for magic, _ in PACKED))
#: Text of two bytes a character, one of them zero; no credential is shorter.
WIDE = re.compile(rb"(?:[^\0]\0){12,}|(?:\0[^\0]){12,}")
#: Unpacked data is scanned in windows of this size, each with the end of the one before.
WINDOW, OVERLAP = 4 << 20, 4096


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the credentials written openly in ``text``."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _percent(run: str) -> str:
    """The bytes of a run as text; those that are none do not hide the rest."""
    return bytes.fromhex(run.replace("%", "")).decode(errors="replace")


def _escape(run: str) -> str | None:
    try:
        if run[0] == "&":
            return chr(int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1]))
        if run[1] == "u":  # a pair of them may stand for one character
            return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
        return chr(int(run[2:], 16))
    except (ValueError, OverflowError):
        return None


def _unescaped(text: str, starts: np.ndarray, ends: np.ndarray, pattern: re.Pattern, decode):
    """``text`` with the pattern's matches decoded, and each character's place in the original."""
    parts, at, new_starts, new_ends = [], 0, [], []
    for m in pattern.finditer(text):
        plain = decode(m[0])
        if plain is None:
            continue
        a, b = m.span()
        parts += [text[at:a], plain]
        new_starts += [starts[at:a], np.full(len(plain), starts[a])]
        new_ends += [ends[at:a], np.full(len(plain), ends[b - 1])]
        at = b
    if parts:
        yield "".join([*parts, text[at:]]), np.concatenate([*new_starts, starts[at:]]), np.concatenate(
            [*new_ends, ends[at:]])


def _unpack(data: bytes) -> Iterator[bytes]:
    """What is compressed in ``data``, wherever it starts."""
    for m in PACKED_START.finditer(data):
        unpacker, held = PACKED[m.lastindex - 1][1](), b""
        try:
            piece = unpacker.decompress(memoryview(data)[m.start():], WINDOW)
            while piece:
                yield held + piece
                held = piece[-OVERLAP:]
                rest = unpacker.unconsumed_tail if hasattr(unpacker, "unconsumed_tail") else b""
                piece = b"" if unpacker.eof else unpacker.decompress(rest, WINDOW)
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            continue


def _texts(data: bytes) -> Iterator[str]:
    """``data`` read as UTF-8 whatever else it holds, and its parts in UTF-16."""
    yield data.decode(errors="replace")
    if b"\0" in data:
        for m in WIDE.finditer(data):
            yield m[0].replace(b"\0", b"").decode("latin-1")


def _from_base64(run: str) -> Iterator[str]:
    """Texts in ``run``, which may hold other characters before and after the encoded part: decoding
    from each of the first four reaches every place where that may start."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    for skipped in range(4):
        part = body[skipped:]
        part = part[:len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        yield from _texts(data)
        for piece in _unpack(data):
            yield from _texts(piece)


def _inner_layers(layer: str, starts: np.ndarray | None, ends: np.ndarray | None) -> Iterator[tuple]:
    """What ``layer`` decodes to, one at a time, each with the places in the original text."""
    if starts is None:
        starts = np.arange(len(layer))
        ends = starts + 1
    for m in BASE64.finditer(layer):
        a, b = m.span()
        for plain in filter(None, _from_base64(m[0])):
            yield plain, np.broadcast_to(starts[a], len(plain)), np.broadcast_to(ends[b - 1], len(plain))
    if "%" in layer:
        yield from _unescaped(layer, starts, ends, PERCENT, _percent)
    if "\\" in layer or "&#" in layer:
        yield from _unescaped(layer, starts, ends, ESCAPE, _escape)


def all_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Open spans, and open and decoded spans together, both by start, kind and end.

    The worklist holds the layers that are being unwrapped, not all that come out of them, so a
    small text that unpacks to a large one takes the memory of a few windows.
    """
    base = sorted(plain_spans(text))
    found, seen = set(base), set()
    worklist = [_inner_layers(text, None, None)]
    while worklist:
        layer, starts, ends = next(worklist[-1], (None, None, None))
        if layer is None:
            worklist.pop()
            continue
        known = hashlib.sha1(layer.encode(errors="surrogatepass")).digest(), int(starts[0]), int(ends[-1])
        if known not in seen:
            seen.add(known)
            found.update((int(starts[a]), kind, int(ends[b - 1])) for a, kind, b in plain_spans(layer))
            worklist.append(_inner_layers(layer, starts, ends))
    return base, sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of credentials in each whole ``text`` (null: empty).

    ``n_*`` and ``base_sha256`` cover credentials written openly; ``spans`` has all.  One row for each
    row of ``docs``, repeated ones included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches):
            found = [all_spans(t or "") for t in batch.column("text").to_pylist()]
            counts = [[sum(k == kind for _, k, _ in base) for base, _ in found] for kind in range(3)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **{f"n_{kind}": pa.array(n, pa.int64()) for kind, n in zip(KINDS, counts, strict=True)},
                "base_sha256": pa.array([hashlib.sha256(written(b).encode()).hexdigest() for b, _ in found], pa.string()),
                "spans": pa.array([written(every) for _, every in found], pa.string())})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every find replaced; overlapping finds are replaced together."""
    parts, at = [], 0
    for a, _, b in all_spans(text)[1]:
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with credentials in ``text`` replaced and ``n_chars`` brought up to date.
    Null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches):
            texts = [None if t is None else redact(t) for t in batch.column("text").to_pylist()]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            if "n_chars" in batch.schema.names:
                sizes = pa.array([None if t is None else len(t) for t in texts], pa.int64())
                batch = batch.set_column(batch.schema.get_field_index("n_chars"), "n_chars", sizes)
            yield batch
    return docs.mapInArrow(run, docs.schema)


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in all documents."""
    return find_secrets(spark.read.parquet(f"{base}/documents.parquet"))
