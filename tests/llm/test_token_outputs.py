import functools
import hashlib
import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sentiflow.llm import packing, token_files
from sentiflow.llm.bpe_automaton import encode_texts, text_digests
from sentiflow.llm.subwords import tokenizer_path
from sentiflow.sources.storage import run_folder

WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")
ROWS = [(5, "one two. Three\nfour"), (1, None), (None, "no id"), (2, ""), (9, "long text, " * 3000), (5, "same id"),
        (5, "same id"), (7, "Été  à la  plage\n\n\nok "), *[(100 + i, "word " * i) for i in range(60)]]


load = functools.cache(Tokenizer.from_file)


def library_ids(path, text):
    return load(path).encode(text or "", add_special_tokens=False).ids


def test_digests_of_both_directions(documents):
    rows = text_digests(documents(ROWS), WORDS).collect()
    tokenizer = load(WORDS)
    want = []
    for i, text in ROWS:
        ids = library_ids(WORDS, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert {r.doc_id: list(r.ids) for r in encode_texts(documents(ROWS[:1]), WORDS).collect()} == {
        5: library_ids(WORDS, ROWS[0][1])}


def test_packing_covers_all_tokens_without_overlap(documents):
    rows = packing.pack_texts(documents(ROWS), WORDS, capacity=256).collect()
    by_doc, by_bin = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_bin.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_bin.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    ids = np.array(library_ids(WORDS, ROWS[4][1]) + [1], "<u4")
    pieces = sorted(by_doc[9], key=lambda r: r.piece)
    assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[i:i + 256].tobytes()) for i in range(0, len(ids), 256)]
    assert sum(r.length for r in rows) == sum(len(library_ids(WORDS, t)) + 1 for _, t in ROWS)


def test_best_fit_is_tight_with_few_open_bins():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 3000) for _ in range(20_000)]
    bins = packing.OpenBins(4096, 256)
    placed = [bins.place(n) for n in lengths]
    assert bins.open <= 256 and len({b for b, _ in placed}) == bins.made
    assert bins.made < 1.02 * sum(lengths) / 4096


def test_token_files_round_trip(spark, documents):
    files = token_files.write_token_files(documents(ROWS), BYTES, run_folder(spark, "test"), end_id=0, files=4)
    got = sorted((tuple(r) for r in token_files.read_token_files(spark, files).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    want = {(i, zlib.crc32(np.array(library_ids(BYTES, t) + [0], "<u4").tobytes())) for i, t in ROWS}
    assert {(r[0], r[3]) for r in got} == want
    start = 0
    for _, at, n, _ in got:
        assert at == start
        start += n


def test_damaged_frames_are_refused():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, frame_bytes=16)
    docs = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 9, 1)]
    for i, ids in enumerate(docs):
        writer.add(i, ids)
    writer.finish()
    data = sink.getvalue()
    reader = token_files.TokenFileReader(pa.BufferReader(data))
    assert list(reader.read([2, 0, 3, 1])) == [docs[2], docs[0], docs[3], docs[1]]
    reader.frames[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read([0]))


def test_empty_table(spark, documents):
    empty = documents(ROWS).filter("false")
    assert packing.pack_texts(empty, WORDS).count() == 0
    files = token_files.write_token_files(empty, BYTES, run_folder(spark, "test"), end_id=0, files=2)
    assert token_files.read_token_files(spark, files).count() == 0
