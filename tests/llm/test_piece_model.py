"""Ids against the tiktoken library, and texts through ids and back."""

import random

import pyarrow as pa
import pytest
import tiktoken

from sentiflow.llm import piece_model
from sentiflow.llm.subwords import tokenizer_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
ODD = ["", None, " ", "  ", " a", "a ", "  a  b \n c", "a" * 50_000, " " * 20_000 + "x", "\n\n", "it's WE'LL", "<|endoftext|>",
       "\x1c a\x85b   c", "é ́a 你好 😀😀", "▁a ▁", "\x00 \x00"]


@pytest.fixture(scope="module")
def tokens():
    return piece_model.read_ranks(tokenizer_path(RANKS))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})


def texts():
    rng = random.Random(4)
    chars = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    runs = ["".join(chars[i:i + 500]) for i in range(0, len(chars), 500)]
    return ODD + runs + ["".join(rng.choices("aab  \n\t'slte1,.\xa0é", k=rng.randrange(60))) for _ in range(5000)]


def test_ids_equal_the_library_and_decode(tokens, library):
    coder = piece_model.PieceCoder(tokens, max_cached=2000)
    for some in (texts()[:3000], texts()[3000:], []):
        ids, starts = coder.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [library.encode_ordinary(t or "") for t in some]
        assert [bytes(t).decode() for t in coder.decode(ids, starts)] == [t or "" for t in some]


def test_every_token_is_reached(tokens):
    model = piece_model.PieceCoder(tokens).model
    assert model.encode([piece_model.byte_text(t) for t in tokens]) == [[i] for i in range(len(tokens))]


def test_tables_go_to_ids_and_back(documents, library):
    rows = list(enumerate([*ODD, *ODD]))
    path = tokenizer_path(RANKS)
    encoded = piece_model.encode_texts(documents(rows), path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: bytes(r.text).decode() for r in piece_model.decode_ids(encoded, path).collect()} == {
        i: t or "" for i, t in rows}
    assert piece_model.text_digests(documents([]), path).count() == 0


def test_gaps_between_ranks_are_refused(tmp_path):
    (tmp_path / "ranks").write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        piece_model.read_ranks(str(tmp_path / "ranks"))
