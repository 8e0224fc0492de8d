import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sentiflow.llm.bpe_automaton import TokenAutomaton, emit, token_labels
from sentiflow.llm.subwords import TextEncoder, batches_of_texts, tokenizer_path

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n  b ", "\tx  y", "it's WE'LL don't 123 4,567",
       "<|endoftext|>", "x<|endoftext|> y  z<|startoftext|>", "ΣΑΣ Σας İstanbul ﬁn été", "a\x1cb \x85 c", "aaaaaaaaaaaaaaaaaaaaaaa",
       "##### $$$word%%% || ...", "naïve café, Straße. 你好 世界!", "emoji 😀😀 ok", "é ́a", "w​x", "  ends with spaces   ",
       "banana bananas ababababab", None,
       "one.\nTwo\n\nthree\n\n\nfour\n five \nsix\n", "\nlead", "\n\nlead", "end\n\n", "a\n\n b", "\n", "\n\n", "x,\n\ny"]


def texts():
    rng = random.Random(5)
    letters = lambda n: "aaabcdeeeeinorst éüßñ  ,.'\n-#1" if n % 2 else "aabcdenorsté ,.\n"
    return ODD + ["".join(rng.choices(letters(n), k=rng.randrange(1, 200))) for n in range(500)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("automaton", [False, True])
def test_ids_equal_the_library(name, automaton):
    path = tokenizer_path(name)
    own = TokenAutomaton.from_file(path).encode_word if automaton else None
    encoder, library = TextEncoder(path, own, max_cached=50), Tokenizer.from_file(path)
    ids, starts = encoder.encode(pa.array(texts()))
    for i, text in enumerate(texts()):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[starts[i]:starts[i + 1]].tolist() == want, repr(text)


def test_labels_decode_as_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids, starts = TextEncoder(path).encode(pa.array(texts()))
    got = emit(token_labels(library.get_vocab()), ids, starts)
    for i, one in enumerate(got):
        want = library.decode(ids[starts[i]:starts[i + 1]].tolist(), skip_special_tokens=False)
        assert bytes(one)[:-1].decode() == want


def test_empty_column():
    ids, starts = TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode(pa.array([], pa.string()))
    assert len(ids) == 0 and starts.tolist() == [0]


def test_batches_are_cut_by_size():
    batch = pa.record_batch({"text": ["x" * 10, None, "y" * 100, "", "z" * 10]})
    parts = list(batches_of_texts([batch], max_bytes=20))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert [p.num_rows for p in parts] == [2, 1, 2]
    assert all(p.column("text").offset == 0 for p in parts)
