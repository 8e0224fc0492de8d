"""Byte-pair-encoding subwords: pre-tokens, their counts, and encoding with learned merges."""

from __future__ import annotations

from collections.abc import Iterator, Set

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import fold_accents

PAD, UNK = "[PAD]", "[UNK]"
_WORD = r"\p{IsAlphabetic}\p{M}\p{Nd}\p{Pc}"
_WS = r"\p{IsWhite_Space}"
# Maximal runs of word characters, or of characters that are neither word nor space.
PRETOKEN = rf"[{_WORD}]+|[^{_WORD}{_WS}]+"


def pretokens(text: Column) -> Column:
    """Accent-folded, lower-cased word runs and symbol runs of a text, in order."""
    return F.regexp_extract_all(fold_accents(text), F.lit(PRETOKEN), 0)


def pretoken_counts(texts: DataFrame, text_col: str = "sentence") -> DataFrame:
    return (
        texts.filter(F.col(text_col).isNotNull())
        .select(F.explode(pretokens(F.col(text_col))).alias("pretoken"))
        .groupBy("pretoken").agg(F.count(F.lit(1)).alias("occurrences"))
    )


def characters(word: Column) -> Column:
    """A string as an array of its code points."""
    return F.regexp_extract_all(word, F.lit("(?s)."), 0)


def join_pair(symbols: list[str], pair: tuple[str, str]) -> list[str]:
    """Replace the pair by one symbol, from left to right."""
    out, i = [], 0
    while i < len(symbols):
        if symbols[i] == pair[0] and i + 1 < len(symbols) and symbols[i + 1] == pair[1]:
            out.append(pair[0] + pair[1])
            i += 2
        else:
            out.append(symbols[i])
            i += 1
    return out


def encoder(merge_ranks: dict[tuple[str, str], int], vocab: Set[str]):
    """Per-pretoken BPE encoding: unknown characters become [UNK] and join no merge;
    the lowest-rank adjacent merge is applied, left to right, until none applies."""
    cache: dict[str, list[str]] = {}

    def encode_word(word: str) -> list[str]:
        hit = cache.get(word)
        if hit is not None:
            return hit
        syms = [c if c in vocab else UNK for c in word]
        while len(syms) > 1:
            best, best_rank = None, None
            for i in range(len(syms) - 1):
                r = merge_ranks.get((syms[i], syms[i + 1]))
                if r is not None and (best_rank is None or r < best_rank):
                    best, best_rank = (syms[i], syms[i + 1]), r
            if best is None:
                break
            syms = join_pair(syms, best)
        if len(cache) < 200_000:
            cache[word] = syms
        return syms

    return encode_word


def encode_column(pretoken_lists: Column, merges: list[tuple[str, str]], vocab: list[str]) -> Column:
    """Tokens and their ids for arrays of pre-tokens, as a struct; a null array gives nulls.  The
    (size-bounded) merge table is shipped to executors inside an Arrow-batched UDF."""
    ranks = {(left, right): i for i, (left, right) in enumerate(merges)}
    ids = {token: i for i, token in enumerate(vocab)}

    def encode_lists(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        enc = encoder(ranks, ids.keys())  # with its cache of words, for all batches of a task
        for lists in batches:
            tokens = [None if ws is None else [t for w in ws for t in enc(w)] for ws in lists]
            yield pd.DataFrame({"tokens": tokens,
                                "token_ids": [None if ts is None else [ids[t] for t in ts] for ts in tokens]})

    encode = F.pandas_udf(encode_lists, "tokens array<string>, token_ids array<int>")

    return encode(pretoken_lists)
