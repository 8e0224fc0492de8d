"""Words of Arrow text columns as arrays, hashed without a loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME, MIX = np.uint64(1099511628211), np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    with np.errstate(over="ignore"):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(32))


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct ones, the word at each place, and the text
    of each place.  A null text has none."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = pieces.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    keep = real[codes] if len(codes) else np.zeros(0, bool)
    return coded.dictionary, codes[keep].astype(np.int64), owner[keep]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, alike on every machine."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer("\n".join([*words.to_pylist(), ""]).encode(errors="surrogatepass"), np.uint8)
    if not len(sizes):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), MIX, np.uint64))
        return mixed(np.add.reduceat((data.astype(np.uint64) + PRIME) * powers[place], starts))
