"""Text quality from supervised subword embeddings.

Every word is the mean of learned vectors, one for the word and one for each of its character
n-grams, found by hashing; a further vector says whether the word repeats the one before it.  A
document is the mean of these, and a softmax layer gives its label.  The model is small, so it is
trained by stochastic gradient descent in numpy on a bounded sample of labelled documents and
then scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.subwords import batches_of_texts
from sentiflow.llm.words import MIX, PRIME, text_words

BUCKETS, DIMENSIONS, NGRAMS = 1 << 16, 16, (3, 4, 5)
#: After the hashed vectors: the word before is another one, or the same.
CHANGE, REPEAT = BUCKETS, BUCKETS + 1


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * MIX) >> np.uint64(48)).astype(np.int64) % BUCKETS


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, flat, and the word that each belongs to."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = "".join(f"<{w}>" for w in words.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(points)) - (ends - sizes)[owner]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max(initial=1)), PRIME, np.uint64))
        whole = np.add.reduceat(points * powers[place], ends - sizes) if len(sizes) else points
        features, owners = [_bucket(whole)], [np.arange(len(sizes))]
        left = (ends[owner] - np.arange(len(points))) if len(points) else place
        for n in NGRAMS:
            rolled = np.full(max(0, len(points) - n + 1), n, np.uint64)
            for k in range(n):
                rolled = rolled * PRIME + points[k:k + len(rolled)]
            inside = np.flatnonzero(left[:len(rolled)] >= n)
            features.append(_bucket(rolled[inside]))
            owners.append(owner[inside])
    return np.concatenate(features), np.concatenate(owners)


def _repeats(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word with one before it in its text: is it the same, and the text."""
    inside = owner[1:] == owner[:-1]
    return (codes[1:] == codes[:-1])[inside], owner[1:][inside]


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its features and their shares in the mean."""
    words, codes, owner = text_words(texts)
    features, word = word_features(words)
    per_word = np.bincount(word, minlength=len(words))
    order = np.argsort(word, kind="stable")
    features, first = features[order], np.cumsum(per_word) - per_word
    same, at = _repeats(codes, owner)
    out = []
    for i in range(len(texts)):
        own, counts = np.unique(codes[slice(*np.searchsorted(owner, [i, i + 1]))], return_counts=True)
        sizes = per_word[own]
        place = np.repeat(first[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        pair = same[slice(*np.searchsorted(at, [i, i + 1]))]
        ids = np.concatenate([features[place], [CHANGE, REPEAT]])
        shares = np.concatenate([np.repeat(counts / np.maximum(sizes, 1), sizes), [(~pair).sum(), pair.sum()]])
        ids, inverse = np.unique(ids.astype(np.int32), return_inverse=True)
        shares = np.bincount(inverse, shares)
        out.append((ids, (shares / max(shares.sum(), 1)).astype(np.float32)))
    return out


@dataclass
class QualityModel:
    """By feature the evidence for label 1 over label 0, and the evidence before any word."""
    evidence: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; an empty text has the bias alone."""
        words, codes, owner = text_words(texts)
        features, word = word_features(words)
        size = np.maximum(np.bincount(word, minlength=len(words)), 1)
        by_word = np.bincount(word, self.evidence[features], minlength=len(words)) / size
        same, at = _repeats(codes, owner)
        n = len(texts)
        total = np.bincount(owner, by_word[codes], n) + np.bincount(
            at, np.where(same, self.evidence[REPEAT], self.evidence[CHANGE]), n)
        count = np.bincount(owner, minlength=n) + np.bincount(at, minlength=n)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over texts with labels 0 and 1; without texts, a model of even odds."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS + 2, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    parts = [texts.take(pa.array(np.arange(i, min(len(texts), i + 200)))) for i in range(0, len(texts), 200)]
    docs = [doc for part in parts for doc in text_features(part)]
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            step = rate * (1 - done / steps)
            done += 1
            ids, shares = docs[i]
            hidden = shares @ vectors[ids]
            odds = np.exp((z := hidden @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            vectors[ids] -= step * shares[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> QualityModel:
    """Train on ``text`` of labelled documents: at most ``max_rows``, those first by a hash of their id."""
    known = labels.select("doc_id", F.col("quality").alias("_quality")).filter("_quality IN (0, 1) AND doc_id IS NOT NULL")
    sample = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "_quality").toArrow()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return train(texts, rows["_quality"].to_numpy())


def score_texts(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """The same rows with ``column`` added, or replaced; a null text scores as an empty one."""
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_texts(batches, 4 << 20):
            yield batch.append_column(column, pa.array(model.score(batch.column("text"))))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, `{column}` double")


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents, learned from the four fifths of them that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    model = fit(docs, labels.filter(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
