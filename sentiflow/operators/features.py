"""Bag-of-words features: tokens, term vocabulary, term counts, TF-IDF, label index and
a repeatable keyed split.  Computed with DataFrame aggregations; the fitted pieces are
also turned into Spark ML stages for the saved model."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_letters, split_ascii_words

VOCAB_SIZE = 1000
MIN_DOC_FREQ = 2
SPLIT_SEED = 42
TEST_SHARE = 0.2
_SPLIT_BUCKETS = 1_000_000


def default_stop_words() -> list[str]:
    """Spark's default English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def content_words(text: Column, stop_words: list[str] | None = None) -> Column:
    """Trainer-cleaned words without empty words and stop words."""
    stops = F.array(*[F.lit(w) for w in (stop_words if stop_words is not None else default_stop_words())])
    words = split_ascii_words(clean_letters(text))
    return F.filter(words, lambda w: ~F.array_contains(stops, w))


def doc_term_counts(docs: DataFrame, doc_key: str = "line_no", text_col: str = "sentence",
                    stop_words: list[str] | None = None) -> DataFrame:
    """(doc_key, term, term_count) for every term of every document."""
    return (
        docs.select(doc_key, F.explode(content_words(F.col(text_col), stop_words)).alias("term"))
        .groupBy(doc_key, "term").agg(F.count(F.lit(1)).alias("term_count"))
    )


def term_vocabulary(doc_terms: DataFrame, vocab_size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Top terms by total count among terms in at least ``min_doc_freq`` documents, ties
    by term; (term, rank, total_count, doc_count).  Planned as a distributed top-k."""
    stats = doc_terms.groupBy("term").agg(
        F.sum("term_count").cast("long").alias("total_count"), F.count(F.lit(1)).alias("doc_count"))
    top = stats.filter(F.col("doc_count") >= min_doc_freq).orderBy(F.desc("total_count"), "term").limit(vocab_size)
    rank = F.row_number().over(Window.orderBy(F.desc("total_count"), "term"))
    return top.select("term", rank.cast("int").alias("rank"), "total_count", "doc_count")


def tfidf(doc_terms: DataFrame, vocabulary: DataFrame, n_docs: Column | int) -> DataFrame:
    """term_count and weight = term_count * ln((N + 1) / (df + 1)) for vocabulary terms.

    The vocabulary has at most ``VOCAB_SIZE`` rows by construction, so it is broadcast.
    """
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    vocab = F.broadcast(vocabulary.select("term", "doc_count"))
    weight = F.col("term_count") * F.log((n + 1) / (F.col("doc_count") + 1))
    return doc_terms.join(vocab, "term").select("line_no", "term", "term_count", weight.alias("weight"))


def label_index(docs: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Distinct labels ordered by row count descending, ties by label text; zero-based index."""
    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.col(label_col).cast("string"))
    return counts.select(label_col, (F.row_number().over(order) - 1).cast("double").alias("label_index"), "rows")


def split_bucket(*key_cols: str, seed: int = SPLIT_SEED) -> Column:
    """A fixed pseudo-random bucket in [0, 1) from the key columns and seed alone."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(_SPLIT_BUCKETS)) / F.lit(float(_SPLIT_BUCKETS))


def keyed_split(*key_cols: str, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'test' for about ``test_share`` of keys, else 'train'; independent of partitioning."""
    return F.when(split_bucket(*key_cols, seed=seed) < test_share, F.lit("test")).otherwise(F.lit("train"))
