"""Subword vocabulary jobs: pre-token counts, BPE training, encoding and its profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import subword as S
from sentiflow.operators.subword_training import train_bpe
from sentiflow.sources.storage import input_signature, keyed_folder, path_exists, stored_once
from sentiflow.sources.tables import read_table, table_path


def pretoken_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.pretoken_counts(read_table(spark, base, "train_corpus"))


def store_vocabulary(spark: SparkSession, vocab: list[str], merges, path: str) -> None:
    """Write the vocabulary (token_id, token) and ranked merges as two parquet tables."""
    spark.createDataFrame(list(enumerate(vocab)), "token_id INT, token STRING").write.mode("overwrite").parquet(
        os.path.join(path, "vocab"))
    spark.createDataFrame(merges, "rank INT, left STRING, right STRING, pair_count BIGINT").write.mode(
        "overwrite").parquet(os.path.join(path, "merges"))


def _vocab_path(spark: SparkSession, base: str) -> str:
    return keyed_folder(spark, "subwords", input_signature(spark, table_path(base, "train_corpus")))


def trained_vocabulary(spark: SparkSession, base: str):
    """(vocab, merges) learned from ``base``'s training corpus, trained once and stored."""
    path = _vocab_path(spark, base)
    if not path_exists(spark, os.path.join(path, "merges", "_SUCCESS")):
        vocab, merges = train_bpe(S.pretoken_counts(read_table(spark, base, "train_corpus")))
        store_vocabulary(spark, vocab, merges, path)
    vocab_rows = spark.read.parquet(os.path.join(path, "vocab")).orderBy("token_id").collect()
    merge_rows = spark.read.parquet(os.path.join(path, "merges")).orderBy("rank").collect()
    return [r["token"] for r in vocab_rows], [(r["left"], r["right"]) for r in merge_rows]


def train_subword_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    path = _vocab_path(spark, base)
    trained_vocabulary(spark, base)
    return spark.read.parquet(os.path.join(path, "merges"))


def encode_sentences(spark: SparkSession, base: str, corpus: str) -> DataFrame:
    """All rows and columns of a corpus with tokens, token ids, length and unknown flag, encoded
    once and stored."""
    vocab, merges = trained_vocabulary(spark, base)
    encoded = S.encode_column(S.pretokens(F.col("sentence")), merges, vocab)
    rows = read_table(spark, base, corpus).withColumn("_e", encoded).select("*", "_e.*").drop("_e")
    return stored_once(rows.select(
        "*", F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("int").alias("length"),
        F.array_contains("tokens", S.UNK).alias("has_unknown")), "encoded_corpus")


def encode_corpus_subwords(spark: SparkSession, base: str) -> DataFrame:
    return encode_sentences(spark, base, "test_corpus").select("line_no", "tokens", "length", "has_unknown")


def unknown_token_rows(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for corpus, table in (("train", "train_corpus"), ("test", "test_corpus")):
        enc = encode_sentences(spark, base, table).filter(F.col("tokens").isNotNull())
        parts.append(enc.agg(F.count(F.lit(1)).alias("rows"), F.count_if("has_unknown").alias("rows_with_unknown"))
                     .select(F.lit(corpus).alias("corpus"), "rows", "rows_with_unknown"))
    return parts[0].unionByName(parts[1])


def token_length_histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    lengths = encode_corpus_subwords(spark, base).filter(F.col("length").isNotNull()).select("length")
    stats = lengths.agg(F.min("length").alias("least"), F.max("length").alias("greatest"))
    same = F.col("least") == F.col("greatest")
    edges = stats.select(
        F.when(same, F.col("least") - 0.5).otherwise(F.col("least").cast("double")).alias("lo"),
        F.when(same, F.lit(1.0)).otherwise((F.col("greatest") - F.col("least")).cast("double")).alias("span"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(edges)
    spine = spine.select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("span") / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("span") / bins).alias("upper"), "lo", "span")
    binned = lengths.crossJoin(edges).select(
        F.least(F.floor((F.col("length") - F.col("lo")) / (F.col("span") / bins)) + 1, F.lit(bins)).cast("int")
        .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return spine.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def pad_subword_sequences(spark: SparkSession, base: str, batch_col: str | None = None) -> DataFrame:
    """Pad each encoded row with [PAD] to the longest row of its batch: the whole table by
    default, or the rows sharing a value (null included) of the corpus column ``batch_col``."""
    rows = encode_sentences(spark, base, "test_corpus").filter(F.col("tokens").isNotNull())
    longest = F.max("length").alias("_longest")
    if batch_col is None:
        rows = rows.crossJoin(F.broadcast(rows.agg(longest)))  # one row
    else:
        per_batch = rows.groupBy(F.col(batch_col).alias("_batch")).agg(longest)
        rows = rows.join(per_batch, F.col(batch_col).eqNullSafe(F.col("_batch")))
    pad = F.array_repeat(F.lit(S.PAD), F.col("_longest") - F.col("length"))
    return rows.select("line_no", F.concat("tokens", pad).alias("padded"), F.col("length").alias("real_tokens"))
