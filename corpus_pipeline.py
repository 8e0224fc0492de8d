"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm import ngram_join, packing, quality, secret_scan
from sentiflow.llm.components import free_name, stored
from sentiflow.llm.subwords import tokenizer_path

#: Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from table ``labels``.  A null
    text is judged as an empty one, and repeated rows alike."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "quality")
    return quality.score_texts(docs, model, score).filter(f"{score} >= {LEAST_QUALITY}").drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words all stay, but for
    repeated rows."""
    return ngram_join.one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; null texts stay null."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4,096 tokens; a null text is empty."""
    return packing.pack_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
