"""Corpus preparation, profiling and bag-of-words feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import corpus as C
from sentiflow.operators import features as FT
from sentiflow.sources.corpus_files import read_corpus, write_corpus_csv
from sentiflow.sources.storage import run_folder, stored_once
from sentiflow.sources.tables import read_table


def _train(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "train_corpus")


def _test(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "test_corpus")


def prepare_training_corpus(spark: SparkSession, base: str, output_path: str | None = None,
                            csv_path: str | None = None) -> DataFrame:
    """Clean the training corpus (a headed CSV when ``csv_path`` is given), drop blank and
    repeated rows, store it as headed CSV."""
    prepared = stored_once(C.prepare_train(read_corpus(spark, base, "train_corpus", csv_path)), "prepared_train")
    write_corpus_csv(prepared, output_path or run_folder(spark, "prepared_train_csv"))
    return prepared


def prepare_test_corpus(spark: SparkSession, base: str, output_path: str | None = None,
                        csv_path: str | None = None) -> DataFrame:
    """Clean the test corpus like training data and remove neutral rows; store as CSV."""
    prepared = stored_once(C.prepare_test(read_corpus(spark, base, "test_corpus", csv_path)), "prepared_test")
    write_corpus_csv(prepared, output_path or run_folder(spark, "prepared_test_csv"))
    return prepared


def corpus_label_counts(spark: SparkSession, base: str) -> DataFrame:
    train = C.label_counts(C.prepare_train(_train(spark, base))).withColumn("corpus", F.lit("train"))
    test = C.label_counts(C.prepare_test(_test(spark, base))).withColumn("corpus", F.lit("test"))
    return train.unionByName(test).select("corpus", "sentiment", "rows")


def corpus_duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for corpus, raw, prep in (("train", _train(spark, base), C.prepare_train),
                              ("test", _test(spark, base), C.prepare_test)):
        for stage, df in (("raw", raw), ("prepared", prep(raw))):
            parts.append(C.duplicate_stats(df).select(F.lit(corpus).alias("corpus"), F.lit(stage).alias("stage"),
                                                      "rows", "duplicates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return C.drop_null_rows(_train(spark, base))


def term_vocabulary(spark: SparkSession, base: str, vocab_size: int = FT.VOCAB_SIZE) -> DataFrame:
    return FT.term_vocabulary(FT.doc_term_counts(_docs(spark, base)), vocab_size)


def tfidf_features(spark: SparkSession, base: str, vocab_size: int = FT.VOCAB_SIZE) -> DataFrame:
    docs = _docs(spark, base)
    doc_terms = FT.doc_term_counts(docs)
    vocab = FT.term_vocabulary(doc_terms, vocab_size)
    n_docs = docs.count()
    return FT.tfidf(doc_terms, vocab, n_docs)


def label_index_mapping(spark: SparkSession, base: str) -> DataFrame:
    return FT.label_index(_docs(spark, base))


def keyed_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return _docs(spark, base).select("line_no", FT.keyed_split("line_no").alias("split"))
