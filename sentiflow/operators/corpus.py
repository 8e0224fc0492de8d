"""Labelled corpus preparation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_corpus


def drop_null_rows(corpus: DataFrame) -> DataFrame:
    """Rows with both a sentence and a label."""
    return corpus.filter(F.col("sentence").isNotNull() & F.col("sentiment").isNotNull())


def dedupe_first(corpus: DataFrame, order_key: str = "line_no") -> DataFrame:
    """Keep the first (lowest ``order_key``) row of each (sentence, sentiment), nulls equal.

    One aggregation with partial (map-side) combine, so a sentence repeated millions of
    times costs no more shuffle than a rare one.
    """
    return corpus.groupBy("sentence", "sentiment").agg(F.min(order_key).alias(order_key))


def prepare_train(corpus: DataFrame) -> DataFrame:
    """Clean, drop blank rows, drop repeats of an earlier (sentence, sentiment)."""
    cleaned = corpus.select("line_no", clean_corpus(F.col("sentence")).alias("sentence"), "sentiment")
    kept = cleaned.filter(F.col("sentence").isNotNull() & (F.col("sentence") != ""))
    return dedupe_first(kept).select("line_no", "sentence", "sentiment")


def prepare_test(corpus: DataFrame) -> DataFrame:
    """Clean (null stays null) and keep rows with sentiment above -1; blanks and repeats stay."""
    return corpus.filter(F.col("sentiment") > -1).select(
        "line_no", clean_corpus(F.col("sentence")).alias("sentence"), "sentiment")


def label_counts(corpus: DataFrame) -> DataFrame:
    """Rows per non-null sentiment value."""
    return corpus.filter(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_stats(corpus: DataFrame) -> DataFrame:
    """rows and duplicates = rows - distinct (sentence, sentiment) pairs (nulls equal)."""
    groups = corpus.groupBy("sentence", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates"),
    )
