"""Headed CSV corpora: reading with an explicit schema and replacing a prepared file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.sources.tables import read_table

CORPUS_SCHEMA = "line_no BIGINT, sentence STRING, sentiment INT"


def read_corpus_csv(spark: SparkSession, path: str, schema: str | None = CORPUS_SCHEMA) -> DataFrame:
    """Read a headed CSV.  Sentences may span lines, so records are parsed multi-line.
    With ``schema=None`` types are inferred (one extra pass over the file)."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_corpus(spark: SparkSession, base: str, name: str, csv_path: str | None = None) -> DataFrame:
    """A labelled corpus: the headed CSV at ``csv_path`` when given, else table ``name`` of ``base``."""
    return read_corpus_csv(spark, csv_path) if csv_path else read_table(spark, base, name)


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV at ``path`` with ``df``: header, no index column."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("emptyValue", '""').csv(path))
