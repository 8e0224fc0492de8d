"""Which messages people should label before the model is trained again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.operators.model import add_positive_probability
from sentiflow.plans.model import saved_model
from sentiflow.sources.storage import run_folder
from sentiflow.streaming.gate import MAIN_SCHEMA, run_gate

QUEUE = "position INT, partition INT, offset BIGINT, text STRING, predicted STRING, doubt DOUBLE"


def most_doubtful(scored: DataFrame, n: int) -> DataFrame:
    """The ``n`` messages whose probability ``positive`` is nearest to one half, the earlier arrival
    first among equals, with their ``position`` from 1."""
    order = [F.desc("doubt"), "kafka_timestamp", "partition", "offset"]
    first = scored.withColumn("doubt", F.least("positive", 1 - F.col("positive"))).orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "partition", "offset", "text",
        F.when(F.col("positive") > 0.5, "positive").otherwise("negative").alias("predicted"), "doubt")


def queue_messages_for_labelling(spark: SparkSession, base: str, n: int = 1000, root: str | None = None,
                                 service: str | None = None) -> DataFrame:
    """The ``n`` messages without a label that pass the quality gate and that the saved model (or the
    active one of ``service``) is least sure of.

    The gate lets each text through once, so nobody labels a text twice.  With ``root``, a later run
    reads only new files of the topic.
    """
    settled = run_gate(spark, base, root or run_folder(spark, "labelling_queue"))
    if settled is None:
        return spark.createDataFrame([], QUEUE)
    main = spark.read.schema(f"{MAIN_SCHEMA}, text STRING, sentiment_label STRING").parquet(os.path.join(settled, "main"))
    unlabelled = main.filter("sentiment_label IS NULL")
    return most_doubtful(add_positive_probability(saved_model(spark, base, service), unlabelled, "text", "positive"), n)
