"""Tracing every record of the topic to its outcome in the quality-gated stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.text import clean_social
from sentiflow.operators.records import RECORD_KEY
from sentiflow.operators.routing import assess, route
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table
from sentiflow.streaming.gate import run_gate

OUTCOMES = ("topic", "main", "dead", "short")
MIN_LENGTH = 3


def short_texts(broker: DataFrame) -> DataFrame:
    """Records that pass all checks but whose cleaned text is too short to be processed."""
    routed = route(assess(broker, text=J.string_value(F.col("_msg"), "text")))
    return routed.filter((F.col("route") == "valid") & (F.length(clean_social(F.col("text"))) <= MIN_LENGTH))


def trace_records(topic: DataFrame, main: DataFrame, dead: DataFrame, short: DataFrame) -> DataFrame:
    """Per partition, how many of the topic's records each output holds, and how many are lost,
    doubled or missing from the topic itself.  Only ``partition`` and ``offset`` are read."""
    found = None
    for outcome, rows in zip(OUTCOMES, (topic, main, dead, short), strict=True):
        flags = [F.lit(int(o == outcome)).alias(o) for o in OUTCOMES]
        part = rows.select(*RECORD_KEY, *flags)
        found = part if found is None else found.union(part)
    records = found.groupBy(*RECORD_KEY).agg(*[F.sum(o).alias(o) for o in OUTCOMES]).filter("topic > 0")
    offsets = F.max("offset") - F.min("offset") + 1
    return records.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("main") > 0).alias("processed"),
        F.count_if(F.col("dead") > 0).alias("dead"),
        F.count_if(F.col("short") > 0).alias("too_short"),
        F.count_if((F.col("main") + F.col("dead") + F.col("short")) == 0).alias("lost"),
        F.count_if((F.col("main") + F.col("dead")) > 1).alias("doubled"),
        (offsets - F.count("*")).alias("missing_offsets"))


def reconcile_stream_outputs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the gate (on from where it stopped, with an earlier run's ``root``) and compare what it
    stored with the topic, and with what the batch rules say about short texts."""
    topic = read_table(spark, base, "broker_records")
    settled = run_gate(spark, base, root or run_folder(spark, "reconcile_stream_outputs"))
    if settled is None:
        return trace_records(topic, *[topic.limit(0)] * 3)
    main, dead = (spark.read.parquet(os.path.join(settled, name)) for name in ("main", "dead_letters"))
    return trace_records(topic, main, dead, short_texts(topic))
