"""The quality-gated stream: validate, check, dead-letter failures, process the rest.

Whether a record is the first with its id or content depends on arrival order, and an
earlier arrival can come in a later batch.  So each micro-batch only stores what the
single-record rules find in it, at a cost that does not grow with the history;
``settle`` then routes all stored records at once, as the batch job does, and drops copies
there, so the stream keeps no state.  Every batch has a folder keyed by its id, replaced when
the batch is replayed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.operators.messages import process_messages
from sentiflow.operators.records import RECORD_KEY, distinct_records
from sentiflow.operators.routing import compare_arrivals, record_facts, route
from sentiflow.sources.storage import path_exists, run_folder, stored_once
from sentiflow.sources.tables import read_table_stream
from sentiflow.streaming.batches import start_batches
from sentiflow.streaming.jobs import quality_metrics_per_window
from sentiflow.streaming.runner import run_to_completion

MAIN_SCHEMA = ("partition INT, offset BIGINT, id STRING, cleaned_text STRING, text_length INT, "
               "kafka_timestamp TIMESTAMP")
#: Columns of the findings that only the outputs need.
PAYLOAD = ("value", "text", "sentiment_label")


def start_quality_gate(spark: SparkSession, records: DataFrame, root: str, available_now: bool = True):
    """Store what the single-record rules find in each batch of records."""
    facts = record_facts(records, value=F.col("value"), text=J.string_value(F.col("_msg"), "text"),
                         sentiment_label=J.string_value(F.col("_msg"), "sentiment_label"))
    return start_batches(facts, os.path.join(root, "findings"), os.path.join(root, "checkpoint"), "append",
                         available_now=available_now)


def findings(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """Findings of all batches, each record once, with the payload columns named in ``more``."""
    stored = spark.read.parquet(os.path.join(root, "findings"))
    return distinct_records(stored.drop("batch_id", *(set(PAYLOAD) - set(more))))


def settle(spark: SparkSession, root: str) -> str:
    """Route all records stored so far; returns the folder of this state of the gate, which
    holds ``main`` (processed valid records with their text and label) and ``dead_letters``."""
    out = run_folder(spark, "quality_gate_routes")
    facts = stored_once(findings(spark, root), "distinct_findings")
    routes = stored_once(route(compare_arrivals(facts)).select(*RECORD_KEY, "route", "error_type", "error_message"),
                         "gate_routes")
    valid = findings(spark, root, "text", "sentiment_label").join(routes.filter("route = 'valid'"), RECORD_KEY)
    process_messages(valid.withColumnRenamed("timestamp", "kafka_timestamp")).select(
        "partition", "offset", "id", "cleaned_text", "text_length", "kafka_timestamp", "text", "sentiment_label",
    ).write.parquet(os.path.join(out, "main"))
    dead = findings(spark, root, "value").join(routes.filter("route = 'dead'"), RECORD_KEY)
    dead.select(
        F.col("value").alias("original_message"), "error_type", "error_message",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("retry_count"), "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    ).write.parquet(os.path.join(out, "dead_letters"))
    return out


def gate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute quality metrics over all records stored so far."""
    invalid = ~(F.col("utf8_ok") & F.col("schema_ok") & F.col("text_ok") & ~F.col("invalid")
                & F.coalesce(F.col("counts_ok") & F.col("label_ok"), F.lit(True)))
    return quality_metrics_per_window(findings(spark, root).select(
        "timestamp", (~F.col("has_message")).alias("no_message"), invalid.alias("schema_invalid"), "late", "future"))


def run_gate(spark: SparkSession, base: str, root: str) -> str | None:
    """Gate the new files of table ``broker_records`` and settle all records stored so far; returns
    the folder that ``settle`` wrote, or nothing while no file has arrived."""
    run_to_completion(start_quality_gate(spark, read_table_stream(spark, base, "broker_records"), root))
    return settle(spark, root) if path_exists(spark, os.path.join(root, "findings")) else None


def quality_gated_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Valid records of the topic, processed.  With ``root``, a later run reads only new files
    and settles them together with all records stored before."""
    settled = run_gate(spark, base, root or run_folder(spark, "quality_gated_stream"))
    if settled is None:
        return spark.createDataFrame([], MAIN_SCHEMA)
    return spark.read.schema(MAIN_SCHEMA).parquet(os.path.join(settled, "main"))
