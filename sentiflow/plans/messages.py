"""Publishing corpus rows as messages and processing the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.messages import WIRE_FIELDS, build_messages, decode_messages, encode_messages, process_messages
from sentiflow.sources.corpus_files import read_corpus
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table, read_table_stream
from sentiflow.sources.topic import publish_folder, read_topic_folder_stream
from sentiflow.streaming.runner import drain_to_parquet, start_sink

PROCESSED_COLUMNS = ["kafka_key", *WIRE_FIELDS, "kafka_timestamp", "cleaned_text", "text_length", "processing_timestamp"]


def processed_stream(records: DataFrame) -> DataFrame:
    """Decode and process a stream (or table) of broker records."""
    return process_messages(decode_messages(records)).select(*PROCESSED_COLUMNS)


def start_message_processor(spark: SparkSession, records: DataFrame, sink: str = "console", *,
                            checkpoint: str | None = None, path: str | None = None,
                            available_now: bool = False):
    """Start the processor on a record stream, appending to the named sink."""
    return start_sink(processed_stream(records), sink, checkpoint=checkpoint, path=path,
                      available_now=available_now)


def process_message_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the landed topic from its earliest record through the processor into a
    checkpointed parquet sink, and return what the sink holds.  A later run with the same
    ``root`` goes on where this one ended."""
    stream = processed_stream(read_table_stream(spark, base, "broker_records"))
    out = drain_to_parquet(spark, stream, root or run_folder(spark, "process_message_stream"))
    return spark.read.schema(stream.schema).parquet(out)


def usable_messages_by_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Processed messages per decoded sentiment label and the cleaned text they hold."""
    processed = processed_stream(read_table(spark, base, "broker_records"))
    return processed.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("text_length").cast("long").alias("total_text_length"))


def publish_corpus(spark: SparkSession, corpus: DataFrame, topic_path: str, limit: int | None = None,
                   topic: str = "posts-raw") -> None:
    """Publish the first ``limit`` corpus rows (all when None or 0) as keyed messages."""
    publish_folder(encode_messages(build_messages(corpus, limit=limit)), topic_path, topic)


def read_back_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    records = spark.read.schema("key BINARY, value BINARY, timestamp TIMESTAMP").parquet(topic_path)
    return decode_messages(records).select(F.col("kafka_key").alias("key"), *WIRE_FIELDS)


def publish_corpus_messages(spark: SparkSession, base: str, limit: int | None = None,
                            csv_path: str | None = None) -> DataFrame:
    """Publish the training corpus to a fresh topic and read the records back."""
    topic_path = run_folder(spark, "topic")
    publish_corpus(spark, read_corpus(spark, base, "train_corpus", csv_path), topic_path, limit)
    return read_back_messages(spark, topic_path)


PIPELINE_MODES = ("producer", "processor", "full")
PUBLISHED_COLUMNS = ["kafka_key", "id", "text", "sentiment_label", "sentiment", "cleaned_text", "text_length"]


def run_message_pipeline(spark: SparkSession, corpus: DataFrame | None, root: str, mode: str = "full",
                         limit: int = 1000) -> DataFrame | None:
    """Publish corpus rows to the topic under ``root``, process that topic, or both.

    ``producer`` publishes the first ``limit`` rows (0: all) and returns nothing; ``processor``
    handles what the topic holds and an earlier run has not, and returns all processed messages;
    ``full`` does one after the other.
    """
    if mode not in PIPELINE_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(PIPELINE_MODES)}")
    if mode != "processor":
        publish_corpus(spark, corpus, f"{root}/topic", limit)
    if mode == "producer":
        return None
    stream = processed_stream(read_topic_folder_stream(spark, f"{root}/topic"))
    out = drain_to_parquet(spark, stream, f"{root}/processor")
    return spark.read.schema(stream.schema).parquet(out).select(*PUBLISHED_COLUMNS)


def publish_and_process_corpus(spark: SparkSession, base: str, limit: int = 1000) -> DataFrame:
    """Publish the first ``limit`` corpus rows to an empty topic, then process that topic
    from its earliest offset until every published record is handled."""
    root = run_folder(spark, "publish_and_process")
    return run_message_pipeline(spark, read_table(spark, base, "train_corpus"), root, limit=limit)
