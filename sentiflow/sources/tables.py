"""Reading the project's tables by name from a folder of parquet files.

Schemas are explicit so scans never infer types and streams can be declared up front.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sentiflow.sources.storage import is_folder

SCHEMAS = {
    "broker_records": "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT",
    "train_corpus": "line_no BIGINT, sentence STRING, sentiment INT",
    "test_corpus": "line_no BIGINT, sentence STRING, sentiment INT",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP, channel STRING, payload STRING",
    "prediction_log": "pred_id BIGINT, timestamp STRING, text STRING, predicted STRING, actual STRING, latency DOUBLE",
    "error_log": "err_id BIGINT, timestamp STRING, type STRING, message STRING",
    "dead_letters": "letter_id BIGINT, original_message BINARY, error_type STRING, error_message STRING, "
    "timestamp TIMESTAMP, retry_count INT",
    "quality_baseline": "dimension STRING, category STRING, share DOUBLE",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of ``<base>/<name>.parquet`` (a file or a folder of parquet files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a table: new parquet files under ``<base>/<name>.parquet`` (or the
    file of that name directly under ``base``) become micro-batches."""
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
