"""Metrics maintained from streams.

Each job reads its table as a stream, keeps its progress in a checkpoint, and states its
result once the input is drained.  Records repeated under the same (partition, offset)
count once, however late a copy is.  Window figures are stored per batch and added up when they are
read, so late records still count in their own window and no window stays in the stream's state.

With ``root``, a folder on shared storage, a job keeps its checkpoint and results there: the next
run with the same folder reads only new files and goes on from the stored state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import MICROS_PER_SECOND, bucket_start, duration_seconds, seconds_between
from sentiflow.operators import anomalies as A
from sentiflow.operators import monitoring as M
from sentiflow.operators import validation as V
from sentiflow.operators.records import with_message
from sentiflow.plans.messages import processed_stream
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table_stream
from sentiflow.streaming.batches import current_rows, read_batches, start_batches
from sentiflow.streaming.deliveries import first_deliveries
from sentiflow.streaming.runner import run_to_completion


def _drain(spark: SparkSession, stream: DataFrame, name: str, key: list[str],
           root: str | None = None) -> DataFrame:
    """Running totals of an aggregating stream."""
    root = root or run_folder(spark, name)
    run_to_completion(start_batches(stream, os.path.join(root, "batches"), os.path.join(root, "checkpoint")))
    return current_rows(spark, os.path.join(root, "batches"), key, stream.schema)


def _drain_parts(spark: SparkSession, records: DataFrame, summarise: Callable[[DataFrame], DataFrame], name: str,
                 root: str | None = None) -> DataFrame:
    """What ``summarise`` makes of the new records of each batch, for all batches so far."""
    root = root or run_folder(spark, name)
    path = os.path.join(root, "parts")
    run_to_completion(start_batches(first_deliveries(records), path, os.path.join(root, "checkpoint"), "append",
                                    summarise=summarise))
    return read_batches(spark, path, summarise(spark.createDataFrame([], records.schema)).schema).drop("batch_id")


def _sums(parts: DataFrame, *key: str) -> DataFrame:
    return parts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in key])


def minute_counts(records: DataFrame, window: str = "1 minute") -> DataFrame:
    start = bucket_start(F.col("timestamp"), duration_seconds(window))
    return records.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("messages"))


def minute_message_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Messages per minute of broker time, each window once, with all records read so far."""
    records = read_table_stream(spark, base, "broker_records").select("partition", "offset", "timestamp")
    counts = _sums(_drain_parts(spark, records, minute_counts, "minute_message_counts", root), "window_start")
    end = F.timestamp_micros(F.unix_micros("window_start") + duration_seconds("1 minute") * MICROS_PER_SECOND)
    return counts.select("window_start", end.alias("window_end"), "messages")


def hourly_sentiment_mix(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    processed = processed_stream(read_table_stream(spark, base, "broker_records"))
    agg = processed.groupBy(bucket_start(F.col("kafka_timestamp"), 3600).alias("window_start"), "sentiment_label").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("text_length").alias("_len"))
    out = _drain(spark, agg, "hourly_sentiment_mix", ["window_start", "sentiment_label"], root)
    return out.select("window_start", "sentiment_label", "messages",
                      (F.col("_len") / F.col("messages")).alias("mean_text_length"))


def quality_metric_columns(records: DataFrame) -> DataFrame:
    """Per-record flags for the stream's quality side output (no cross-record checks)."""
    r = with_message(records)
    length = V.text_length()
    schema_invalid = (~V.utf8_ok() | (F.size(V.schema_violations()) > 0) | ~V.text_ok(length)
                      | V.event_time().isNull() | F.coalesce(~V.counts_ok() | ~V.label_ok(), F.lit(False)))
    et = V.event_time()
    return r.select(
        "partition", "offset", "timestamp",
        F.col("_msg").isNull().alias("no_message"),
        schema_invalid.alias("schema_invalid"),
        A.late(et, F.col("timestamp")).alias("late"),
        A.future(et, F.col("timestamp")).alias("future"),
    )


def quality_metrics_per_window(flags: DataFrame, seconds: int = 60) -> DataFrame:
    return flags.groupBy(bucket_start(F.col("timestamp"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("no_message").alias("no_message"),
        F.count_if("schema_invalid").alias("schema_invalid"),
        F.count_if("late").alias("late"),
        F.count_if("future").alias("future"),
    )


def stream_quality_metrics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    flags = quality_metric_columns(read_table_stream(spark, base, "broker_records"))
    return _sums(_drain_parts(spark, flags, quality_metrics_per_window, "stream_quality_metrics", root), "window_start")


#: Size of latency sketches; quantiles are off by about 0.1 % of the ranks.
SKETCH_SIZE = 4000


def arrival_latencies(records: DataFrame) -> DataFrame:
    """Seconds from event time to arrival, null for records without event time.  Those are left out
    later: a filter here would parse each message again."""
    latency = seconds_between(F.col("timestamp"), V.event_time())
    return with_message(records).select("partition", "offset", "timestamp", latency.alias("latency"))


def hourly_latency_sketches(latencies: DataFrame) -> DataFrame:
    return latencies.filter("latency IS NOT NULL").groupBy(bucket_start(F.col("timestamp"), 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("latency", F.lit(SKETCH_SIZE)).alias("sketch"))


def stream_latency_percentiles(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Approximate quantiles of each hour's latencies from the merged sketches of all batches."""
    latencies = arrival_latencies(read_table_stream(spark, base, "broker_records"))
    parts = _drain_parts(spark, latencies, hourly_latency_sketches, "stream_latency_percentiles", root)
    hours = parts.groupBy("window_start").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    p50, p95 = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (0.5, 0.95))
    return hours.select("window_start", "records", p50.alias("p50"), p95.alias("p95"))


def running_prediction_totals(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("predicted").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(M.has_actual()).alias("labelled"),
        F.count_if(M.has_actual() & (F.col("predicted") == F.col("actual"))).alias("correct"),
        F.sum(F.coalesce(F.col("latency"), F.lit(0.0))).alias("latency_sum"),
    )


def stream_running_metrics(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running totals per predicted label.  A pred_id counts once however far apart its
    copies arrive, so the id state is kept for the life of the query."""
    stream = read_table_stream(spark, base, "prediction_log").dropDuplicates(["pred_id"])
    return _drain(spark, running_prediction_totals(stream), "stream_running_metrics", ["predicted"], root).select(
        "predicted", "predictions", "labelled", "correct", "latency_sum")
