"""The whole flow in one job: gate the message stream, score what passes, log and count.

The gate settles all records read so far, so a record may turn out to repeat one that arrived
earlier but came later.  A prediction is therefore stored under its record and made only once;
logs and daily figures are written anew from the settled records and the stored predictions, and
come out the same whether the stream ran in one go or was stopped in between.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import utc_day
from sentiflow.operators.messages import LOCAL_ISO
from sentiflow.operators.model import predict
from sentiflow.operators.records import RECORD_KEY
from sentiflow.plans.model import saved_model
from sentiflow.sources.storage import path_exists, run_folder, stored_once
from sentiflow.sources.tables import table_path
from sentiflow.streaming.gate import findings, run_gate

FIGURES = ("day DATE, records BIGINT, predictions BIGINT, errors BIGINT, labelled BIGINT, accuracy DOUBLE, "
           "positive_share DOUBLE")
PREDICTIONS = "partition INT, offset BIGINT, timestamp STRING, predicted STRING, latency DOUBLE"


def record_id() -> F.Column:
    """One number for a record of the topic."""
    return F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset"))


def predict_new(spark: SparkSession, base: str, main: DataFrame, path: str, service: str | None) -> DataFrame:
    """Predictions stored under ``path``, after adding those of records that have none yet.  Records are
    scored together, so each one's latency is the time that all of them took."""
    new = main
    if path_exists(spark, path):
        new = main.join(spark.read.schema(PREDICTIONS).parquet(path).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    model, started = saved_model(spark, base, service), time.monotonic()
    scored = stored_once(predict(model, new, "cleaned_text").select(
        *RECORD_KEY, F.date_format(F.current_timestamp(), LOCAL_ISO).alias("timestamp"), "predicted"), "scored_messages")
    scored.withColumn("latency", F.lit(time.monotonic() - started)).write.mode("append").parquet(path)
    return spark.read.schema(PREDICTIONS).parquet(path)


def write_logs(main: DataFrame, dead: DataFrame, predictions: DataFrame, logs: str) -> None:
    """A prediction-log record for each message and an error-log record for each dead letter, as the
    monitoring jobs read them, with the broker's time."""
    main.join(predictions, RECORD_KEY).select(
        record_id().alias("pred_id"), "timestamp", F.substring("text", 1, 100).alias("text"), "predicted",
        F.col("sentiment_label").alias("actual"), "latency", "kafka_timestamp",
    ).write.parquet(table_path(logs, "prediction_log"))
    dead.select(
        record_id().alias("err_id"), F.date_format("timestamp", LOCAL_ISO).alias("timestamp"),
        F.col("error_type").alias("type"), F.col("error_message").alias("message"), "kafka_timestamp",
    ).write.parquet(table_path(logs, "error_log"))


def daily_figures(records: DataFrame, predictions: DataFrame, errors: DataFrame) -> DataFrame:
    """Records, predictions and errors by UTC day of the broker's time."""
    labelled = F.col("actual").isNotNull()
    counted = {
        "records": records.select(utc_day(F.col("timestamp")).alias("day"), F.lit(1).alias("records")),
        "predictions": predictions.select(
            utc_day(F.col("kafka_timestamp")).alias("day"), F.lit(1).alias("predictions"),
            labelled.cast("int").alias("labelled"),
            F.coalesce(F.col("actual") == F.col("predicted"), F.lit(False)).cast("int").alias("correct"),
            (F.col("predicted") == "positive").cast("int").alias("positive")),
        "errors": errors.select(utc_day(F.col("kafka_timestamp")).alias("day"), F.lit(1).alias("errors")),
    }
    rows = None
    for part in counted.values():
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns if c != "day"])
    return sums.select("day", "records", "predictions", "errors", "labelled",
                       F.try_divide("correct", "labelled").alias("accuracy"),
                       F.try_divide("positive", "predictions").alias("positive_share"))


def score_and_monitor_stream(spark: SparkSession, base: str, root: str | None = None,
                             service: str | None = None) -> DataFrame:
    """Daily figures of the gated and scored topic, from logs that are written next to the gate's
    outputs.  A later run with the same ``root`` reads only new files and scores only new messages.
    ``service`` names the model service to take the model from."""
    root = root or run_folder(spark, "score_and_monitor_stream")
    settled = run_gate(spark, base, root)
    if settled is None:
        return spark.createDataFrame([], FIGURES)
    main, dead = (spark.read.parquet(os.path.join(settled, name)) for name in ("main", "dead_letters"))
    write_logs(main, dead, predict_new(spark, base, main, os.path.join(root, "predictions"), service), settled)
    logs = (spark.read.parquet(table_path(settled, name)) for name in ("prediction_log", "error_log"))
    return daily_figures(findings(spark, root), *logs)
