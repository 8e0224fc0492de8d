"""Scoring the message history again after retraining."""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import utc_day
from sentiflow.operators.messages import decode_messages, process_messages
from sentiflow.operators.model import load_model, predict
from sentiflow.operators.records import RECORD_KEY, distinct_records
from sentiflow.plans.model import retrain_on_valid_messages, saved_model
from sentiflow.sources.day_versions import name_versions, versions
from sentiflow.sources.storage import path_exists, run_folder
from sentiflow.sources.tables import read_table

PREDICTIONS = "partition INT, offset BIGINT, cleaned_text STRING, predicted STRING"
RESCORED = f"{PREDICTIONS}, previous STRING, day DATE"


def store_predictions(spark: SparkSession, base: str, root: str) -> None:
    """Store the saved model's prediction of every processed message of the topic, by day."""
    records = distinct_records(read_table(spark, base, "broker_records"))
    keys = {c: F.col(c) for c in RECORD_KEY}
    messages = process_messages(decode_messages(records, **keys)).withColumn("day", utc_day(F.col("kafka_timestamp")))
    path = os.path.join(root, "scored", uuid.uuid4().hex)
    scored = predict(saved_model(spark, base), messages, "cleaned_text").select(*RECORD_KEY, "cleaned_text", "predicted", "day")
    # a day is written by a few tasks, so that it has few files
    scored.repartition("day", F.pmod("offset", F.lit(8))).write.partitionBy("day").parquet(path)
    days = spark.read.schema(f"{PREDICTIONS}, day DATE").parquet(path).select("day").distinct().collect()
    if days:
        name_versions(spark, root, {r["day"]: os.path.join(path, f"day={r['day']}") for r in days})


def rescore_days(spark: SparkSession, root: str, model: PipelineModel) -> list[str]:
    """Replace the predictions of each day that still has its first ones; returns the folders of all
    replaced days, which hold the ``previous`` prediction too."""
    replaced = []
    for day, paths in sorted(versions(spark, root).items()):
        path = paths[-1]
        if os.path.basename(os.path.dirname(path)) != "rescored":
            rows = spark.read.schema(PREDICTIONS).parquet(path).withColumnRenamed("predicted", "previous")
            path = os.path.join(root, "rescored", uuid.uuid4().hex)
            predict(model, rows, "cleaned_text").select(
                *RECORD_KEY, "cleaned_text", "predicted", "previous", F.lit(day).alias("day")).write.parquet(path)
            name_versions(spark, root, {day: path})
        replaced.append(path)
    return replaced


def rescore_message_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Retrain on valid messages, let the new model replace the predictions of all messages day by
    day, and report how many of each day changed.

    A stopped run goes on under the same ``root`` with the first unfinished day.
    ``day_versions.undo_replacement`` brings the earlier predictions back.
    """
    root = root or run_folder(spark, "message_predictions")
    retrained = os.path.join(root, "retrained_model")
    if not path_exists(spark, os.path.join(retrained, "_train_metrics", "_SUCCESS")):
        retrain_on_valid_messages(spark, base, retrained)
    if not versions(spark, root):
        store_predictions(spark, base, root)
    paths = rescore_days(spark, root, load_model(retrained))
    rows = spark.read.schema(RESCORED).parquet(*paths) if paths else spark.createDataFrame([], RESCORED)
    turned = [F.count_if((F.col("predicted") == label) & (F.col("previous") != label)).alias(f"to_{label}")
              for label in ("positive", "negative")]
    return rows.groupBy("day").agg(F.count("*").alias("messages"), *turned).withColumn(
        "changed_share", (F.col("to_positive") + F.col("to_negative")) / F.col("messages"))
