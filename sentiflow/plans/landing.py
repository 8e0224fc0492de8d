"""Landing raw topic records in a day-partitioned table, in one go or on from where a run stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import utc_day
from sentiflow.operators.landing import beyond_offsets, merge_into, record_offsets
from sentiflow.sources.storage import path_exists, run_folder
from sentiflow.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]
LANDED = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, day DATE"


def land(spark: SparkSession, broker: DataFrame, root: str) -> None:
    """Add records to the table under ``root``, each (topic, partition, offset) once, and then store the
    last landed offsets.  After a crash between the two, the next run lands the same records again,
    which adds nothing."""
    records = broker.select(*RECORD_KEY, "key", "value", "timestamp", utc_day(F.col("timestamp")).alias("day"))
    merge_into(spark, records, os.path.join(root, "table"), RECORD_KEY)
    record_offsets(spark, records, os.path.join(root, "offsets"))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(os.path.join(root, "table"))


def land_broker_records(spark: SparkSession, base: str, landing_path: str | None = None) -> DataFrame:
    """Land raw records into a day-partitioned table, once per (topic, partition, offset).
    A repeated or overlapping load adds only what is new; the last landed offset per
    partition is kept under ``offsets``."""
    root = landing_path or run_folder(spark, "landed_records")
    land(spark, read_table(spark, base, "broker_records"), root)
    return landed_records(spark, root)


def _progress(spark: SparkSession, root: str, offset: str, landed: str) -> DataFrame:
    """Stored offset and landed records of each topic and partition."""
    if not path_exists(spark, os.path.join(root, "offsets")):
        return spark.createDataFrame([], f"topic STRING, partition INT, {offset} BIGINT, {landed} BIGINT")
    counts = landed_records(spark, root).groupBy("topic", "partition").agg(F.count("*").alias(landed))
    offsets = spark.read.parquet(os.path.join(root, "offsets")).withColumnRenamed("last_offset", offset)
    return offsets.join(counts, ["topic", "partition"], "left").checkpoint()  # as it is now, before the next run


def resume_landing(spark: SparkSession, broker: DataFrame, root: str) -> DataFrame:
    """Land what lies beyond the offsets stored under ``root``, and tell for each topic and partition
    where the landing stood, how many records were there and came now, and where it stands."""
    before = _progress(spark, root, "stored_offset", "landed_before")
    land(spark, beyond_offsets(spark, broker, os.path.join(root, "offsets")), root)
    after = _progress(spark, root, "last_offset", "landed")
    old = F.coalesce("landed_before", F.lit(0))
    return after.join(before, ["topic", "partition"], "left").select(
        "topic", "partition", "stored_offset", old.alias("landed_before"), (F.col("landed") - old).alias("landed_now"), "last_offset")
