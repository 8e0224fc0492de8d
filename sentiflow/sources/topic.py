"""The message topic: Kafka when a broker is configured, else a folder of records.

Records have the broker's columns (key, value, topic, partition, offset, timestamp,
timestampType).  Without a broker, a topic is a folder of parquet files with exactly
those columns, so the same stream code runs offline and in tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["broker_records"]


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; lost offsets are tolerated (failOnDataLoss=false)."""
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load()


def read_topic_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic folder from its earliest file."""
    r = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to Kafka; a failed send fails the job."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_folder(records: DataFrame, path: str, topic: str, partitions: int = 6,
                   clock: Column | None = None) -> None:
    """Append (key, value) records to a topic folder.

    Records are spread over ``partitions`` by key hash (null keys by value hash).  Each
    gets a unique offset that rises in write order, with gaps, as broker offsets may;
    no ordering shuffle is needed however large a partition grows.
    """
    now = clock if clock is not None else F.current_timestamp()
    part = F.pmod(F.hash(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    out = records.select(
        "key", "value", F.lit(topic).alias("topic"), part.alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        now.alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
