"""Result tables that streams build batch by batch, each batch written exactly once.

Every micro-batch writes to its own ``batch_id=<n>`` folder, replacing an earlier attempt of that
batch.  Two kinds of result are kept this way: running totals, whose current value is per key the
row of the latest batch, and parts of a total, which are added up when the table is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sentiflow.sources.storage import path_exists


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def start_batches(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                  available_now: bool = True, trigger_interval: str | None = None,
                  summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Write what ``summarise`` makes of each micro-batch to its folder under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(batch_folder(path, batch_id))
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_interval:
        w = w.trigger(processingTime=trigger_interval)
    return w.start()


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all batches with their ``batch_id``; none before the first batch."""
    schema = StructType(list(schema)).add("batch_id", "long")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_rows(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """Per key, the row written by the latest batch."""
    df = read_batches(spark, path, schema)
    value_cols = [c for c in df.columns if c not in key and c != "batch_id"]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
