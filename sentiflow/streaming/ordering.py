"""Out-of-order events on a stream, whatever order its files arrive in.

A record is judged by the greatest event time at lower offsets, some of which may arrive in later
batches.  Offsets are cut into blocks.  A batch orders the records of the blocks that it touches
anew, together with those stored before, and leaves all other blocks alone; what earlier blocks
mean for later ones is one maximum for each, combined when the result is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import anomalies as A
from sentiflow.operators.records import RECORD_KEY, with_message
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table_stream
from sentiflow.streaming.batches import batch_folder, read_batches
from sentiflow.streaming.runner import run_to_completion

#: Offsets of a block; a batch writes at most so many old records again for each open block.
BLOCK_SIZE = 1 << 16
EVENTS = "partition int, offset long, event_time timestamp"
ORDERED = EVENTS + ", _blk long, _within timestamp"
BLOCKS = "partition int, _blk long, _bmax timestamp"
BLOCK_KEY = ["partition", "_blk"]


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _latest_blocks(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each block's maximum and ``batch_id``, the batch that ordered it last."""
    blocks = read_batches(spark, os.path.join(root, "blocks"), _schema(spark, BLOCKS))
    if before is not None:  # a repeated batch must not see its own first attempt
        blocks = blocks.filter(F.col("batch_id") < before)
    return blocks.groupBy(*BLOCK_KEY).agg(F.max_by("_bmax", "batch_id").alias("_bmax"),
                                          F.max("batch_id").alias("batch_id"))


def _ordered(spark: SparkSession, root: str, blocks: DataFrame) -> DataFrame:
    """The stored records of ``blocks`` as their latest batch ordered them."""
    rows = read_batches(spark, os.path.join(root, "ordered"), _schema(spark, ORDERED))
    return rows.join(blocks.select(*BLOCK_KEY, "batch_id"), [*BLOCK_KEY, "batch_id"]).drop("batch_id")


def order_batch(spark: SparkSession, root: str, block_size: int):
    """Batch handler: orders the blocks that a batch of events touches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("partition", F.floor(F.col("offset") / block_size).alias("_blk")).distinct()
        stored = _ordered(spark, root, _latest_blocks(spark, root, batch_id).join(touched, BLOCK_KEY))
        events = batch.union(stored.select(batch.columns)).dropDuplicates(RECORD_KEY)
        ordered = batch_folder(os.path.join(root, "ordered"), batch_id)
        A.add_block_order(events, block_size).write.mode("overwrite").parquet(ordered)
        A.block_maxima(spark.read.schema(ORDERED).parquet(ordered)).write.mode("overwrite").parquet(
            batch_folder(os.path.join(root, "blocks"), batch_id))
    return handle


def judged_events(spark: SparkSession, root: str) -> DataFrame:
    """All events stored so far with their flags."""
    blocks = _latest_blocks(spark, root)
    return A.judge_order(_ordered(spark, root, blocks), blocks.drop("batch_id"))


def out_of_order_event_stream(spark: SparkSession, base: str, root: str | None = None,
                              block_size: int = BLOCK_SIZE) -> DataFrame:
    """The flags of ``out_of_order_events``, kept from the stream.  A later run with the same
    ``root`` and ``block_size`` reads only new files and corrects the records they concern."""
    root = root or run_folder(spark, "out_of_order_event_stream")
    events = A.add_event_time(with_message(read_table_stream(spark, base, "broker_records"))).select(
        "partition", "offset", "event_time")
    run_to_completion(events.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
                      .foreachBatch(order_batch(spark, root, block_size)).trigger(availableNow=True).start())
    return judged_events(spark, root)
