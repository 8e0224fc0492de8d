"""Dropping repeated deliveries of a message id within a time horizon.

Whether a record is kept depends on the kept records that arrived before it, and files may bring
earlier records later.  Batches therefore only store the arrivals; ``keep_spaced`` judges all of
them in arrival order, whatever batch they came in, and the stream itself holds no state.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import MICROS_PER_SECOND, duration_seconds
from sentiflow.operators import validation as V
from sentiflow.operators.records import RECORD_KEY, with_message
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table_stream
from sentiflow.streaming.batches import read_batches, start_batches
from sentiflow.streaming.runner import run_to_completion


def keep_spaced(arrivals: DataFrame, horizon: str = "5 minutes") -> DataFrame:
    """Arrivals (``partition``, ``offset``, ``id``, ``timestamp``) without those for which a kept
    earlier arrival of the same id has a time at most ``horizon`` before theirs, or a later time.

    Arrivals without an id are all kept; copies of a record count once.  An id's arrivals are in
    offset order within a partition; a partition's time never steps back between them.  Of
    arrivals of an id at the same time only the first can stay, so the others go before the rest
    is sorted: one busy id leaves at most one row per clock tick.
    """
    reach = duration_seconds(horizon) * MICROS_PER_SECOND

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, last_kept = None, 0
        for batch in batches:
            ids, times = batch.column("id"), batch.column("timestamp").cast(pa.int64()).to_numpy()
            codes = ids.dictionary_encode().indices.to_numpy()
            starts = np.r_[True, codes[1:] != codes[:-1]]
            starts[:1] = ids[0].as_py() != last_id
            keep = starts.copy()
            for i in np.flatnonzero(~starts).tolist():
                if i and starts[i - 1]:
                    last_kept = times[i - 1]
                if times[i] > last_kept + reach:
                    keep[i], last_kept = True, times[i]
            if starts[-1]:
                last_kept = times[-1]
            last_id = ids[len(ids) - 1].as_py()
            yield batch.filter(pa.array(keep)).select(["partition", "offset", "id", "timestamp"])

    columns = ["partition", "offset", "id", "timestamp"]
    plain = arrivals.filter("id IS NULL").dropDuplicates(RECORD_KEY).select(columns)
    firsts = arrivals.filter("id IS NOT NULL").groupBy("id", "partition", "timestamp").agg(F.min("offset").alias("offset"))
    so_far = Window.partitionBy("id", "partition").orderBy("offset")
    ordered = firsts.withColumn("at", F.max("timestamp").over(so_far)).repartition("id").sortWithinPartitions(
        "id", "at", "partition", "offset")
    return ordered.mapInArrow(scan, arrivals.select(columns).schema).union(plain)


def dedupe_message_stream(spark: SparkSession, base: str, horizon: str = "5 minutes",
                          root: str | None = None) -> DataFrame:
    """Records of the topic without repeated deliveries of an id within ``horizon``.  A later run
    with the same ``root`` reads only new files and judges them together with all before."""
    root = root or run_folder(spark, "dedupe_message_stream")
    records = with_message(read_table_stream(spark, base, "broker_records"))
    arrivals = records.select("partition", "offset", V.message_id().alias("id"), "timestamp")
    path = os.path.join(root, "arrivals")
    run_to_completion(start_batches(arrivals, path, os.path.join(root, "checkpoint"), "append"))
    return keep_spaced(read_batches(spark, path, arrivals.schema), horizon)
