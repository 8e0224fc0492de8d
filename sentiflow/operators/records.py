"""Broker records as the quality checks see them.

A record is one row per (partition, offset): copies landed twice collapse to one.
Its message is the payload when that is valid UTF-8 holding a JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.jsonfields import message_variant

RECORD_KEY = ["partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]


def distinct_records(broker: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies are identical so any one is kept."""
    return broker.dropDuplicates(RECORD_KEY)


def with_message(records: DataFrame) -> DataFrame:
    """Add ``_msg``: the parsed message as VARIANT, null when the record has none."""
    return records.withColumn("_msg", message_variant(F.col("value")))


def message_records(broker: DataFrame) -> DataFrame:
    """Distinct records with their parsed message and only the columns checks need."""
    return with_message(
        distinct_records(broker.select("partition", "offset", "timestamp", "value"))
    )


def arrival_key():
    """Arrival order: broker timestamp, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])
