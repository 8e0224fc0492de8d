"""Idempotent landing of records into day-partitioned parquet tables.

A load inserts only rows whose key is not stored yet.  Keys determine the day, so the
anti-join against the stored table is on (day, key) and only the days present in the
load are read (dynamic partition pruning).  Loading the same rows again inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources.storage import path_exists


def merge_into(spark: SparkSession, rows: DataFrame, table_path: str, key: list[str], day_col: str = "day") -> int:
    """Insert rows of ``rows`` whose ``key`` is absent from the table; return rows inserted.  The
    table exists afterwards, even if it has no row."""
    new, exists = rows.dropDuplicates(key), path_exists(spark, table_path)
    if exists:
        stored = spark.read.schema(rows.schema).parquet(table_path).select(day_col, *key)
        same = [new[c].eqNullSafe(stored[c]) for c in (day_col, *key)]  # the day may be unknown
        new = new.join(stored, same, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n or not exists:
            new.write.mode("append").partitionBy(day_col).parquet(table_path)
        return n
    finally:
        new.unpersist()


def record_offsets(spark: SparkSession, loaded: DataFrame, offsets_path: str) -> DataFrame:
    """Last landed offset per (topic, partition), updated from one load.

    Only the load is scanned: its per-partition maxima are merged with the stored ones,
    and the small result is checkpointed before it replaces the stored file.
    """
    last = loaded.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
    if path_exists(spark, offsets_path):
        last = last.unionByName(spark.read.parquet(offsets_path)).groupBy("topic", "partition").agg(
            F.max("last_offset").alias("last_offset"))
    last = last.coalesce(1).checkpoint()
    last.write.mode("overwrite").parquet(offsets_path)
    return last


def beyond_offsets(spark: SparkSession, records: DataFrame, offsets_path: str) -> DataFrame:
    """Records after the last landed offset of their topic and partition; all records of partitions
    that have none.  There are as many stored offsets as partitions."""
    if not path_exists(spark, offsets_path):
        return records
    last = F.broadcast(spark.read.parquet(offsets_path))
    found = records.join(last, ["topic", "partition"], "left")
    return found.filter("last_offset IS NULL OR offset > last_offset").select(records.columns)
