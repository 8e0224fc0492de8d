"""Time-window spines, so silent windows appear with a zero count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import MICROS_PER_SECOND, bucket_start


def window_spine(spark: SparkSession, df: DataFrame, ts_col: str, seconds: int) -> DataFrame:
    """Every aligned window from the earliest to the latest ``ts_col``, as a distributed
    range (one row per window), never materialised on the driver."""
    width = seconds * MICROS_PER_SECOND
    b = df.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi")).select(
        (F.floor(F.unix_micros("lo") / width)).alias("lo"), (F.floor(F.unix_micros("hi") / width)).alias("hi")
    ).first()
    if b is None or b["lo"] is None:
        return spark.createDataFrame([], "window_start TIMESTAMP")
    n = int(b["hi"]) - int(b["lo"]) + 1
    parts = max(1, min(spark.sparkContext.defaultParallelism, n // 100_000 + 1))
    return spark.range(0, n, 1, parts).select(
        F.timestamp_micros((F.col("id") + F.lit(int(b["lo"]))) * F.lit(width)).alias("window_start"))


def count_spine(spark: SparkSession, df: DataFrame, ts_col: str, seconds: int) -> DataFrame:
    """Rows per aligned window over the full spine, empty windows as 0."""
    counts = df.groupBy(bucket_start(F.col(ts_col), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"))
    spine = window_spine(spark, df, ts_col, seconds)
    return spine.join(counts, "window_start", "left").select(
        "window_start", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"))
