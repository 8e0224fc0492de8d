"""Positional operators over an explicit, unique ordering key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_index(df: DataFrame, key: str, name: str = "idx", max_buckets: int = 100_000) -> DataFrame:
    """Add a dense zero-based position in ``key`` order (``key`` a unique integer).

    The key range is cut into at most ``max_buckets`` equal ranges.  As keys are unique, a
    bucket of width w holds at most w rows, so no task numbers more than that.  Bucket
    sizes are aggregated, turned into running offsets over the small bucket table, and
    joined back; only that bounded table is ever ordered globally.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // max_buckets))
    b = df.withColumn("_bucket", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(running), F.lit(0))).select("_bucket", "_base")
    within = Window.partitionBy("_bucket").orderBy(key)
    return (
        b.join(offsets, "_bucket")
        .withColumn(name, (F.col("_base") + F.row_number().over(within) - 1).cast("long"))
        .drop("_bucket", "_base")
    )
