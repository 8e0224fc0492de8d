"""Exact percentiles of large groups without holding or sorting a whole group anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the cells that values are first counted in; at most so many distinct values are then
#: sorted together.
CELL = 1 << 20


def exact_percentile(rows: DataFrame, key: str, value: str, share: float, cell: int = CELL) -> DataFrame:
    """``key`` and ``percentile``: the value below which ``share`` of the group's values lie, between
    two ranks by linear interpolation.

    ``value`` is a whole number.  Counts of cells tell which one or two cells hold the wanted ranks, and
    only their values are ordered.  Rows with a null value are left out; ``rows`` is read twice.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(
        F.count("*").alias("n")).withColumn("cell", F.floor(F.col("value") / cell))
    group = Window.partitionBy(key)
    before = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy(key, "cell").agg(F.sum("n").alias("held")).select(
        key, "cell", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"),
        (share * (F.sum("held").over(group) - 1)).alias("rank"))

    def holds(rank, start, n):
        return (start <= rank) & (rank < start + n)
    low, high = F.floor("rank"), F.ceil("rank")
    cells = cells.filter(holds(low, F.col("start"), F.col("held")) | holds(high, F.col("start"), F.col("held")))
    inside = Window.partitionBy(key, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ordered = counts.join(cells, [key, "cell"]).withColumn("start", F.col("start") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    ends = ordered.groupBy(key).agg(
        F.max(F.when(holds(low, F.col("start"), F.col("n")), F.col("value"))).alias("low"),
        F.max(F.when(holds(high, F.col("start"), F.col("n")), F.col("value"))).alias("high"),
        F.max(F.col("rank") - low).alias("part"))
    return ends.select(key, (F.col("low") + F.col("part") * (F.col("high") - F.col("low"))).alias("percentile"))
