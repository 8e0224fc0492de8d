"""Prediction and error monitoring computed from the stored logs.

Logs may hold the same record twice; a prediction is one ``pred_id`` and an error one
``err_id``.  Every metric is an ordinary partial + final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_PREDICTIONS = 100
RECENT_ERRORS = 50
DASHBOARD_RECENT = 10


def distinct_predictions(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["pred_id"])


def distinct_errors(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["err_id"])


def has_actual() -> Column:
    return F.col("actual").isNotNull() & (F.col("actual") != "")


def summary(predictions: DataFrame, errors: DataFrame) -> DataFrame:
    """One row: counts, mean latency (null as 0), online accuracy and label distribution."""
    per_label = predictions.groupBy("predicted").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("latency"), F.lit(0.0))).alias("lat"),
        F.count_if(has_actual()).alias("labelled"),
        F.count_if(has_actual() & (F.col("predicted") == F.col("actual"))).alias("correct"),
    )
    p = per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("predictions_made"),
        F.coalesce(F.sum("lat"), F.lit(0.0)).alias("_lat"),
        F.coalesce(F.sum("labelled"), F.lit(0)).alias("_labelled"),
        F.coalesce(F.sum("correct"), F.lit(0)).alias("_correct"),
        F.map_from_entries(F.collect_list(F.struct("predicted", F.col("n").cast("long")))).alias("sentiment_distribution"),
    )
    e = errors.agg(F.count(F.lit(1)).alias("errors"))
    out = p.crossJoin(e)
    avg_latency = F.when(F.col("predictions_made") > 0,
                         F.round(F.col("_lat") / F.col("predictions_made"), 4)).otherwise(F.lit(0.0))
    accuracy = F.when(F.col("_labelled") > 0, F.round(F.col("_correct") / F.col("_labelled"), 4))
    return out.select(
        F.col("predictions_made").alias("tweets_processed"),
        "predictions_made",
        F.col("errors").cast("long").alias("errors"),
        avg_latency.cast("double").alias("average_latency_seconds"),
        accuracy.cast("double").alias("accuracy"),
        "sentiment_distribution",
        F.least(F.col("predictions_made"), F.lit(RECENT_PREDICTIONS)).cast("long").alias("recent_predictions_count"),
        F.least(F.col("errors"), F.lit(RECENT_ERRORS)).cast("long").alias("recent_errors_count"),
    )


def latest_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the greatest key, oldest first (a distributed top-k)."""
    return df.orderBy(F.col(key).desc()).limit(n).orderBy(key)


def latest_structs(df: DataFrame, key: str, n: int, fields: list[str], name: str) -> DataFrame:
    """One row holding the n latest rows as structs in ascending key order."""
    top = df.orderBy(F.col(key).desc()).limit(n)
    arr = F.sort_array(F.collect_list(F.struct(F.col(key).alias("_k"), *[F.col(f) for f in fields])))
    return top.agg(F.transform(arr, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))


def daily_metrics(predictions: DataFrame, errors: DataFrame) -> DataFrame:
    from sentiflow.functions.timeparse import day_of_local_iso
    p = predictions.groupBy(day_of_local_iso(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(has_actual()).alias("labelled"),
        F.count_if(has_actual() & (F.col("predicted") == F.col("actual"))).alias("_correct"),
        F.avg(F.coalesce(F.col("latency"), F.lit(0.0))).alias("average_latency"),
        F.avg((F.col("predicted") == "positive").cast("double")).alias("positive_share"),
    )
    e = errors.groupBy(day_of_local_iso(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("errors"))
    out = p.join(e, "day", "full")
    return out.select(
        "day",
        F.coalesce(F.col("predictions"), F.lit(0)).cast("long").alias("predictions"),
        F.coalesce(F.col("labelled"), F.lit(0)).cast("long").alias("labelled"),
        F.when(F.col("labelled") > 0, F.col("_correct") / F.col("labelled")).alias("accuracy"),
        "average_latency", "positive_share",
        F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors"),
    )


def errors_by_type(errors: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    from sentiflow.functions.timeparse import day_of_local_iso
    counts = errors.groupBy(day_of_local_iso(F.col("timestamp")).alias("day"), "type").agg(
        F.count(F.lit(1)).alias("errors"))
    return counts.withColumn("share", F.col("errors") / F.sum("errors").over(Window.partitionBy("day")))
