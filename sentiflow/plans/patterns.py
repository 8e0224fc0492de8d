"""What the history of the message topic teaches: unusual hours and recurring patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import jsonfields as J
from sentiflow.functions.timeparse import MICROS_PER_SECOND, bucket_start, seconds_between
from sentiflow.operators.periods import find_periods, phase_profile
from sentiflow.operators.routing import assess, route
from sentiflow.operators.usual import add_distance, learn_usual
from sentiflow.operators.windows import window_spine
from sentiflow.sources.storage import stored_once
from sentiflow.sources.tables import read_table

HOUR = 3600
SHARES = ["valid_share", "late_share", "duplicate_share", "unreadable_share"]
QUALITY = [*SHARES, "text_length", "senders", "delay"]


def hourly_figures(spark: SparkSession, base: str) -> DataFrame:
    """Traffic and quality of each hour of broker time from the first record to the last; figures
    other than ``records`` are null in hours without one."""
    message = {"text_length": F.length(J.string_value(F.col("_msg"), "text")),
               "sender": J.string_value(F.col("_msg"), "user")}
    r = route(assess(read_table(spark, base, "broker_records"), **message))
    delay = F.when(F.col("event_time").isNotNull(), F.greatest(F.lit(0.0), seconds_between(F.col("timestamp"), F.col("event_time"))))
    hours = r.groupBy(bucket_start(F.col("timestamp"), HOUR).alias("window_start")).agg(
        F.count("*").alias("records"),
        F.avg((F.col("route") == "valid").cast("double")).alias("valid_share"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
        F.avg(F.col("duplicate").cast("double")).alias("duplicate_share"),
        F.avg((~F.col("has_message")).cast("double")).alias("unreadable_share"),
        F.avg("text_length").alias("text_length"),
        F.try_divide(F.approx_count_distinct("sender"), F.count("*")).alias("senders"),
        F.avg(F.log1p(delay)).alias("delay"))
    out = window_spine(spark, r, "timestamp", HOUR).join(hours, "window_start", "left")
    return out.withColumn("records", F.coalesce("records", F.lit(0)))


def hour_number() -> Column:
    """Hours since 1970 began; modulo 24 it is the hour of the UTC day."""
    return F.floor(F.unix_micros("window_start") / (HOUR * MICROS_PER_SECOND))


def learned_anomaly_detection(spark: SparkSession, base: str, training_share: float = 0.5,
                              usual_share: float = 0.99) -> DataFrame:
    """How unusual each hour's traffic is, by a model of the first ``training_share`` of the period.

    The model knows the usual traffic of each hour of the day, the usual quality figures, and which of
    them rise and fall together.  ``score`` is the distance from that; ``anomalous`` hours score above
    ``usual_share`` of the hours that the model learned from (``learned``), mostly for their ``figure``.
    """
    hours = stored_once(hourly_figures(spark, base), "hourly_figures")
    span = hours.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    cut = F.timestamp_micros((F.unix_micros("lo") + training_share * (F.unix_micros("hi") - F.unix_micros("lo"))).cast("long"))
    hours = hours.crossJoin(F.broadcast(span.select(cut.alias("cut")))).withColumn("learned", F.col("window_start") <= F.col("cut"))
    clock = (hour_number() % 24).alias("clock")
    expected = hours.filter("learned").groupBy(clock).agg(F.avg("records").alias("expected"))  # 24 rows at most
    means = hours.filter("learned").agg(*[F.avg(f).alias(f) for f in QUALITY]).first()
    hours = hours.withColumn("clock", clock).join(F.broadcast(expected), "clock", "left")
    # a share or mean over few records varies more than one over many
    off = {f: (F.col(f) - (means[f] if means and means[f] is not None else 0.0)) * F.sqrt("records") for f in QUALITY}
    rows = hours.withColumns(off).withColumn(
        "traffic", (F.col("records") - F.coalesce("expected", F.lit(0.0))) / F.sqrt(F.coalesce("expected", F.lit(0.0)) + 1))
    scored = add_distance(rows, learn_usual(rows.filter("learned"), ["traffic", *QUALITY]))
    limit = scored.filter("learned").agg(F.percentile_approx("distance", usual_share).alias("limit"))
    return scored.crossJoin(F.broadcast(limit)).select(
        "window_start", F.col("records").cast("long").alias("records"), F.col("distance").alias("score"),
        (F.col("distance") > F.col("limit")).alias("anomalous"), "figure", "learned")


def quality_pattern_analysis(spark: SparkSession, base: str, max_period_hours: int = 200) -> DataFrame:
    """The period, in hours, at which traffic and each quality figure repeat, how strongly, and when in
    it they are highest and lowest.  For a daily pattern these are hours of the UTC day; figures
    without a clear period have no row."""
    metrics = ["records", *SHARES, "text_length", "delay"]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    series = stored_once(hourly_figures(spark, base).select(hour_number().alias("step"), F.inline(pairs)), "hourly_series")
    out = phase_profile(series, find_periods(series, max_period_hours))
    return out.select("metric", F.col("period").alias("period_hours"), "strength", F.col("high_phase").alias("high_hour"),
                      "high_mean", F.col("low_phase").alias("low_hour"), "low_mean")
