"""Warnings before the quality of the stream breaks its limits."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import MICROS_PER_SECOND
from sentiflow.plans.quality import alert_rules, quality_alerts
from sentiflow.sources.storage import stored_once

DAY = 24
METRICS = ["records", "score", "anomaly_pct", "p95"]


def forecast_lags(lead: int, days: int = 7, around: int = 1) -> list[int]:
    """How many hours back a forecast looks: at the same hour of the latest ``days`` days and
    ``around`` hours beside it, if these ended ``lead`` hours before the forecast's hour."""
    lags = (DAY * day + beside for day in range(1, lead + days + 2) for beside in range(-around, around + 1))
    return list(islice((lag for lag in lags if lag > lead), days * (2 * around + 1)))


def forecast_hours(hours: DataFrame, metrics: list[str], lead: int = 1) -> DataFrame:
    """``expected_`` figures for each ``hour``, a whole number: the median of those at ``forecast_lags``.

    Where these hours have no value, the latest one that was known ``lead`` hours before counts; null if
    there is none.
    """
    later = hours.select(F.explode(F.array(*map(F.lit, forecast_lags(lead)))).alias("lag"), "hour", *metrics)
    usual = later.groupBy((F.col("hour") + F.col("lag")).alias("hour")).agg(*[F.median(m).alias(f"usual_{m}") for m in metrics])
    # one small row an hour: a century has 876,600
    known = Window.orderBy("hour").rangeBetween(Window.unboundedPreceding, -1 - lead)
    latest = hours.select("hour", *[F.last(m, ignorenulls=True).over(known).alias(m) for m in metrics])
    return latest.join(usual, "hour", "left").select(
        "hour", *[F.coalesce(f"usual_{m}", m).cast("double").alias(f"expected_{m}") for m in metrics])


def proactive_quality_alerts(spark: SparkSession, base: str, lead_hours: int = 1) -> DataFrame:
    """Expected traffic, quality score, anomalies and latency of each hour from the second day on, as
    known ``lead_hours`` before it starts, and the alerts that these figures would raise."""
    hour = F.floor(F.unix_micros("window_start") / (3600 * MICROS_PER_SECOND)).alias("hour")
    hours = stored_once(quality_alerts(spark, base).select(hour, *METRICS), "hourly_quality")
    first = hours.agg(F.min("hour").alias("first"))
    expected = forecast_hours(hours, METRICS, lead_hours).join(F.broadcast(first), F.col("hour") >= F.col("first") + DAY)
    score = F.col("expected_score")
    severity, reasons = alert_rules(
        F.col("expected_records") < 0.5, score=score, error_pct=100 - score, anomaly_pct=F.col("expected_anomaly_pct"),
        p95=F.col("expected_p95"), drift=F.lit(None).cast("double"))
    return expected.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), *[f"expected_{m}" for m in METRICS],
                           severity.alias("severity"), reasons.alias("reasons"))
