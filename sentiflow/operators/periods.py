"""Recurring patterns in evenly spaced series: the period at which a series resembles itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A correlation at least so many times its error for unrelated values counts; as many lags are
#: tried, twice the error is common by chance.
SIGNIFICANCE = 4.0
#: Of periods that fit about equally well, as a day and two days do, the shortest counts.
NEARLY_BEST = 0.85


def autocorrelation(series: DataFrame, max_lag: int) -> DataFrame:
    """``correlation`` of each ``metric`` with itself ``lag`` steps later, over ``pairs`` of values.

    ``series`` has ``metric``, ``step`` (whole numbers) and ``value``; steps without a value are
    skipped.  Each value meets at most ``max_lag`` others.
    """
    known = series.filter("value IS NOT NULL")
    mean = known.groupBy("metric").agg(F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    centred = known.join(mean, "metric").select("metric", "step", (F.col("value") - F.col("mean")).alias("v"), "variance")
    later = centred.select("metric", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"), "step", F.col("v").alias("w"))
    later = later.withColumn("step", F.col("step") - F.col("lag"))
    return centred.join(later, ["metric", "step"]).groupBy("metric", "lag").agg(
        F.count("*").alias("pairs"), F.try_divide(F.avg(F.col("v") * F.col("w")), F.first("variance")).alias("correlation"))


def find_periods(series: DataFrame, max_lag: int) -> DataFrame:
    """The ``period`` of each metric and its ``strength``, the correlation there.  Metrics without
    a significant one are left out."""
    by_lag = Window.partitionBy("metric").orderBy("lag")
    around = [F.coalesce(f("correlation").over(by_lag), F.lit(-1.0)) for f in (F.lag, F.lead)]
    r = autocorrelation(series, max_lag).withColumn("peak", (F.col("lag") > 1) & (F.col("correlation") >= F.greatest(*around)))
    peaks = r.filter(F.col("peak") & (F.col("correlation") * F.sqrt("pairs") >= SIGNIFICANCE))
    best = F.max("correlation").over(Window.partitionBy("metric"))
    return peaks.withColumn("best", best).filter(F.col("correlation") >= NEARLY_BEST * F.col("best")).groupBy("metric").agg(
        F.min("lag").alias("period"), F.min_by("correlation", "lag").alias("strength"))


def phase_profile(series: DataFrame, periods: DataFrame) -> DataFrame:
    """For each metric with a period, the phase (step modulo period) where its mean is greatest and
    where it is least."""
    phases = series.filter("value IS NOT NULL").join(periods, "metric").groupBy(
        "metric", "period", "strength", F.expr("step % period").alias("phase")).agg(F.avg("value").alias("mean"))
    return phases.groupBy("metric", "period", "strength").agg(
        F.max_by("phase", "mean").alias("high_phase"), F.max("mean").alias("high_mean"),
        F.min_by("phase", "mean").alias("low_phase"), F.min("mean").alias("low_mean"))
