"""Dead-letter store operations: retry schedule, revalidation and breakdowns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import utc_day
from sentiflow.operators import validation as V
from sentiflow.operators.records import with_message

TRANSIENT = "processing_error"
MAX_RETRIES = 3


def retry_schedule(letters: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Transient letters retry after 2^retry_count seconds, at most ``max_retries`` times."""
    tries = F.coalesce(F.col("retry_count"), F.lit(0))
    transient = F.coalesce(F.col("error_type") == TRANSIENT, F.lit(False))
    status = (F.when(transient & (tries < max_retries), F.lit("retry"))
              .when(transient, F.lit("exhausted")).otherwise(F.lit("manual")))
    next_at = F.when(status == "retry", F.timestamp_micros(
        F.unix_micros("timestamp") + (F.pow(F.lit(2), tries) * 1_000_000).cast("long")))
    return letters.select("letter_id", "error_type", "retry_count", status.alias("status"), next_at.alias("next_attempt_at"))


def revalidate(letters: DataFrame, correction: Callable[[Column], Column] | None = None) -> DataFrame:
    """Re-run the single-record checks on each stored payload (optionally corrected)."""
    payload = correction(F.col("original_message")) if correction else F.col("original_message")
    r = with_message(letters.withColumn("value", payload))
    length = V.text_length()
    fails = [
        ("utf8", ~V.utf8_ok()),
        ("schema", F.size(V.schema_violations()) > 0),
        ("text_length", ~V.text_ok(length)),
        ("timestamp", V.event_time().isNull()),
        ("domains", ~V.counts_ok() | ~V.label_ok()),
    ]
    violations = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in fails])))
    return r.select("*", violations.alias("violations")).drop("_msg").withColumn("recovered", F.size("violations") == 0)


def breakdown(letters: DataFrame) -> DataFrame:
    return letters.groupBy(utc_day(F.col("timestamp")).alias("day"), "error_type", "error_message").agg(
        F.count(F.lit(1)).alias("letters"),
        F.countDistinct("original_message").alias("distinct_payloads"),
        F.max("retry_count").alias("max_retry"),
    )
