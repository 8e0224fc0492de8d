"""Dead-letter routing: every record takes exactly one route, valid or dead.

Checks run in a fixed order; the first failure names the error.  Failing any of the
first six makes a 'schema_validation' dead letter, a later one an 'anomaly_detection'
dead letter.  'processing_error' is left for failures while processing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.operators import anomalies as A
from sentiflow.operators import validation as V
from sentiflow.operators.records import ARRIVAL, distinct_records, with_message
from sentiflow.sources.storage import stored_once

SCHEMA_CHECKS = ["utf8", "schema", "text_length", "timestamp", "domains", "missing_id"]
ANOMALY_CHECKS = ["repeated_id", "late", "future", "short_text", "bad_chars", "malformed_url", "duplicate_content"]


def record_facts(broker: DataFrame, **more: Column) -> DataFrame:
    """What the single-record rules find in each record: narrow columns without the payload.

    ``more`` names further columns over ``value`` and the parsed message ``_msg``.
    """
    r = with_message(broker.select(*ARRIVAL, "value")).withColumn("_text", V.message_text())
    text = F.col("_text")
    r = A.add_url_checks(r, text).withColumn("event_time", V.event_time())
    return r.select(
        *ARRIVAL,
        V.utf8_ok().alias("utf8_ok"),
        F.col("_msg").isNotNull().alias("has_message"),
        V.schema_ok().alias("schema_ok"),
        V.text_ok(V.text_length(text)).alias("text_ok"),
        V.counts_ok().alias("counts_ok"),
        V.label_ok().alias("label_ok"),
        V.message_id().alias("id"),
        "event_time",
        F.col("event_time").isNull().alias("invalid"),
        A.late(F.col("event_time"), F.col("timestamp")).alias("late"),
        A.future(F.col("event_time"), F.col("timestamp")).alias("future"),
        A.short_text(text).alias("short_text"),
        A.bad_chars(text).alias("bad_chars"),
        (~F.col("urls_ok")).alias("malformed_url"),
        A.content(text).alias("_content"),
        *[c.alias(name) for name, c in more.items()],
    )


def compare_contents(facts: DataFrame) -> DataFrame:
    """Add the first arrival of each content, and ``duplicate`` for content that several records share.
    ``facts`` is read more than once."""
    r = A.add_first_arrival(facts, "_content", "_first_content")
    return r.withColumn("duplicate", F.coalesce(F.col("_copies__content") > 1, F.lit(False))).drop("_copies__content")


def compare_arrivals(facts: DataFrame) -> DataFrame:
    """Add what needs other records: the first arrival of each id, and what ``compare_contents`` adds."""
    return compare_contents(A.add_first_arrival(facts, "id", "_first_id").drop("_copies_id"))


def stored_facts(broker: DataFrame, **more: Column) -> DataFrame:
    """``record_facts`` of distinct records, stored: payloads are parsed once, in the scan, and copies
    of a record are dropped on the narrow findings."""
    return stored_once(distinct_records(record_facts(broker, **more)), "record_facts")


def assess(broker: DataFrame, **more: Column) -> DataFrame:
    """All findings over distinct broker records, those that compare records included."""
    return compare_arrivals(stored_facts(broker, **more))


def failed_checks(assessed: DataFrame) -> DataFrame:
    """Add one boolean column per routing check: true when the check fails."""
    fails = {
        "utf8": ~F.col("utf8_ok"),
        "schema": ~F.col("schema_ok"),
        "text_length": ~F.col("text_ok"),
        "timestamp": F.col("invalid"),
        "domains": ~F.col("counts_ok") | ~F.col("label_ok"),
        "missing_id": F.col("id").isNull(),
        "repeated_id": F.col("id").isNotNull() & ~F.col("_first_id"),
        "late": F.col("late"),
        "future": F.col("future"),
        "short_text": F.col("short_text"),
        "bad_chars": F.col("bad_chars"),
        "malformed_url": F.col("malformed_url"),
        "duplicate_content": F.col("_content").isNotNull() & ~F.col("_first_content"),
    }
    out = assessed
    for name, cond in fails.items():
        out = out.withColumn(f"fail_{name}", F.coalesce(cond, F.lit(False)))
    return out


def route(assessed: DataFrame) -> DataFrame:
    """Add route ('valid'/'dead'), error_type and error_message (first failed check)."""
    out = failed_checks(assessed)
    first = F.lit(None).cast("string")
    for name in reversed(SCHEMA_CHECKS + ANOMALY_CHECKS):
        first = F.when(F.col(f"fail_{name}"), F.lit(name)).otherwise(first)
    error_type = (
        F.when(F.col("error_message").isin(*SCHEMA_CHECKS), F.lit("schema_validation"))
        .when(F.col("error_message").isNotNull(), F.lit("anomaly_detection"))
    )
    return (
        out.withColumn("error_message", first)
        .withColumn("error_type", error_type)
        .withColumn("route", F.when(F.col("error_message").isNull(), F.lit("valid")).otherwise(F.lit("dead")))
    )
