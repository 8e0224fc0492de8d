"""Dead-letter store jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import deadletters as D
from sentiflow.operators.repairs import correct_letters
from sentiflow.sources.storage import run_folder, stored_once
from sentiflow.sources.tables import read_table, table_path
from sentiflow.sources.topic import publish_folder

# SQL (DuckDB dialect) stating what dead_letter_retry_schedule returns.
RETRY_SCHEDULE_SQL = """
SELECT letter_id, error_type, retry_count,
       CASE WHEN error_type = 'processing_error' AND coalesce(retry_count, 0) < 3 THEN 'retry'
            WHEN error_type = 'processing_error' THEN 'exhausted' ELSE 'manual' END AS status,
       CASE WHEN error_type = 'processing_error' AND coalesce(retry_count, 0) < 3
            THEN "timestamp" + to_seconds(CAST(pow(2, coalesce(retry_count, 0)) AS BIGINT)) END AS next_attempt_at
FROM dead_letters
"""


def dead_letter_retry_schedule(spark: SparkSession, base: str) -> DataFrame:
    return D.retry_schedule(read_table(spark, base, "dead_letters"))


def return_letters(checked: DataFrame, root: str) -> None:
    """Publish recovered payloads to the topic under ``root``, from which the message processor
    reads them; the rest stay in the dead-letter store there with one more retry."""
    publish_folder(checked.filter("recovered").select(F.lit(None).cast("binary").alias("key"), "value"),
                   os.path.join(root, "topic"), "posts-raw")
    checked.filter(~F.col("recovered")).select(
        "letter_id", "original_message", "error_type", "error_message", "timestamp",
        (F.coalesce(F.col("retry_count"), F.lit(0)) + 1).alias("retry_count"),
    ).write.mode("append").parquet(table_path(root, "dead_letters"))


def dead_letter_revalidate(spark: SparkSession, base: str, correction=None, output_root: str | None = None) -> DataFrame:
    """Re-check stored letters and return the valid ones to the topic under ``output_root``."""
    checked = stored_once(D.revalidate(read_table(spark, base, "dead_letters"), correction), "revalidated_letters")
    return_letters(checked, output_root or run_folder(spark, "dead_letter_revalidate"))
    return checked.select("letter_id", "recovered", "violations")


def auto_correct_dead_letters(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Repair stored letters with the fewest changes and return those that pass all checks to the
    topic under ``output_root``: for each letter the repairs made, or the violations that remain."""
    corrected = stored_once(correct_letters(read_table(spark, base, "dead_letters")), "corrected_letters")
    return_letters(corrected, output_root or run_folder(spark, "auto_correct_dead_letters"))
    return corrected.select("letter_id", "recovered", "repairs", "violations", F.col("value").alias("payload"))


def dead_letter_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return D.breakdown(read_table(spark, base, "dead_letters"))
