"""Monitoring jobs over the prediction and error logs, and log compaction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.timeparse import day_of_local_iso
from sentiflow.operators import monitoring as M
from sentiflow.operators.landing import merge_into
from sentiflow.sources.storage import run_folder
from sentiflow.sources.tables import read_table

PREDICTION_FIELDS = ["timestamp", "text", "predicted", "actual", "latency"]

# SQL (DuckDB dialect) stating what the jobs below return.
RECENT_PREDICTIONS_SQL = """
SELECT pred_id, "timestamp", text, predicted, actual, latency
FROM (SELECT DISTINCT pred_id, "timestamp", text, predicted, actual, latency FROM prediction_log)
ORDER BY pred_id DESC LIMIT 100
"""
RECENT_ERRORS_SQL = """
SELECT err_id, "timestamp", type, message
FROM (SELECT DISTINCT err_id, "timestamp", type, message FROM error_log)
ORDER BY err_id DESC LIMIT 50
"""
ERRORS_BY_DAY_AND_TYPE_SQL = """
WITH e AS (SELECT DISTINCT err_id, TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day, type FROM error_log),
c AS (SELECT day, type, count(*)::BIGINT AS errors FROM e GROUP BY day, type)
SELECT day, type, errors, errors / sum(errors) OVER (PARTITION BY day) AS share FROM c
"""
DAILY_PREDICTION_METRICS_SQL = """
WITH p AS (SELECT DISTINCT pred_id, TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day, predicted, actual, latency
           FROM prediction_log),
e AS (SELECT DISTINCT err_id, TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS day FROM error_log),
pd AS (SELECT day, count(*) AS predictions,
              count(*) FILTER (WHERE actual IS NOT NULL AND actual <> '') AS labelled,
              count(*) FILTER (WHERE actual IS NOT NULL AND actual <> '' AND predicted = actual) AS correct,
              avg(coalesce(latency, 0.0)) AS average_latency,
              avg(CASE WHEN predicted = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share
       FROM p GROUP BY day),
ed AS (SELECT day, count(*) AS errors FROM e GROUP BY day)
SELECT coalesce(pd.day, ed.day) AS day, coalesce(predictions, 0)::BIGINT AS predictions,
       coalesce(labelled, 0)::BIGINT AS labelled,
       CASE WHEN labelled > 0 THEN correct / labelled END AS accuracy,
       average_latency, positive_share, coalesce(errors, 0)::BIGINT AS errors
FROM pd FULL OUTER JOIN ed ON pd.day = ed.day
"""
ERROR_FIELDS = ["timestamp", "type", "message"]


def _predictions(spark: SparkSession, base: str) -> DataFrame:
    return M.distinct_predictions(read_table(spark, base, "prediction_log"))


def _errors(spark: SparkSession, base: str) -> DataFrame:
    return M.distinct_errors(read_table(spark, base, "error_log"))


def metrics_summary(spark: SparkSession, base: str) -> DataFrame:
    return M.summary(_predictions(spark, base), _errors(spark, base))


def recent_predictions(spark: SparkSession, base: str, n: int = M.RECENT_PREDICTIONS) -> DataFrame:
    return M.latest_rows(_predictions(spark, base), "pred_id", n).select("pred_id", *PREDICTION_FIELDS)


def recent_errors(spark: SparkSession, base: str, n: int = M.RECENT_ERRORS) -> DataFrame:
    return M.latest_rows(_errors(spark, base), "err_id", n).select("err_id", *ERROR_FIELDS)


def dashboard_metrics(spark: SparkSession, base: str, n: int = M.DASHBOARD_RECENT) -> DataFrame:
    preds, errs = _predictions(spark, base), _errors(spark, base)
    return (
        M.summary(preds, errs)
        .crossJoin(M.latest_structs(preds, "pred_id", n, PREDICTION_FIELDS, "recent_predictions"))
        .crossJoin(M.latest_structs(errs, "err_id", n, ERROR_FIELDS, "recent_errors"))
    )


def export_metrics(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the summary with both recent logs as one JSON document under ``path``, for readers
    outside Spark, and return it as exported."""
    out = path or os.path.join(run_folder(spark, "metrics_export"), "metrics")
    document = dashboard_metrics(spark, base, M.RECENT_PREDICTIONS).withColumn("exported_at", F.current_timestamp())
    document.coalesce(1).write.mode("append").option("ignoreNullFields", "false").json(out)
    return spark.read.schema(document.schema).json(out)


def daily_prediction_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.daily_metrics(_predictions(spark, base), _errors(spark, base))


def error_log_by_type(spark: SparkSession, base: str) -> DataFrame:
    return M.errors_by_type(_errors(spark, base))


def compact_prediction_log(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert the prediction log into a day-partitioned table keyed by pred_id; a
    repeated load changes nothing."""
    path = table_path or os.path.join(run_folder(spark, "prediction_log_table"), "table")
    log = read_table(spark, base, "prediction_log").withColumn("day", day_of_local_iso(F.col("timestamp")))
    merge_into(spark, log, path, ["pred_id"])
    return spark.read.schema(log.schema).parquet(path).select("pred_id", *PREDICTION_FIELDS, "day")
