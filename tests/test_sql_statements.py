"""Jobs against SQL statements of what they return, run by DuckDB over the same parquet tables."""

import math

import duckdb
import pytest

from sentiflow.plans import deadletters, monitoring

CASES = [
    ("recent_predictions", monitoring.recent_predictions, monitoring.RECENT_PREDICTIONS_SQL),
    ("recent_errors", monitoring.recent_errors, monitoring.RECENT_ERRORS_SQL),
    ("error_log_by_type", monitoring.error_log_by_type, monitoring.ERRORS_BY_DAY_AND_TYPE_SQL),
    ("daily_prediction_metrics", monitoring.daily_prediction_metrics, monitoring.DAILY_PREDICTION_METRICS_SQL),
    ("dead_letter_retry_schedule", deadletters.dead_letter_retry_schedule, deadletters.RETRY_SCHEDULE_SQL),
]
TABLES = ["prediction_log", "error_log", "dead_letters"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, data_dir, name, job, sql, scale):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_key)
    got = sorted([tuple(_norm(v) for v in r) for r in job(spark, base).collect()], key=_key)
    assert got == expected
